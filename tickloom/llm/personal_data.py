"""Find personal data with fixed rules and a linear-chain conditional random field.

Rules find e-mail addresses, IP addresses, card and phone numbers in their usual forms. The
field is trained on a small labelled table and finds what depends on context, such as names
and postal addresses. It tags the words of a line by their shapes and neighbours; the
likeliest tags of many lines are found side by side with numpy.
"""

from __future__ import annotations

import re
import string
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickloom.session import ship_package

Span = tuple[int, int]  # start and end, in code points

MOST_EXAMPLES = 5000
BLOCK_CHARS = 4 << 20
MOST_WORDS = 1 << 17  # whose features a worker remembers
LONGEST_KNOWN = 40
CAUTION = 1.0
MOST_WORDS_IN_SPAN = 9  # longer runs are noise

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# Possessive repeats and the look-behind change no match, but keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SEPARATORS = str.maketrans("", "", " -().+")


def emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain with a dot, found from their @ signs."""
    free = 0
    for m in _DOMAIN.finditer(text):
        start = free + len(text[free:m.start()].rstrip(_LOCAL))
        if start < m.start():
            yield start, m.end()
            free = m.end()
        else:
            free = m.start() + 1


def ip_addresses(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield m.span()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def card_numbers(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        digits = m[0].translate(_SEPARATORS)
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def phone_numbers(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0].translate(_SEPARATORS)) <= 15:
            yield m.span()


RULES = {"email": emails, "ip": ip_addresses, "card": card_numbers, "phone": phone_numbers}

_KINDS = str.maketrans({**dict.fromkeys(string.digits, "d"), **dict.fromkeys(string.ascii_uppercase, "X"),
                        **dict.fromkeys(string.ascii_lowercase, "x")})
_LETTERS = re.compile(r"x{2,}|[^\W\dXxd_]+|(?<=XX)X+|d{10,}")
_EDGES = string.punctuation
EDGE_FEATURES = ("edge",)


def word_features(word: str) -> tuple[str, ...]:
    """What the field knows of a word: its shape, the word itself, and coarser signs for shapes never seen."""
    core = word.strip(_EDGES)
    end = word[word.rfind(core) + len(core):][:1] if core else word[:1]
    if core.isalpha() and core.islower():
        return "shape=x", "word=" + core, "end=" + end
    kinds = core.translate(_KINDS)
    shape = _LETTERS.sub(lambda m: "x" if m[0][0] not in "Xd" else m[0][0], kinds)
    return ("shape=" + shape, "word=" + core.lower(), "end=" + end, f"digits={min(kinds.count('d'), 9)}",
            "first=X" if core[:1].isupper() else "first=other")


class Field(NamedTuple):
    """``weights[f, r]`` add to the tags of the word after (r = 0), at (1) and before (2) one with feature f."""

    tags: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    starts: np.ndarray


def _tags(kinds: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Tags (outside, and begin and inside of each kind), with forbidden moves and starts at minus infinity."""
    tags = ["O"] + [f"{place}-{kind}" for kind in sorted(kinds) for place in "BI"]
    moves, starts = np.zeros((len(tags), len(tags))), np.zeros(len(tags))
    for k, tag in enumerate(tags):
        if tag[0] == "I":
            starts[k] = -np.inf
            moves[[j for j, before in enumerate(tags) if before[1:] != tag[1:] or before == "O"], k] = -np.inf
    return tags, moves, starts


def _words(text: str) -> list[re.Match]:
    return list(re.finditer(r"\S+", text))


def _emissions(weights: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Tag scores of the words of some lines: ``ids`` has the features by line, word and place, from the edge before."""
    by_role = weights[ids].sum(axis=2)  # line, word, role, tag
    return by_role[:, :-2, 0] + by_role[:, 1:-1, 1] + by_role[:, 2:, 2]


def _sum_exp(a: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(a.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_slopes(weights, moves, starts, ids, gold, lengths) -> tuple[float, list[np.ndarray]]:
    """Negative log-likelihood of the tags ``gold`` by forward and backward sums, and its slopes."""
    with np.errstate(divide="ignore"):
        scores = _emissions(weights, ids)
        n, most, n_tags = scores.shape
        inside = np.arange(most) < lengths[:, None]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = starts + scores[:, 0]
        for t in range(1, most):
            new = _sum_exp(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            ahead[:, t] = np.where(inside[:, t, None], new, ahead[:, t - 1])
        total = _sum_exp(ahead[:, -1], 1)
        pairs = np.zeros_like(moves)
        for t in range(most - 2, -1, -1):
            onward = moves + (scores[:, t + 1] + back[:, t + 1])[:, None]
            live = inside[:, t + 1]
            back[:, t] = np.where(live[:, None], _sum_exp(onward, 2), 0.0)
            pairs += np.exp(ahead[:, t, :, None] + onward - total[:, None, None])[live].sum(axis=0)
    share = np.exp(ahead + back - total[:, None, None]) * inside[..., None]
    truth = np.eye(n_tags)[gold] * inside[..., None]
    line = np.arange(n)
    steps = inside[:, 1:]
    right = (np.take_along_axis(scores, gold[..., None], 2)[..., 0] * inside).sum() + starts[gold[:, 0]].sum()
    right += (moves[gold[:, :-1], gold[:, 1:]][steps]).sum()
    slope = np.zeros_like(weights)
    for role in range(3):
        np.add.at(slope, (ids[:, role:role + most], role), (share - truth)[:, :, None])
    np.subtract.at(pairs, (gold[:, :-1][steps], gold[:, 1:][steps]), 1.0)
    return float(total.sum() - right), [slope, pairs, (share - truth)[line, 0].sum(axis=0)]


def train(labelled: DataFrame, most_examples: int = MOST_EXAMPLES, rounds: int = 120, shrink: float = 0.02) -> Field:
    """A field learnt from ``text`` and ``spans`` (kind, start, end; none overlap) of up to ``most_examples`` rows.

    Null texts and null spans are passed over. Without rows the field finds nothing.
    """
    rows = [(r.text, r.spans or []) for r in labelled.where("text is not null").limit(most_examples).collect()]
    lines = [(words, spans) for text, spans in rows if (words := _words(text))]
    tags, moves, starts = _tags({s["kind"] for _, spans in lines for s in spans})
    sequences = [[EDGE_FEATURES, *(word_features(w[0]) for w in words), EDGE_FEATURES] for words, _ in lines]
    # What occurs once, such as a surname, would be learnt by heart. Number 0 stands for it.
    counts = Counter(name for sequence in sequences for names in sequence for name in names)
    known = {name: k for k, name in enumerate(["", *(name for name, n in counts.items() if n > 1)])}
    n_features = len(word_features("A"))
    most = max((len(words) for words, _ in lines), default=1)
    ids = np.zeros((len(lines), most + 2, n_features), dtype=np.int64)
    gold, lengths = np.zeros((len(lines), most), dtype=np.int64), np.array([len(words) for words, _ in lines])
    for k, (words, spans) in enumerate(lines):
        ids[k, :len(words) + 2] = [[known.get(name, 0) for name in names] + [0] * (n_features - len(names))
                                   for names in sequences[k]]
        for span in spans:
            covered = [t for t, w in enumerate(words) if w.start() < span["end"] and w.end() > span["start"]]
            gold[k, covered] = [tags.index(f"{'I' if j else 'B'}-{span['kind']}") for j in range(len(covered))]
    weights = np.zeros((len(known), 3, len(tags)))
    if lines:
        values = [weights, moves, starts]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rounds + 1):
            _, slopes = loss_and_slopes(*values, ids, gold, lengths)
            for v, slope, m, s in zip(values, slopes, means, squares):
                slope = slope + shrink * np.where(np.isfinite(v), v, 0.0)
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                v -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
            weights[0] = 0.0
    return Field(tags, known, weights, moves, starts)


class Tagger:
    """Tags lines with a field, and remembers the scores of frequent words.

    ``caution`` is added to the score of every word's tag for no personal data.
    """

    def __init__(self, field: Field, caution: float = CAUTION):
        self.field, self.caution = field, caution
        self.classes: dict[tuple[int, ...], int] = {}  # sets of known features: a bounded number
        self.scores: list[np.ndarray] = []
        self.words: dict[str, int] = {}
        self.edge = self._class(EDGE_FEATURES)
        self.plain = self._class(word_features("a")[:1])

    def _class(self, names: tuple[str, ...]) -> int:
        key = tuple(k for name in names if (k := self.field.features.get(name)))
        if key not in self.classes:
            self.classes[key] = len(self.scores)
            self.scores.append(self.field.weights[list(key)].sum(axis=0))
        return self.classes[key]

    def word_class(self, word: str) -> int:
        found = self.words.get(word)
        if found is None:
            if word.isalpha() and word.islower() and "word=" + word not in self.field.features:
                return self.plain
            found = self._class(word_features(word))
            if len(word) <= LONGEST_KNOWN:
                if len(self.words) >= MOST_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def line_classes(self, line: str) -> array:
        """A class for each word, with the edges."""
        # Long lines are split into words piece by piece.
        parts = [line] if len(line) < BLOCK_CHARS else (m[0] for m in re.finditer(r"(?:\s*+\S++){1,65536}", line))
        found = array("i", [self.edge])
        for part in parts:
            found.extend(map(self.word_class, part.split()))
        found.append(self.edge)
        return found

    def tag(self, lines: list[array]) -> list[np.ndarray]:
        """The likeliest tags of every line's words."""
        if not lines:
            return []
        table = np.array(self.scores)
        table[:, 1, 0] += self.caution
        classes = np.concatenate([np.frombuffer(line, dtype=np.int32) for line in lines])
        lengths = np.array([len(line) - 2 for line in lines])
        first = np.cumsum(lengths + 2) - lengths - 1  # of each line's first word in ``classes``
        inner = np.ones(len(classes), dtype=bool)
        inner[first - 1] = inner[first + lengths] = False
        tags = np.zeros(len(classes), dtype=np.uint8)
        open_words = np.flatnonzero(np.diff(self._undecided(table, classes) & inner, prepend=False, append=False))
        begins, ends = open_words[::2], open_words[1::2]
        order = np.argsort(begins - ends, kind="stable")
        self._viterbi(table, classes, inner, begins[order], (ends - begins)[order], tags)
        return [tags[start:start + length] for start, length in zip(first.tolist(), lengths.tolist())]

    def _undecided(self, table: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Words that may be personal data; the likeliest tag of all others is surely outside.

        A run of other tags must gain over outside tags. Each word's gain is bounded, so the best
        sum of bounds over all runs through a word decides.
        """
        moves, starts = self.field.moves - self.field.moves[0, 0], self.field.starts - self.field.starts[0]
        gains = table[:, :, 1:].max(axis=2, initial=-1e9) - table[:, :, 0]
        bound = gains[classes, 1] + max(moves[:, 1:].max(initial=-1e9), starts[1:].max(initial=-1e9))
        bound[1:] += gains[classes[:-1], 0]
        bound[:-1] += gains[classes[1:], 2]
        total = np.concatenate([[0.0], np.cumsum(bound)])
        before = total - np.minimum.accumulate(total)
        after = np.maximum.accumulate(total[::-1])[::-1] - total
        return before[:-1] + bound + after[1:] + max(0.0, moves[1:, 0].max(initial=0.0)) > -0.001

    def _viterbi(self, table: np.ndarray, classes: np.ndarray, inner: np.ndarray, first: np.ndarray, lengths: np.ndarray,
                 tags: np.ndarray) -> None:
        """Writes the tags of runs of words with outside tags around them, longest first.

        All runs advance side by side: one step for each place in a run.
        """
        if not len(first):
            return
        scores = np.ascontiguousarray(table.transpose(1, 2, 0))  # role, tag, class
        moves = self.field.moves
        live = np.searchsorted(-lengths, -np.arange(lengths[0]))  # runs with a word at each place
        begins = np.cumsum(live) - live
        came_from = np.zeros((len(moves), live.sum()), dtype=np.uint8)
        best = np.where(inner[first - 1], moves[0][:, None], self.field.starts[:, None])
        for t, n in enumerate(live):
            at = first[:n] + t
            own = scores[0][:, classes[at - 1]] + scores[1][:, classes[at]] + scores[2][:, classes[at + 1]]
            if t:
                steps = best[:, None, :n] + moves[:, :, None]  # from, to, run
                came_from[:, begins[t]:begins[t] + n] = steps.argmax(axis=0)
                own += steps.max(axis=0)
            else:
                own += best
            best[:, :n] = own  # a run's scores stay as they were at its last word
        now = (best + np.where(inner[first + lengths], moves[:, :1], 0.0)).argmax(axis=0)
        for t in range(len(live) - 1, -1, -1):
            n, at = live[t], begins[t]
            tags[first[:n] + t] = now[:n]
            now[:n] = came_from[now[:n], at + np.arange(n)]

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end of what the field finds in each text, without punctuation around it."""
        lines = [(row, start, line) for row, text in enumerate(texts) for start, line in _lines(text)]
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        tagged = self.tag([self.line_classes(line) for _, _, line in lines])
        for (row, start, line), tags in zip(lines, tagged):
            if not tags.any():
                continue
            runs: list[tuple[str, list[re.Match]]] = []
            for m, tag in zip(re.finditer(r"\S+", line), (self.field.tags[t] for t in tags)):
                if tag[0] == "B":
                    runs.append((tag[2:], []))
                if tag != "O":
                    runs[-1][1].append(m)
            found[row] += [_trim(texts[row], kind, start + words[0].start(), start + words[-1].end())
                           for kind, words in runs if len(words) <= MOST_WORDS_IN_SPAN]
        return [[span for span in spans if span[1] < span[2]] for spans in found]


def _lines(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    for line in text.split("\n"):
        if line and not line.isspace():
            yield start, line
        start += len(line) + 1


def _trim(text: str, kind: str, start: int, end: int) -> tuple[str, int, int]:
    span = text[start:end]
    return kind, start + len(span) - len(span.lstrip(_EDGES)), end - len(span) + len(span.rstrip(_EDGES))


def find_personal_data(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``spans``: ``kind``, ``start``, ``end`` and ``by_rule`` of all personal data.

    Positions count code points from 0, ``end`` exclusive. First come the spans of the rules, in the order of
    ``RULES`` and then by start; then those of the field by kind and start, where no rule found anything. Null
    and empty texts have none. Repeated rows are searched each, and an empty table gives an empty result. A
    column of ``docs`` named ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(field)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()), T.StructField("by_rule", T.BooleanType())])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))
    text_at = docs.columns.index(text_col)
    keep = [k for k, name in enumerate(docs.columns) if name != "spans"]
    schema = T.StructType([*(docs.schema.fields[k] for k in keep), T.StructField("spans", T.ArrayType(span))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(model.value)
        for batch in batches:
            found = []
            for texts in _blocks(batch.column(text_at)):
                for text, learnt in zip(texts, tagger.spans(texts)):
                    ruled = [(kind, *at, True) for kind, rule in RULES.items() for at in rule(text)]
                    taken = [(start, end) for _, start, end, _ in ruled]
                    found.append(ruled + sorted((*s, False) for s in learnt if not any(a < s[2] and s[1] < b for a, b in taken)))
            rows = [[dict(zip(span.names, s)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(rows, spans_type)], names=schema.names)

    return docs.mapInArrow(find, schema)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in blocks of about ``BLOCK_CHARS``."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
