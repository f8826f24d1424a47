"""Sample distinct SentencePiece segmentations of documents, and decode them.

A text's lattice has an edge for every vocabulary piece at every position. The
probability of a segmentation is the product of its pieces' weights, normalised over
the lattice. To draw k of them without replacement, every segmentation gets a Gumbel
perturbation of its log-probability, and the k largest win. They are found best first,
as in A-star search: whole sets of segmentations wait with the exact maximum of their
perturbed values, and the set with the largest is opened next.

The pieces of a BPE vocabulary carry merge ranks instead of probabilities. As word
frequencies fall with their rank, a piece of rank r weighs 1 / (r + 1).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickloom.session import ship_package

SPACE = "▁"
LONGEST = 16  # characters of a piece
FEW = 16  # so many stretches of text or fewer are faster one by one than in arrays
SLAB = 1 << 16  # characters of a stretch that are looked at together
BLOCK_CHARS = 1 << 19
LATTICE_CHARS = 1 << 20
NOTHING, PREFIX = -1, -2  # instead of a piece: no piece begins like this; only longer pieces do
_ODD = np.uint64(0xD6E8FEB86659FD93)
_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")


def _mixed(x: np.ndarray, number) -> np.ndarray:
    """Random bits that depend on ``x`` and a number alone."""
    x = (x + np.asarray(number).astype(np.uint64) + np.uint64(1)) * _ODD
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _uniform(seeds: np.ndarray, *numbers) -> np.ndarray:
    """Draws between 0 and 1 that depend on nothing but their seed and numbers."""
    x = seeds.astype(np.uint64)
    for number in (*numbers, 0):
        x = _mixed(x, number)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53


class Vocabulary:
    """Pieces and their log-weights, found by a hash of their characters."""

    SLOTS = 1 << 22

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        self.bytes = np.zeros(256, dtype=np.int64)
        self.ids, self.hashes = np.full(self.SLOTS, NOTHING, dtype=np.int32), np.zeros(self.SLOTS, dtype=np.uint64)
        self.weights = np.full(size + 1, -np.log(size + 1.0))
        self.cut_lines = not any("\n" in self.model.id_to_piece(k) for k in range(size))
        for k in range(size):
            piece = self.model.id_to_piece(k)
            if self.model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
            elif not (self.model.is_control(k) or self.model.is_unknown(k) or SPACE in piece.lstrip(SPACE)
                      or len(piece) > LONGEST):
                self._put(piece, k)
                self.weights[k] = -np.log1p(-self.model.get_score(k))
        self.shares = np.exp(self.weights).astype(np.float32)

    def _put(self, piece: str, k: int) -> None:
        """Store a piece, and its beginnings as prefixes."""
        code, wide, odd = 0, (1 << 64) - 1, int(_ODD)
        for size, character in enumerate(piece, 1):
            code = (code + ord(character) + 1) * odd & wide
            code ^= code >> 31
            slot = code >> 42
            while self.ids[slot] != NOTHING and int(self.hashes[slot]) != code:
                slot = (slot + 1) % self.SLOTS
            self.hashes[slot] = code
            if size == len(piece):
                self.ids[slot] = k
            elif self.ids[slot] == NOTHING:
                self.ids[slot] = PREFIX

    def stretches(self, text: str) -> list[str]:
        """A text cut before words, with the spaces in front of them, and after line breaks: no piece goes across."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        text = _WORD_START.sub(" " + SPACE, text) if SPACE * 2 in text else text.replace(SPACE, " " + SPACE)
        return list(filter(None, (text.replace("\n", "\n ") if self.cut_lines else text).split(" ")))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The piece of each hash, ``PREFIX`` or ``NOTHING``."""
        slots = (codes >> np.uint64(42)).astype(np.int64)
        found = self.ids[slots]
        waiting = np.flatnonzero((found != NOTHING) & (self.hashes[slots] != codes))
        while len(waiting):
            slots[waiting] = at = (slots[waiting] + 1) % self.SLOTS
            found[waiting] = ids = self.ids[at]
            waiting = waiting[(ids != NOTHING) & (self.hashes[at] != codes[waiting])]
        return found


class Lattice:
    """All segmentations of every stretch of text met so far, which lie one after another in ``text``.

    ``chosen[p, n]`` is the probability that a segmentation with a cut at p goes on with
    the piece of n + 1 characters. ``reached`` sums it up, and is 2 from the last piece on. A character without a
    piece stands for its bytes. Words recur, so stretches are kept from block to block
    until ``LATTICE_CHARS`` are full; then the lattice starts anew.
    """

    def __init__(self, words: Vocabulary):
        self.words = words
        self._clear(LATTICE_CHARS)

    def _clear(self, room: int) -> None:
        self.places, self.used = {}, 0
        self.text, self.ends = np.empty(room, dtype=np.uint32), np.empty(room, dtype=np.int64)
        self.pieces = np.empty((room, LONGEST), dtype=np.int32)
        self.chosen, self.reached = (np.empty((room, LONGEST), dtype=np.float32) for _ in range(2))

    def starts(self, stretches: list[str]) -> np.ndarray:
        """Where each stretch begins in ``text``."""
        new = list(set(stretches).difference(self.places))
        if self.used + sum(map(len, new)) > len(self.text):
            new = list(set(stretches))
            self._clear(max(LATTICE_CHARS, sum(map(len, new))))
        if new:
            self._add(new)
        return np.fromiter(map(self.places.__getitem__, stretches), np.int64, len(stretches))

    def _add(self, stretches: list[str]) -> None:
        words, sizes = self.words, np.fromiter(map(len, stretches), np.int64, len(stretches))
        text = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        n, stops = len(text), np.cumsum(sizes)
        left = np.repeat(stops, sizes) - np.arange(n)  # characters to the end
        own = slice(self.used, self.used + n)
        pieces, weight = self.pieces[own], self.chosen[own]
        pieces[:], weight[:] = -1, 0
        codes, at = np.zeros(n, dtype=np.uint64), np.arange(n)
        for size in range(1, LONGEST + 1):
            at = at[left[at] >= size]
            code = (codes[at] + text[at + size - 1].astype(np.uint64) + np.uint64(1)) * _ODD
            codes[at] = code ^ (code >> np.uint64(31))
            ids = words.find(codes[at])
            hit = ids >= 0
            pieces[at[hit], size - 1] = ids[hit]
            weight[at[hit], size - 1] = words.shares[ids[hit]]
            at = at[ids != NOTHING]
        lone = pieces[:, 0] < 0
        weight[lone, 0] = words.shares[-1]
        pieces[lone, 0] = np.where(text[lone] < 128, words.bytes[np.minimum(text[lone], 127)], -1)
        # Sums of all segmentations from a cut to the end of its stretch. A stretch has a 1 behind it, so it is one longer here.
        sums = np.ones(n + len(sizes) + LONGEST)
        by_size = np.argsort(sizes, kind="stable")
        shorter, ahead = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 1)), np.arange(1, LONGEST + 1)
        for distance in range(1, len(shorter)):
            word = by_size[shorter[distance]:]
            p = stops[word] - distance
            place = p + word
            if len(p) <= FEW:
                for k, last in zip(word.tolist(), (place + 1).tolist()):
                    _choose_backwards(weight[stops[k] - sizes[k]:stops[k] - distance + 1],
                                      sums[last:min(last + LONGEST, last + distance)])
                break
            width = min(distance, LONGEST)
            total = weight[p, :width] * sums[place[:, None] + ahead[:width]]
            whole = total.sum(axis=1)
            sums[place] = whole
            weight[p, :width] = total / whole[:, None]
            if distance % LONGEST == 0:  # only their ratios count, and long products are too small for a float
                sums[place[:, None] + ahead - 1] /= whole[:, None]
        self.text[own], self.ends[own] = text, self.used + left + np.arange(n)
        reached = np.cumsum(weight, axis=1, out=self.reached[own])
        reached[reached >= reached[:, -1:]] = 2
        self.places.update(zip(stretches, (self.used + stops - sizes).tolist()))
        self.used += n

    def draw(self, p: np.ndarray, keys) -> np.ndarray:
        """The size of the piece that follows each cut ``p``, by random ``keys`` and the place in the stretch."""
        bits = _mixed(keys, self.ends[p] - p)
        share = ((bits >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 23)
        passed = (self.reached[p] <= share[:, None]).view(np.uint64)  # a byte for each size
        return 1 + np.bitwise_count(passed).astype(np.int64) @ np.ones(passed.shape[1], np.int64)

    def follow(self, p: int, key: np.uint64) -> list[int]:
        """All cuts from ``p`` to the end of its stretch, and that end."""
        cuts, end = [], int(self.ends[p])
        while p < end:
            first, stop = p, min(end, p + SLAB)
            sizes = self.draw(np.arange(first, stop), key).tolist()
            while p < stop:
                cuts.append(p)
                p += sizes[p - first]
        return [*cuts, end]


def _choose_backwards(weight: np.ndarray, sums: np.ndarray) -> None:
    """Turn the weights of the first part of a stretch into probabilities; ``sums`` are those of the cuts behind it."""
    sums = sums.tolist()[::-1]  # the nearest last
    for last in range(len(weight), 0, -SLAB):
        own = weight[max(0, last - SLAB):last][::-1]
        rows, sizes = np.nonzero(own)
        bounds = np.searchsorted(rows, np.arange(len(own) + 1)).tolist()
        weights, back, chosen = own[rows, sizes].tolist(), (-1 - sizes).tolist(), []
        for a, b in pairwise(bounds):
            totals = [weights[k] * sums[back[k]] for k in range(a, b)]
            whole = sum(totals)
            chosen += [t / whole for t in totals]
            sums.append(whole)
            if whole < 1e-100:
                sums = [x / whole for x in sums[-LONGEST:]]
        own[rows, sizes] = chosen
        sums = sums[-LONGEST:]


@cache
def lattice_of(model_file: str) -> Lattice:
    """One lattice for each Python worker."""
    return Lattice(Vocabulary(model_file))


@dataclass
class Paths:
    """One sampled segmentation for each document of a block.

    ``word``, ``at`` and ``size`` list its pieces in order: their stretch, place and length. The other
    segmentations of the set that it was drawn from wait. They are told apart by the piece where they leave it:
    ``mass`` is the probability of those that take none of the pieces in ``used`` there, over exp(``scale``).
    ``top`` is the largest perturbed log-probability among them, ``value`` that of the segmentation itself.
    """
    first: np.ndarray  # of each document, and the end
    word: np.ndarray
    at: np.ndarray
    size: np.ndarray
    used: np.ndarray
    before: np.ndarray  # log-probability up to each piece
    mass: np.ndarray
    scale: np.ndarray
    value: np.ndarray
    log_p: np.ndarray
    top: np.ndarray

    def wait(self, bound: np.ndarray, draws: np.ndarray) -> None:
        """Draw ``top`` anew, at most ``bound``."""
        total = np.diff(np.concatenate([[0.0], np.cumsum(self.mass)])[self.first])
        small = np.flatnonzero(total < 1e-3)  # here the sums over the block are too coarse
        total[small] = [self.mass[a:b].sum() for a, b in zip(self.first[small], self.first[small + 1])]
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            log_mass = self.scale + np.log(total)
            top = log_mass - np.log(np.exp(np.minimum(log_mass - bound, 700)) - np.log(draws))
        self.top = np.where(total > 0, top, -np.inf)


def _dive(lattice: Lattice, seeds, doc, word, at, order, sample: int, value, head=None) -> Paths:
    """Draw the pieces from the cuts ``at``, one for each stretch in ``word``, to the ends of these stretches.

    ``head`` holds what is settled before: (doc, word, at, size, used, before, mass), and for each document the
    log-probability up to the last settled piece and with it.
    """
    docs = len(seeds)
    keys = _mixed(_mixed(seeds[doc], order), sample)
    counts, active, now, found = np.zeros(len(at), np.int64), np.arange(len(at)), at.copy(), []
    step = 0
    while len(active) > FEW:
        p = now[active]
        size = lattice.draw(p, keys[active])
        found.append((active, step, p, size))
        step += 1
        counts[active] = step
        now[active] = p = p + size
        active = active[p < lattice.ends[p - size]]
    for k in active.tolist():
        cuts = np.array(lattice.follow(int(now[k]), keys[k]))
        found.append((k, step + np.arange(len(cuts) - 1), cuts[:-1], np.diff(cuts)))
        counts[k] = step + len(cuts) - 1
    starts = np.cumsum(counts) - counts
    p, size = np.empty(counts.sum(), np.int64), np.empty(counts.sum(), np.int64)
    for k, nth, cuts, sizes in found:
        place = starts[k] + nth
        p[place], size[place] = cuts, sizes

    own = np.repeat(doc, counts)
    first = np.searchsorted(own, np.arange(docs + 1))
    share = lattice.chosen[p, size - 1].astype(np.float64)
    sums = np.concatenate([[0.0], np.cumsum(np.log(share))])
    scale, settled = (np.zeros(docs), np.zeros(docs)) if head is None else head[1:]
    so_far = sums[:-1] - np.repeat(sums[first[:-1]], np.diff(first))
    before = np.repeat(settled, np.diff(first)) + so_far
    mass = np.zeros(len(p))
    near = np.flatnonzero(so_far > -40)  # what leaves later is less than the rounding error of what leaves before
    others = 1 - share[near]
    sure = np.flatnonzero(others < 0.01)
    rows = lattice.chosen[p[near[sure]]].astype(np.float64)
    rows[np.arange(len(sure)), size[near[sure]] - 1] = 0
    others[sure] = rows.sum(axis=1)
    mass[near] = np.exp(before[near] - scale[own[near]]) * others
    cuts = [own, np.repeat(word, counts), p, size, 1 << (size - 1), before, mass]
    log_p = settled + np.diff(sums[first])
    if head is not None:
        cuts = [np.concatenate(c) for c in zip(head[0], cuts)]
        sort = np.argsort(cuts[0], kind="stable")
        cuts = [c[sort] for c in cuts]
        first = np.searchsorted(cuts[0], np.arange(docs + 1))
    path = Paths(first, *cuts[1:], scale, value, log_p, value)
    path.wait(value, _uniform(seeds, sample, 63, 1))
    return path


def _next(lattice: Lattice, seeds, paths: list[Paths], doc, starts, order, sample: int) -> Paths | None:
    """Open the waiting set with the largest value of every document, and dive from there."""
    docs = len(seeds)
    tops = np.array([path.top for path in paths])
    which, top = tops.argmax(axis=0), tops.max(axis=0)
    ends = np.searchsorted(doc, np.arange(docs), side="right")
    scale, settled, heads, words, ats = np.zeros(docs), np.zeros(docs), [], [], []
    for k, path in enumerate(paths):
        mine = np.flatnonzero((which == k) & np.isfinite(top))
        if not len(mine):
            continue
        # The piece where the next segmentation leaves this one.
        draws = _uniform(seeds[mine], sample, 62, 2).tolist()
        cut = np.empty(len(mine), np.int64)
        for n, (a, b) in enumerate(zip(path.first[mine].tolist(), path.first[mine + 1].tolist())):
            sums = path.mass[a:b].cumsum()
            cut[n] = a + min(sums.searchsorted(draws[n] * sums[-1], side="right"), sums.searchsorted(sums[-1]))
        p, used, before = path.at[cut], path.used[cut], path.before[cut]
        free = lattice.chosen[p].astype(np.float64) * ((used[:, None] >> np.arange(LONGEST)) & 1 == 0)
        reached, rows = np.cumsum(free, axis=1), np.arange(len(p))
        draw = _uniform(seeds[mine], sample, 61, 3)
        size = 1 + np.minimum((reached <= draw[:, None] * reached[:, -1:]).sum(axis=1), (reached < reached[:, -1:]).sum(axis=1))
        share = free[rows, size - 1]
        free[rows, size - 1] = 0
        scale[mine], settled[mine] = before, before + np.log(share)
        # The pieces before it are copied; what leaves there waits with the old path.
        counts = cut - path.first[mine]
        old = np.repeat(path.first[mine], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        heads.append((np.repeat(mine, counts), path.word[old], path.at[old], path.size[old], path.used[old], path.before[old],
                      np.zeros(len(old))))
        heads.append((mine, path.word[cut], p, size, used | 1 << (size - 1), before, free.sum(axis=1)))
        path.mass[cut] = 0
        # What follows: the rest of this stretch, then the later ones.
        inside = p + size < lattice.ends[p]
        words.append(path.word[cut][inside])
        ats.append((p + size)[inside])
        later = np.concatenate([np.arange(a, b) for a, b in zip(path.word[cut] + 1, ends[mine])])
        words.append(later)
        ats.append(starts[later])
        again = np.isin(np.arange(docs), mine)
        kept = path.top
        path.wait(top, _uniform(seeds, sample, 60, k))
        path.top = np.where(again, path.top, kept)
    if not heads:
        return None
    word, at = np.concatenate(words), np.concatenate(ats)
    sort = np.argsort(word, kind="stable")
    word, at = word[sort], at[sort]
    head = [np.concatenate(c) for c in zip(*heads)]
    return _dive(lattice, seeds, doc[word], word, at, order[word], sample, top, (head, scale, settled))


def sample_block(lattice: Lattice, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple]:
    """(row, sample, ids, log-probability, log of the inclusion probability) of up to ``k`` segmentations of each text."""
    stretches, counts = [], []
    for text in texts:
        before = len(stretches)
        stretches += lattice.words.stretches(text)
        counts.append(len(stretches) - before)
    doc, at = np.repeat(np.arange(len(texts)), counts), lattice.starts(stretches)
    order = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    value = -np.log(-np.log(_uniform(seeds, 0, 60, 4)))
    paths = [_dive(lattice, seeds, doc, np.arange(len(doc)), at, order, 0, value)]
    while len(paths) < k and (found := _next(lattice, seeds, paths, doc, at, order, len(paths))):
        paths.append(found)
    waiting = np.max([path.top for path in paths], axis=0)  # the largest value that was not drawn
    for number, path in enumerate(paths):
        ids = lattice.pieces[path.at, path.size - 1]
        mass = np.exp(np.minimum(path.log_p - waiting, 700))
        included = np.where(mass < 1e-9, path.log_p - waiting, np.log(-np.expm1(-np.maximum(mass, 1e-300))))
        for row in range(len(texts)):
            if number and not np.isfinite(path.value[row]):
                continue  # this text has no more segmentations
            span = slice(path.first[row], path.first[row + 1])
            own = ids[span]
            if len(own) and own.min() < 0:
                own = np.concatenate([[i] if i >= 0 else lattice.words.bytes[list(chr(c).encode("utf-8", "replace"))]
                                      for i, c in zip(own, lattice.text[path.at[span]])])
            # Sums over a block carry rounding errors that depend on the other texts in it; these digits don't.
            yield row, number, own.astype(np.int32), round(float(path.log_p[row]), 6), round(float(included[row]), 6)


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Up to ``k`` distinct segmentations of each whole text: ``doc_id``, ``sample``, ``pieces``, ``log_prob``, ``log_inclusion``.

    They are drawn without replacement, the first of them in proportion to its
    probability. ``log_inclusion`` is the logarithm of the chance to be drawn at all, given the
    largest value left out, for weighting estimates. Draws depend on ``seed``, the id and the text alone,
    so a retried task repeats them, and so do repeated rows. Null and empty texts have one segmentation, without
    pieces. Texts with fewer than ``k`` segmentations give them all. Other columns are left out.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("sample", T.IntegerType()),
        T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("log_prob", T.DoubleType()),
        T.StructField("log_inclusion", T.DoubleType())])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model_file)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            keys = pd.util.hash_array(np.array([f"{seed}:{i}" for i in batch.column(0).to_pylist()], dtype=object))
            first, size = 0, 0
            for last, text in enumerate(texts, 1):
                size += len(text)
                if size < BLOCK_CHARS and last < len(texts):
                    continue
                rows, numbers, ids, log_p, included = zip(*sample_block(lattice, texts[first:last], keys[first:last], k))
                offsets = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(rows) + first)), pa.array(numbers, pa.int32()), pieces,
                     pa.array(log_p, pa.float64()), pa.array(included, pa.float64())], names=schema.names)
                first, size = last, 0

    return docs.select(id_col, text_col).mapInArrow(sample, schema)


def decode(samples: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``samples`` with the text that its pieces spell; null pieces give a null text."""
    ship_package(samples.sparkSession)
    samples = samples.drop(text_col)
    schema = T.StructType([*samples.schema.fields, T.StructField(text_col, T.StringType())])
    at = samples.columns.index(pieces_col)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice_of(model_file).words.model
        for batch in batches:
            texts = [None if p is None else model.decode(p) for p in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return samples.mapInArrow(spell, schema)
