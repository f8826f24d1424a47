"""Pack tokenized documents into sequences of a fixed length.

Packing is online best fit in bounded space. Each task keeps a bounded number of
open sequences in a bitset keyed by free space. A piece goes to the fullest
sequence that still holds it; when too many are open, the fullest closes. Nothing
is shuffled: a task tokenizes its own documents and places them at once.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickloom.session import ship_package

MAX_KNOWN_WORDS = 1 << 18
MAX_KNOWN_CHARS = 1 << 22
WORDS_AT_ONCE = 10_000
CUT = "\0"
# A blank before a visible character always begins a token of a byte-level BPE.
WORD_START = re.compile(r" (?=[\w!-~])")
# So does a line break after a visible character. Where all are such, each gets a blank before it to be cut at.
WORD_OR_LINE_START = re.compile(r" (?=[\w!-~\n])")
OTHER_BLANK = re.compile(r" (?![\w!-~\n])")
OTHER_BREAK = re.compile(r"\n(?<![\w!-~]\n)")
MARKS = string.punctuation


def cut_words(text: str) -> str:
    """A text with ``CUT`` between its words, which have lost the blank before them or start with a line break."""
    if OTHER_BREAK.search(text):
        return WORD_START.sub(CUT, text)
    text = text.replace("\n", " \n")
    return WORD_OR_LINE_START.sub(CUT, text) if OTHER_BLANK.search(text) else text.replace(" ", CUT)


def cut_marks(word: str) -> tuple[str, str] | None:
    """A word without the marks at its end, and a blank with these marks, if a token always ends between them."""
    stem = word.rstrip(MARKS)
    return (stem, " " + word[len(stem):]) if stem[-1:].isalnum() and stem != word else None


class WordTokenizer:
    """Token ids of whole texts, as bytes of little-endian unsigned 32-bit ids.

    Tokens never span the blank before a visible character, so the ids of a text
    are those of its words in a row. Words are remembered once tokenized, apart from the marks
    that end them, which are remembered with a blank before them; when the memory
    holds ``max_words`` or ``max_chars`` characters, only those of the texts at hand are kept. A text that
    holds the string of a special token is tokenized whole: the string is that token there,
    or ordinary text if ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True, max_words: int = MAX_KNOWN_WORDS, max_chars: int = MAX_KNOWN_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = re.compile("|".join([CUT, *added]))
        # A byte-level vocabulary writes each byte as one character.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, at in self.tokenizer.get_vocab().items():
            self.token_bytes[at] = len(token)
        self.max_words, self.max_chars = max_words, max_chars
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word. They are tokenized as one text, which is cut where the bytes of a word end."""
        text = "".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        token_ends = np.cumsum(self.token_bytes[ids])
        word_ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words])
        ends = np.searchsorted(token_ends, word_ends) + 1
        if ends[-1] != len(ids) or (token_ends[ends - 1] != word_ends).any():
            return self._ids(words)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of all ``words``."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.max_words or self.chars + sum(map(len, new)) > self.max_chars:
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.chars = sum(map(len, self.known))
        self.chars += sum(map(len, new))
        # Marks without their word, or a word that ends in blanks or the like, could change how the next one begins.
        joined, single = [], []
        for w in new:
            (joined if w[0] != " " and (w[-1] in MARKS or w[-1].isalnum()) else single).append(w)
        for some, ids_of in ((joined, self._word_ids), (single, self._ids)):
            for at in range(0, len(some), WORDS_AT_ONCE):
                part = some[at:at + WORDS_AT_ONCE]
                self.known.update(zip(part, ids_of([w if w[0] == "\n" else w[1:] if w[0] == " " else " " + w for w in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [(text, "", "") if self.uncut.search(text) else cut_words(text).partition(CUT) for text in texts]
        heads = self._ids([head for head, _, _ in cut])
        tails = pc.split_pattern(pa.array([tail or None for _, _, tail in cut], pa.large_string()), CUT)
        ends = np.cumsum(pc.list_value_length(tails).fill_null(0).to_numpy())
        coded = tails.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        marked = {w: parts for w in words if w[-1] in MARKS and (parts := cut_marks(w))}
        self._learn({w for w in words if w not in marked}.union(*marked.values()))
        known = self.known
        ids = pa.array([known[w] if w not in marked else known[marked[w][0]] + known[marked[w][1]] for w in words],
                       pa.large_binary())
        _, starts, data = ids.take(coded.indices).buffers()
        if not len(coded):
            return heads
        bounds = np.frombuffer(starts, np.int64)[np.r_[0, ends]].tolist()
        return [head + data[a:b] for head, a, b in zip(heads, bounds, bounds[1:])]


@cache
def word_tokenizer(path: str, special: bool = True) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path, special)


class OpenSequences:
    """Open sequences by free space: bit f of ``spaces`` is set while one with f free tokens is open."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.spaces, self.open, self.by_space, self.started = 0, 0, {}, 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        taken = sequences.pop()
        if not sequences:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return taken

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset of a piece of ``size`` tokens."""
        fits = self.spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.started
            self.started += 1
        if left := space - size:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.length - space


def cut(total: int, length: int) -> list[tuple[int, int]]:
    """(start, size) of each piece: all hold ``length`` tokens, but the first may be shorter."""
    first = total % length or min(total, length)
    return [(0, first)] + [(start, length) for start in range(first, total, length)]


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, most_open: int = 4096,
         id_col: str = "doc_id", text_col: str = "text", special: bool = True) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is the ids of its whole text, then ``end_id``. Documents longer than
    ``length`` are cut; no other is. ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers. A null text counts as empty, so it
    yields ``end_id`` alone. The string of a special token in a text is that token, or ordinary
    text if ``special`` is false. Repeated rows and null ids are packed like any other
    row, other columns are left out, and an empty table gives an empty result.
    Sequences never span tasks; at most ``most_open`` of a task's are open at once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path, special)
        sequences = OpenSequences(length, most_open)
        task = TaskContext.get().partitionId() << 33
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [text or "" for text in part.column(1).to_pylist()]
                pieces = []
                for row, ids in enumerate(words.encode(texts)):
                    ids += end
                    pieces += [(size, row, n, start, ids[4 * start:4 * (start + size)])
                               for n, (start, size) in enumerate(cut(len(ids) // 4, length))]
                pieces.sort(key=lambda p: (-p[0], p[1], p[2]))  # the longest of these rows first: it packs tighter
                if not pieces:
                    continue
                sizes, rows, numbers, starts, ids = zip(*pieces)
                places = [sequences.place(size) for size in sizes]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([task + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64()),
                ], names=schema.names)
                pa.default_memory_pool().release_unused()  # or the worker holds it through all later tasks

    return docs.select(id_col, text_col).mapInArrow(pack_task, schema)
