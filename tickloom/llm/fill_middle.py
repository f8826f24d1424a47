"""Turn documents into fill-in-the-middle examples.

A text is cut at two random units (a word, or any other single character) into prefix,
middle and suffix, and written with the middle last, so that a model learns to fill gaps.
An indexable skip list over the units finds both cuts. The draws depend on the document's
id alone, so a repeated task makes the same example.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.session import ship_package

MARKS = (b"<P>", b"<S>", b"<M>")  # before the prefix, the suffix and the middle
PLAIN_FROM = 90  # of 100: these documents stay as they are
SUFFIX_FIRST = 20  # of 100: these examples begin with the suffix
LINKS = 32


class UnitSkipList:
    """Units of a UTF-8 text: runs of ASCII letters, and single other characters.

    Each link of a lane skips ``LINKS`` links of the lane below and carries what it skips:
    units, code points and bytes.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8)
        letter = (data | 32) - np.uint8(97) < 26
        begins = data & 0xC0 != 0x80
        begins[1:] &= ~(letter[1:] & letter[:-1])
        starts = np.flatnonzero(begins)
        widths = np.ones((len(starts), 3), dtype=np.int64)
        widths[:, 2] = np.diff(starts, append=len(data))
        widths[:, 1] = np.where(letter[starts], widths[:, 2], 1)
        self.n_units = len(starts)
        self.lanes = [widths]
        while len(self.lanes[-1]) > LINKS:
            self.lanes.append(np.add.reduceat(self.lanes[-1], np.arange(0, len(self.lanes[-1]), LINKS)))

    def before(self, rank: int) -> tuple[int, int]:
        """Code points and bytes before unit ``rank``."""
        passed, at = [0, 0, 0], 0
        for lane in reversed(self.lanes):
            at *= LINKS
            for link in lane[at:at + LINKS].tolist():
                if passed[0] + link[0] > rank:
                    break
                passed = [a + b for a, b in zip(passed, link)]
                at += 1
        return passed[1], passed[2]


def rearrange(doc_id: int | None, text: bytes, seed: int = 1) -> tuple[int, str, bytes, int | None, int | None]:
    """Units, form, example, and code points of prefix and middle."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(key[k:k + 8], 16) for k in range(0, 32, 8))
    units = UnitSkipList(text)
    if not text or any(mark in text for mark in MARKS) or plain % 100 >= PLAIN_FROM:
        return units.n_units, "plain", text, None, None
    (chars, a), (chars_to, b) = (units.before(cut) for cut in sorted(h % (units.n_units + 1) for h in (one, two)))
    prefix, suffix, middle = (mark + part for mark, part in zip(MARKS, (text[:a], text[b:], text[a:b])))
    form, first = ("spm", suffix + prefix) if order % 100 < SUFFIX_FIRST else ("psm", prefix + suffix)
    return units.n_units, form, first + middle, chars, chars_to - chars


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """All columns of ``docs`` and ``n_units``, ``form``, ``example``, ``prefix_chars``, ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: texts that are empty
    or hold a mark, and a tenth of the others, stay as they are and have null ``prefix_chars`` and
    ``middle_chars``. A null text counts as empty, all null ids draw alike, and repeated rows give equal
    examples. An empty table gives an empty result. Columns of ``docs`` with the new names are replaced.
    """
    ship_package(docs.sparkSession)
    added = T.StructType([
        T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("example", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])
    docs = docs.select("*", F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).drop(*added.names)
    kept = [c for c in docs.columns if c not in ("_id", "_text")]
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").cast(pa.binary())
            rows = [rearrange(doc_id, text.as_py() or b"", seed) for doc_id, text in zip(batch.column("_id").to_pylist(), texts)]
            new = [pa.array(values, t) for values, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            new[2] = new[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *added.names])

    return docs.mapInArrow(transform, T.StructType([*(docs.schema[c] for c in kept), *added.fields]))


def original(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, "<[PSM]>", 4)
    whole = lambda prefix, middle, suffix: F.concat(*(F.get(parts, F.lit(k)) for k in (prefix, middle, suffix)))
    return F.when(form == "psm", whole(1, 3, 2)).when(form == "spm", whole(2, 3, 1)).otherwise(example)
