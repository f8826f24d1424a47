"""Find secrets in documents with a trigram inverted index.

Each rule is a regular expression. Its parse tree gives a Boolean trigram query:
what every match must contain. A task indexes its documents block by block,
intersects the postings of each rule's trigrams, and runs the expression only over
the candidates. Rules without mandatory trigrams scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.session import ship_package

MOST_STRINGS = 64
BLOCK_BYTES = 4 << 20


class Rule(NamedTuple):
    """``least``: how many characters ``group`` of a match must have for the match to count."""
    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2,
         re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # The same matches as [0-9a-f]+ of 16 or more characters, without a match for each short run.
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
# A private key goes from its header to its END line. Where that is missing, it ends with its base64 lines: long
# ones, then a short one that fills its line. Lines may be indented, quoted or joined by escaped line breaks.
_GAP = r"""(?:\\[nrt]|[\s"'\\+,;>#*|])*+"""
_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
        r"""(?:[\sA-Za-z0-9+/="'\\,;:>#*|]|-(?!-))*+-----END [A-Z ]*PRIVATE KEY-----"""
        rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\\"]*+)*+(?:{_GAP}[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
        r"""(?:["'\\+,;\x20\t]*?(?:\r?\n|\\n)[\x20\t"'>#*|]*+[A-Za-z0-9+/]++={0,2}+(?=[\x20\t]*+(?:[\r\n"'\\]|\Z)))?"""
        r")?")
# Formats that issuers publish for their own tokens, and private keys.
ISSUER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[baprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    # Only where a run of these characters begins, and without going back, so a text full of eyJ is read once.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]+"),
    Rule("private-key", _KEY),
)


def _strings(tree) -> set[str] | None:
    """All strings that ``tree`` matches, if they are few."""
    found = {""}
    for what, value in tree:
        if what is op.LITERAL:
            options = {chr(value)}
        elif what is op.IN and all(kind is op.LITERAL for kind, _ in value):
            options = {chr(c) for _, c in value}
        elif what is op.SUBPATTERN:
            options = _strings(value[-1])
        elif what is op.BRANCH:
            parts = [_strings(x) for x in value[1]]
            options = None if None in parts else set().union(*parts)
        elif what is op.MAX_REPEAT and value[1] == 1:
            options = _strings(value[2])
            options = options if value[0] or options is None else options | {""}
        else:
            return None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str, flags: int = 0) -> list[list[set[bytes]]]:
    """What every match contains: all of the outer list; each is one of some sets of trigrams.

    Trigrams are lower-case ASCII; wording with other characters asks for nothing.
    """
    query, run = [], {""}

    def close() -> None:
        texts = [s.lower().encode() for s in run]
        if all(len(t) >= 3 and t.isascii() for t in texts):
            query.append([{t[k:k + 3] for k in range(len(t) - 2)} for t in texts])

    for item in parser.parse(pattern, flags):
        options = _strings([item])
        if options is not None and len(run) * len(options) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, options)}
        else:
            close()
            run = options if options is not None else {""}
    close()
    return query


class TrigramIndex:
    """Postings of the trigrams that some rule asks for, over one block of texts."""

    def __init__(self, trigrams: set[bytes]):
        self.numbers = {t: k + 1 for k, t in enumerate(sorted(trigrams))}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for t, k in self.numbers.items():
            self.table[t[0] | t[1] << 8 | t[2] << 16] = k
        self.postings: dict[int, set[int]] = {}

    def fill(self, texts: list[bytes]) -> None:
        """``texts`` are lower-case; a zero byte between them keeps trigrams inside one text."""
        data = np.frombuffer(b"\0".join(texts) + b"\0\0", dtype=np.uint8)
        codes = data[:-2].astype(np.uint32)
        codes |= data[1:-1].astype(np.uint32) << 8
        codes |= data[2:].astype(np.uint32) << 16
        found = self.table[codes]
        at = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 1 for t in texts])
        pairs = np.unique(found[at].astype(np.int64) << 32 | np.searchsorted(ends, at, side="right"))
        self.postings = {}
        for pair in pairs.tolist():
            self.postings.setdefault(pair >> 32, set()).add(pair & 0xFFFFFFFF)

    def candidates(self, query: list[list[set[bytes]]], count: int) -> list[int]:
        rows = None
        for options in query:
            having = set()
            for trigrams in options:
                having |= set.intersection(*(self.postings.get(self.numbers[t], set()) for t in trigrams))
            rows = having if rows is None else rows & having
        return list(range(count)) if rows is None else sorted(rows)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + ISSUER_RULES, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``spans``: ``kind``, ``start``, ``end`` of every secret.

    Positions count code points from 0, ``end`` exclusive. Matches of one rule do not
    overlap, and spans are ordered by start, then in the order of the rules. Null and
    empty texts have no spans. Repeated rows are scanned each, and an empty table gives
    an empty result. A column of ``docs`` named ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    docs = docs.drop("spans")
    schema = T.StructType([*docs.schema.fields, T.StructField("spans", T.ArrayType(span))])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    text_at = docs.columns.index(text_col)

    def scan_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, r.flags) for r in rules]
        queries = [trigram_query(r.pattern, r.flags) for r in rules]
        index = TrigramIndex({t for q in queries for options in q for trigrams in options for t in trigrams})
        for batch in batches:
            texts = [text or "" for text in batch.column(text_at).to_pylist()]
            spans: list[list] = [[] for _ in texts]
            first, size = 0, 0
            for last, text in enumerate(texts, 1):
                size += len(text)
                if size < BLOCK_BYTES and last < len(texts):
                    continue
                block = texts[first:last]
                index.fill([t.encode().lower() for t in block])
                for order, (rule, pattern, query) in enumerate(zip(rules, compiled, queries)):
                    for row in index.candidates(query, len(block)):
                        for m in pattern.finditer(block[row]):
                            if len(m[rule.group]) >= rule.least:
                                spans[first + row].append((m.start(), order, m.end()))
                first, size = last, 0
            found = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(s)]
                     for s in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, spans_type)], names=schema.names)

    return docs.mapInArrow(scan_task, schema)


def redact(scanned: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``scanned`` with every span of its text replaced by ``mark``; spans that overlap are replaced together.

    Texts without spans stay as they are. ``spans`` is dropped.
    """
    ship_package(scanned.sparkSession)

    @F.pandas_udf("string")
    def marked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else _marked(text, found, mark) for text, found in zip(texts, spans)], dtype=object)

    some = F.size("spans") > 0
    text = F.coalesce(marked(F.when(some, F.col(text_col)), F.when(some, F.col("spans"))), F.col(text_col))
    return scanned.withColumn(text_col, text).drop("spans")


def _marked(text: str, spans: list[dict], mark: str) -> str:
    parts, at = [], 0
    for span in spans:  # by start
        if span["start"] >= at:
            parts += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
