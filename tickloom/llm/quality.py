"""Score documents for quality with gradient-boosted trees over text statistics.

The trees are grown on histograms of binned features. All have the same depth, so
the model is three arrays, and a batch of documents walks every tree with a few
NumPy lookups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.session import ship_package

FEATURES = (
    "log_words", "mean_word_chars", "distinct_words", "top_word", "repeated_neighbours", "distinct_pairs",
    "distinct_lines", "upper", "digits", "sentence_marks", "other_marks", "marked_words", "outside_ascii", "longest_word",
)
BYTE_KINDS = np.zeros(256, dtype=np.int64)  # 0 stands for lower-case letters, blanks and control characters
BYTE_KINDS[list(range(65, 91))] = 1
BYTE_KINDS[list(range(48, 58))] = 2
BYTE_KINDS[list(b".,;:!?'\"()-")] = 3
BYTE_KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 4
BYTE_KINDS[128:] = 5


def text_features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a whole text; shares lie between 0 and 1, and are 0 for an empty text."""
    words, data = text.split(), np.frombuffer(text.encode(), dtype=np.uint8)
    if not words:
        return [0.0] * len(FEATURES)
    n, lines = len(words), text.split("\n")
    distinct = Counter(words)
    kinds = np.bincount(BYTE_KINDS[data], minlength=6) / len(data)
    pairs = max(1, n - 1)
    return [
        np.log1p(n), len(text) / n, len(distinct) / n, max(distinct.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / pairs, len(set(zip(words, words[1:]))) / pairs,
        len(set(lines)) / len(lines), kinds[1], kinds[2], kinds[3], kinds[4],
        sum(not w[-1].isalnum() for w in words) / n, kinds[5], np.log1p(max(map(len, distinct))),
    ]


class BoostedTrees(NamedTuple):
    """Complete trees of one depth; node k's children are 2k + 1 (value <= threshold) and 2k + 2."""

    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    leaves: np.ndarray      # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``."""
        trees, rows = np.arange(len(self.features)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        inner = self.features.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            right = x[rows, self.features[trees, node]] > self.thresholds[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaves[trees, node - inner].sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        weight: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels with the logistic loss; ``weight`` is the L2 penalty on leaves.

    Without rows, or with one label only, the model scores every row alike.
    """
    inner = 2 ** depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(features, thresholds, leaves, base)
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)  # bin k: value <= edge k
    margin = np.full(len(y), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * bins
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(edges):
                at = place + binned[:, f]
                g, h = (np.bincount(at, w, width * bins).reshape(width, bins).cumsum(axis=1)
                        for w in (gradient, curvature))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + weight) + (g_all - g) ** 2 / (h_all - h + weight)
                        - g_all ** 2 / (h_all + weight))[:, :len(cuts)]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                features[tree, first:first + width][better] = f
                thresholds[tree, first:first + width][better] = cuts[cut][better]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + weight)
        margin += leaves[tree][leaf]
    return BoostedTrees(features, thresholds, leaves, base)


def _with_python(docs: DataFrame, text_col: str, name: str, kind: T.DataType, values) -> DataFrame:
    """``docs`` and a column of ``values(texts)``, one for each row."""
    ship_package(docs.sparkSession)
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, kind)])
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = values([text.as_py() or "" for text in batch.column(at)])
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=schema.names)

    return docs.mapInArrow(add, schema)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> BoostedTrees:
    """Fit the classifier on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Labels that are null, and labels without a document, are left out.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(id_col, F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col, "_label").limit(most_rows))
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # at most most_rows small rows
    found = _with_python(
        rows, text_col, "_features", T.ArrayType(T.DoubleType()),
        lambda texts: pa.array([text_features(t) for t in texts], pa.list_(pa.float64())),
    ).select("_features", "_label", id_col).collect()
    found.sort(key=lambda r: (r[2], r[1], r[0]))
    x = np.array([r[0] for r in found], dtype=float).reshape(len(found), len(FEATURES))
    return fit(x, np.array([r[1] for r in found], dtype=float))


def score(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that its whole text is good.

    Null texts score like empty ones. Repeated rows get the same score, and an empty
    table gives an empty result. A column of ``docs`` named ``score`` is replaced.
    """
    def values(texts: list[str]) -> pa.Array:
        x = np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), len(FEATURES))
        return pa.array(model.scores(x), pa.float64())

    return _with_python(docs, text_col, "score", T.DoubleType(), values)
