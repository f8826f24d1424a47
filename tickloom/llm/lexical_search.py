"""Rank documents for many queries at once by reversed search.

The queries ("items") are few and the documents many, so the items are indexed, not the
documents: an inverted index from terms to items is broadcast, and every document's term
counts stream through it. A task keeps one bounded heap for each item; the heaps of all
tasks are merged. Scores are in whole numbers, so they do not depend on the order of sums.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.session import ship_package, work_dir

# Terms are runs of ASCII letters and digits and of everything outside ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX_BYTES = 32 << 20  # of item texts in one index
MOST_CELLS = 1 << 21  # document-item scores held at once
LENGTH_SHARE = 75  # percent of the length correction that follows a document's length
COUNTS_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
BEST_SCHEMA = "item int, doc_id long, score long, task int"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


class ItemIndex:
    """Postings of each term: the items that hold it and how often. They lie one after another from ``first``."""

    def __init__(self, texts: list[bytes | None]):
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, repeats in Counter(terms_of(text)).items():
                postings.setdefault(term, []).append((item, repeats))
        self.n_items = len(texts)
        self.numbers = {term: k for k, term in enumerate(postings)}
        self.lengths = np.array([len(p) for p in postings.values()], dtype=np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        flat = np.array([p for found in postings.values() for p in found], dtype=np.int64).reshape(-1, 2)
        self.items, self.repeats = flat[:, 0], flat[:, 1]
        self.weights = np.zeros(len(postings), dtype=np.int64)

    def scores(self, docs: np.ndarray, terms: np.ndarray, saturated: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores by document and item; entry k says how far the ``terms[k]`` of ``docs[k]`` count."""
        each = self.lengths[terms]
        place = np.arange(each.sum()) + np.repeat(self.first[terms] - (np.cumsum(each) - each), each)
        total = np.zeros(n_docs * self.n_items, dtype=np.int64)
        np.add.at(total, np.repeat(docs * self.n_items, each) + self.items[place],
                  np.repeat(self.weights[terms] * saturated, each) * self.repeats[place])
        return total.reshape(n_docs, self.n_items)


class BestDocuments:
    """A heap for each item with its ``k`` best documents: highest score first, then smallest id, null ids last."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, bool, int]]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, dtype=np.int64)  # a lower score cannot enter

    def update(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        for doc, item in zip(*(found.tolist() for found in np.nonzero(scores >= self.least))):
            heap, doc_id = self.heaps[item], doc_ids[doc]
            entry = (int(scores[doc, item]), doc_id is not None, -(doc_id or 0))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for item, heap in enumerate(self.heaps):
            for score, known, negative in heap:
                yield item, -negative if known else None, score


def _count_terms(docs: DataFrame, numbers) -> DataFrame:
    """Terms of every document: how many, and the counts of those that stand in the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, COUNTS_SCHEMA)


def _best_of_tasks(counted: DataFrame, index, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item in each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        best = BestDocuments(items.n_items, k)
        most, block = max(1, MOST_CELLS // max(1, items.n_items)), 16
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                part = batch.slice(first, min(block, most))
                # The heaps fill with few documents; after that most documents cannot enter.
                first, block = first + part.num_rows, 2 * block
                terms = part.column("terms").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy().astype(np.int64)
                each = np.diff(part.column("terms").offsets.to_numpy())
                lengths = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms
                                    for n in part.column("n").to_pylist()], dtype=np.int64)
                docs = np.repeat(np.arange(part.num_rows), each)
                saturated = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[docs])
                best.update(part.column("doc_id").to_pylist(), items.scores(docs, terms, saturated, part.num_rows))
        rows = list(best.rows())
        if rows:
            item, doc_id, score = zip(*rows)
            task = [TaskContext.get().partitionId()] * len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64()),
                 pa.array(task, pa.int32())], names=["item", "doc_id", "score", "task"])

    return counted.mapInArrow(search, BEST_SCHEMA)


def _merge(best: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each item over all tasks, first in groups of tasks."""
    for group in (["item", F.col("task") % 256], ["item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term's weight falls with the number of documents that hold it; repeats within a document count
    less and less, and long documents need more of them. Only scores above 0 are ranked; equal ones go
    by ascending id, null ids last. Null and empty texts have no terms: such documents are never found,
    such items find nothing. Repeated rows of ``docs`` are documents of their own. The different texts
    of an item id are searched as one. Other columns are ignored, and an empty table gives an empty result.

    One index holds about ``index_bytes`` of item texts. More items are searched in several passes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.groupBy(F.col(item_col).alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_set(item_text_col)), " ").alias("text"))
    passes = math.ceil((items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) / index_bytes)
    # Made of no rows, so that a table without items has a result too.
    found = items.limit(0).select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in (
        ("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        found = found.unionByName(_rank_for(docs, part.toArrow(), items.schema["item_id"].dataType, k))
    return found


def _rank_for(docs: DataFrame, items: pa.Table, id_type, k: int) -> DataFrame:
    """Rankings for the items of one index."""
    spark = docs.sparkSession
    index = ItemIndex([text.as_py() for text in items.column("text").cast(pa.binary())])
    numbers = spark.sparkContext.broadcast(index.numbers)
    path = work_dir(spark, "term_counts")
    _count_terms(docs, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        index.weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    index.numbers = {}  # documents come with the numbers of their terms
    best = _merge(_best_of_tasks(counted.where("size(terms) > 0"), spark.sparkContext.broadcast(index), n_docs, n_terms, k), k)
    ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(items)), pa.int32()), "item_id": items.column("item_id")}))
    return best.join(F.broadcast(ids), "item").select(F.col("item_id").cast(id_type), "rank", "doc_id", "score")
