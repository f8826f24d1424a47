"""Find the nearest vectors with a robustly pruned graph for each shard.

Every vector is indexed, equal ones as one. Queries travel in blocks: each block searches the
graph of every shard, and the nearest of all shards win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.vector_graphs import beam_search, pruned_graph
from tickloom.llm.vector_shards import cosines, distinct_vectors, one_task_each, pack_shards, unit, unpack, usable
from tickloom.session import checkpoint_root, ship_package

LINKS = 32
SLACK = 1e-5  # single-precision products this close may be in another order in double precision
SCORED = 1 << 16  # pairs scored at once


def _graph(vectors: np.ndarray) -> np.ndarray:
    links, start = pruned_graph(vectors, LINKS)
    return np.append(links.ravel(), start)


def _nearest_places(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and place of all that may be among the ``k`` nearest.

    Where a whole beam is about as near as its ``k``-th place, a wider one searches again.
    """
    links, todo, pairs = graph[:-1].reshape(len(vectors), LINKS), np.arange(len(queries)), []
    while len(todo):
        places, near = beam_search(vectors, links, queries[todo], np.full((len(todo), 1), graph[-1]), beam)
        least = near[:, min(k, near.shape[1]) - 1, None] - SLACK
        full = (near[:, -1:] >= least)[:, 0] & np.isfinite(near[:, -1]) & (near.shape[1] < len(vectors))
        row, column = np.nonzero((near >= least) & (places >= 0) & ~full[:, None])
        pairs.append((todo[row], places[row, column]))
        todo, beam = todo[full], 4 * beam
    return tuple(np.concatenate(part) for part in zip(*pairs))


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5, beam: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as ``rows``; a query never finds the row with its own
    id. Ranks start at 1, and equal scores go to the smaller id. ``score`` is the cosine of
    the original vectors in double precision. The search is approximate: a wider ``beam``
    misses less. Vectors that are null,
    zero, or have null or non-finite components take no part, nor do rows without an id, and
    vectors of different length do not find each other. Repeated ids count as one vector,
    the first by value. Empty tables give an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def fit(table: DataFrame) -> DataFrame:
        return (table.where(usable(vector_col) & F.col(id_col).isNotNull())
                .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("vector"))
                .select(F.size("vector").cast("string").alias("part"), "id", "vector"))

    # A query can lose its own id, so one more than k.
    nodes = distinct_vectors(fit(rows), k + 1).checkpoint()
    shards = pack_shards(nodes, _graph).checkpoint()
    blocks = pack_shards(fit(queries)).checkpoint()
    # Shard i meets query block j; both tables of counts have one row for each vector length.
    others = lambda packed: packed.groupBy("part").agg(F.max("shards").alias("others"))
    every = F.explode(F.expr("sequence(0L, others - 1)"))
    left = shards.withColumn("i", F.col("shard")).join(others(blocks).select("part", every.alias("j")), "part")
    right = blocks.withColumn("j", F.col("shard")).join(others(shards).select("part", every.alias("i")), "part")

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not (index.num_rows and block.num_rows):
            return schema.empty_table()
        ids, vectors, graph = unpack(index)
        query_ids, query_vectors, _ = unpack(block)
        row, place = _nearest_places(unit(vectors), graph, unit(query_vectors), k + 1, beam)
        score = np.concatenate([cosines(query_vectors[row[n:n + SCORED]], vectors[place[n:n + SCORED]])
                                for n in range(0, len(row), SCORED)])
        order = np.lexsort((ids[place], -score, row))
        row, place, score = row[order], place[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) <= k
        return pa.table([query_ids[row[best]], ids[place[best]], score[best]], schema=schema)

    grouped = lambda packed: one_task_each(packed, "part", "i", "j").groupBy("part", "i", "j")
    found = grouped(left).cogroup(grouped(right)).applyInArrow(
        search, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    copies = ranked(found, k + 1).join(nodes.select(F.col("id").alias("vec_id"), "ids"), "vec_id").select(
        "query_id", F.explode("ids").alias("vec_id"), "score")
    return ranked(copies.where("query_id <> vec_id"), k).select("query_id", "rank", "vec_id", "score")
