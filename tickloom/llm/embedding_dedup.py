"""Link vectors of one label whose cosine is high, with a navigable small-world graph per shard.

Every shard of a label is searched with the vectors of every other, both ways. A search
widens its beam until the beam reaches below the threshold, so large groups are found whole,
and until an exact check of some of the vectors finds no missing link. If that fails with the
widest beam, the two shards are compared directly. Equal vectors are one in the graphs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.vector_graphs import LayeredGraph
from tickloom.llm.vector_shards import cosines, distinct_vectors, one_task_each, pack_shards, unit, unpack, usable
from tickloom.session import checkpoint_root, ship_package

FIRST_BEAM = 64
AUDITED = 256
SALTS = 16
SLACK = 1e-5  # single-precision products this far below the threshold are checked in double precision


def _graph(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([links.ravel() for links in LayeredGraph(vectors).layers])


def _restored(vectors: np.ndarray, values: np.ndarray) -> LayeredGraph:
    layers, size = [], len(vectors)
    while len(values):
        count = size * LayeredGraph.LINKS
        layers.append(values[:count].reshape(size, LayeredGraph.LINKS))
        values, size = values[count:], -(-size // LayeredGraph.SHRINK)
    return LayeredGraph(vectors, layers)


def _near(graph: LayeredGraph, queries: np.ndarray, least: float) -> np.ndarray:
    """Pairs (query, place) with a product of ``least`` or more."""
    checked = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(np.int64)
    truth = np.count_nonzero(queries[checked] @ graph.vectors.T >= least)
    first = FIRST_BEAM
    while True:
        pairs, todo, beam = [], np.arange(len(queries)), first
        while len(todo):
            places, near = graph.search(queries[todo], beam)
            full = (near[:, -1] >= least) & (places.shape[1] < len(graph.vectors))
            row, column = np.nonzero((near >= least) & ~full[:, None])
            pairs.append(np.stack([todo[row], places[row, column]], axis=1))
            todo, beam = todo[full], beam * 4
        pairs = np.concatenate(pairs)
        if np.isin(pairs[:, 0], checked).sum() >= truth:
            return pairs
        if first >= len(graph.vectors):
            return np.concatenate([np.argwhere(queries[k:k + AUDITED] @ graph.vectors.T >= least) + [k, 0]
                                   for k in range(0, len(queries), AUDITED)])
        first *= 4


def link_near_vectors(rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels and a cosine of ``least`` or more, in double precision, are
    linked. ``component_id`` is the smallest id that links reach, so ``kept`` marks one of
    each group. A vector that is null, zero, or has null or non-finite components, and one
    without a label or id, has no links; neither have vectors of different length. Rows
    that repeat an id count as one vector, the first by value, and get the same result.
    Ids are integers. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                       F.col(label_col).alias("label"))
    part = F.concat_ws(":", F.size("vector"), F.col("label").cast("string"))
    fit = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    fit = fit.groupBy("id").agg(F.min(F.struct(part.alias("part"), "vector")).alias("v")).select("id", "v.*")
    nodes = distinct_vectors(fit).checkpoint()
    shards = pack_shards(nodes, _graph).checkpoint()
    # Shard i meets shard j once, for i <= j.
    lower = shards.withColumn("i", F.col("shard")).withColumn("j", F.explode(F.expr("sequence(shard, shards - 1)")))
    upper = shards.withColumn("j", F.col("shard")).withColumn("i", F.explode(F.expr("sequence(0L, shard)")))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        if not (left.num_rows and right.num_rows):
            return none
        ids, vectors, graph = unpack(left)
        other_ids, other_vectors, other_graph = unpack(right)
        same = left.column("shard")[0] == right.column("shard")[0]
        x, y = unit(vectors), unit(other_vectors)
        pairs = _near(_restored(x, graph), y, least - SLACK)[:, ::-1]
        pairs = np.concatenate([pairs, pairs[:, ::-1] if same else _near(_restored(y, other_graph), x, least - SLACK)])
        pairs = np.unique(pairs[:, 0] * len(y) + pairs[:, 1])
        a, b = pairs // len(y), pairs % len(y)
        if same:
            a, b = a[a != b], b[a != b]
        keep = np.concatenate([cosines(vectors[a[k:k + 100_000]], other_vectors[b[k:k + 100_000]]) >= least
                               for k in range(0, len(a), 100_000)] or [np.empty(0, bool)])
        a, b = a[keep], b[keep]
        if not len(a):
            return none
        copies, other_copies = (np.frombuffer(t.column("copies")[0].as_py(), dtype=np.int64) for t in (left, right))
        counts = np.zeros(len(ids), dtype=np.int64)
        np.add.at(counts, a, other_copies[b])
        everyone = ids
        if not same:
            other_counts = np.zeros(len(other_ids), dtype=np.int64)
            np.add.at(other_counts, b, copies[a])
            everyone, counts, b = np.concatenate([ids, other_ids]), np.concatenate([counts, other_counts]), b + len(ids)
        smallest, before = everyone.copy(), None
        while before is None or (smallest != before).any():
            before = smallest.copy()
            np.minimum.at(smallest, a, before[b])
            np.minimum.at(smallest, b, before[a])
        linked = np.flatnonzero(counts)
        return pa.table({"id": everyone[linked], "near": smallest[linked], "links": counts[linked]})

    grouped = lambda packed: one_task_each(packed, "part", "i", "j").groupBy("part", "i", "j")
    found = grouped(lower).cogroup(grouped(upper)).applyInArrow(
        compare, "id long, near long, links long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    linked = nodes.join(counts, "id", "left").join(components, "id", "left").select(
        "id", "part", "vector", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    # One vector may have very many copies, so they meet its result in several places.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))
    several = linked.where("copies > 1").drop("id").withColumn("salt", salts)
    copied = fit.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))).join(several, ["part", "vector", "salt"])
    each = linked.where("copies = 1").unionByName(copied, allowMissingColumns=True).select("id", "n_links", "component_id")
    result = rows.select("id").join(each, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
