"""Tables of vectors as shards of bounded size, one row of packed arrays for each."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
PACKED = "part string, shard long, shards long, ids binary, copies binary, vectors binary, graph binary"


def usable(column: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, and not all zero."""
    fit = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, fit) & F.exists(column, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, most_ids: int | None = None) -> DataFrame:
    """Equal vectors of a part as one: the smallest ``id``, and how many ``copies`` there are.

    Graphs need this: they link a vector to different neighbours, so among many copies most would
    have no link leading to them. With ``most_ids``, ``ids`` has the smallest ids instead of ``copies``.
    """
    if most_ids is None:
        return rows.groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    first = F.row_number().over(Window.partitionBy("part", "vector").orderBy("id"))
    return (rows.withColumn("n", first).where(F.col("n") <= most_ids).groupBy("part", "vector")
            .agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")))


def pack_shards(rows: DataFrame, graph: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Split ``rows`` (``part``, ``id``, ``vector``, and ``copies`` if not 1) by part into shards of about ``SHARD_ROWS`` vectors.

    ``graph`` builds what each shard stores beside its vectors, from vectors of length 1.
    Shards are filled by a hash of the id, so a part of any size is spread evenly.
    """
    counts = rows.groupBy("part").agg(F.ceil(F.count("id") / F.lit(SHARD_ROWS)).alias("shards"))
    dealt = (rows.join(counts, "part").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
             .select("part", "shard", "shards", "id", F.col("copies") if "copies" in rows.columns else F.lit(1).cast("long").alias("copies"),
                     F.col("vector").cast("array<double>").alias("vector")))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        vectors = np.array(table.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
        order = np.random.default_rng(len(ids)).permutation(len(ids))[np.argsort(np.argsort(ids, kind="stable"))]
        order = np.argsort(order, kind="stable")  # a random order that depends on the ids alone
        ids, copies, vectors = ids[order], table.column("copies").to_numpy()[order], np.ascontiguousarray(vectors[order])
        built = graph(unit(vectors)) if graph else np.empty(0, np.int64)
        first = {name: [table.column(name)[0].as_py()] for name in ("part", "shard", "shards")}
        return pa.table(first | {"ids": [ids.tobytes()], "copies": [copies.tobytes()], "vectors": [vectors.tobytes()],
                                 "graph": [built.astype(np.int32).tobytes()]},
                        schema=pa.schema([("part", pa.string()), ("shard", pa.int64()), ("shards", pa.int64()),
                                          ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()), ("graph", pa.binary())]))

    return one_task_each(dealt, "part", "shard").groupBy("part", "shard").applyInArrow(pack, PACKED)


def one_task_each(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread groups over all shuffle partitions: they are few bytes but long work, so small ones must not be merged."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, vectors and graph values of a table with one packed shard."""
    row = {name: table.column(name)[0].as_py() for name in ("ids", "vectors", "graph")}
    ids = np.frombuffer(row["ids"], dtype=np.int64)
    return (ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1),
            np.frombuffer(row["graph"], dtype=np.int32).astype(np.int64))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors of length 1, for searching."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    norm = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    return np.einsum("ij,ij->i", a, b) / (norm(a) * norm(b))
