"""Exact random splits and mini-batches without a global window.

Every row gets a keyed uniform draw ``u`` (see ``functions.draws``), so the
order is the same under any partitioning and on retried tasks. A global rank by
``(u, key)`` is built from ``K`` buckets ``floor(u*K)``: a small table of bucket
counts gives each bucket its offset, and ``row_number()`` runs inside buckets.
The draw is uniform, so buckets are balanced and no task holds more than about
``N/K`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.draws import uniform
from tickloom.session import stored

ROWS_PER_BUCKET = 1 << 20


def random_rank(df: DataFrame, keys: list[str], seed, salt: str, n_rows: int,
                group: list[str] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``rank``: 0-based position in a uniform random order per ``group``.

    ``n_rows`` is the size of the largest group (it only sets the bucket count).
    """
    group = group or []
    # At least two buckets for each core, so that ranking keeps the cluster busy; ranks do not depend on them.
    k = max(2 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_bucket))
    drawn = df.withColumn("_u", uniform(seed, salt, *keys)) if not group else df.withColumn(
        "_u", uniform(seed, salt, *group, *keys))
    # The draws are read twice (bucket counts and rows); a table of these narrow rows
    # keeps the upstream plan from running twice and cuts lineage. The counts read one column of it.
    drawn = stored(drawn.withColumn("_b", F.floor(F.col("_u") * F.lit(float(k))).cast("long")), "draws")
    counts = drawn.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group, "_b").orderBy("_u", *keys)
    # One offset for each bucket, so they fit a broadcast, and the rows are sorted only once.
    return (drawn.withColumn("_n", F.row_number().over(within)).join(F.broadcast(offsets), [*group, "_b"])
            .withColumn("rank", (F.col("_off") + F.col("_n") - 1).cast("long"))
            .drop("_u", "_b", "_off", "_n"))


def split_sizes(n: int, ratios: tuple[float, ...]) -> list[int]:
    """Sizes ``floor(r * n)`` in binary double for all but the last part, which
    takes the remainder: 1450 rows at 0.7 / 0.15 give 1014 / 217 / 219."""
    sizes = [int(math.floor(r * n)) for r in ratios]
    return sizes + [n - sum(sizes)]


def three_way_split(keys_df: DataFrame, keys: list[str], seed, n_rows: int,
                    ratios: tuple[float, float] = (0.7, 0.15)) -> DataFrame:
    """``split`` (train / val / test) and ``split_rank`` inside the split."""
    n_train, n_val, _ = split_sizes(n_rows, ratios)
    ranked = random_rank(keys_df, keys, seed, "split", n_rows)
    r = F.col("rank")
    split = (F.when(r < n_train, F.lit("train"))
             .when(r < n_train + n_val, F.lit("val")).otherwise(F.lit("test")))
    split_rank = (F.when(r < n_train, r).when(r < n_train + n_val, r - n_train)
                  .otherwise(r - n_train - n_val))
    return ranked.select(*[c for c in keys_df.columns], split.alias("split"),
                         split_rank.cast("long").alias("split_rank"))


def holdout_sizes(n: int, test_size: float) -> tuple[int, int]:
    n_test = int(math.ceil(test_size * n))
    return n - n_test, n_test


def holdout_split(df: DataFrame, keys: list[str], seed, n_rows: int,
                  test_size: float = 0.2) -> DataFrame:
    """Unstratified train / test split with ``ceil(test_size * n)`` test rows."""
    _, n_test = holdout_sizes(n_rows, test_size)
    ranked = random_rank(df, keys, seed, "holdout", n_rows)
    return ranked.withColumn("split", F.when(F.col("rank") < n_test, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("rank")


def eval_batches(split_rows: DataFrame, batch_size: int = 32) -> DataFrame:
    """Ordered evaluation batches: ``batch_id`` and ``pos_in_batch`` from ``split_rank``."""
    return split_rows.withColumn("batch_id", F.floor(F.col("split_rank") / F.lit(batch_size)).cast("long")) \
        .withColumn("pos_in_batch", (F.col("split_rank") % F.lit(batch_size)).cast("int"))


def epoch_batches(train_rows: DataFrame, keys: list[str], seed, n_rows: int, epochs: int = 20,
                  batch_size: int = 32) -> DataFrame:
    """A fresh random order of the training rows in every epoch, cut into batches.

    All epochs are ranked in one job: rows are repeated per epoch and ranked
    within their epoch, each epoch drawing its own keyed order. The order is
    the same under any partitioning because the draw is keyed.
    """
    n_parts = int(train_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The rows are spread before they are copied for every epoch: a small, coalesced input
    # doesn't hash in a few tasks, and the copies only move once, to be ranked.
    per_epoch = (train_rows.select(*keys).repartition(n_parts, *keys)
                 .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))))
    ranked = random_rank(per_epoch, keys, seed, "epoch", n_rows, group=["epoch"])
    return ranked.select(F.col("epoch").cast("int"), *keys,
                         F.floor(F.col("rank") / F.lit(batch_size)).cast("long").alias("batch_id"),
                         "rank")
