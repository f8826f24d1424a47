"""Series positions and sliding-window samples.

A series is a set of rows sharing ``series`` columns, ordered by a column that is
unique within the series. Sample ``i`` holds rows ``i .. i+L-1`` as its input and
row ``i+L`` as its target, so a series of ``n`` rows gives ``max(n-L, 0)``.

Neither step uses a window over a whole series: one series may hold a large
share of all rows, and a window partitioned by series would put it in one task.

* Positions come from a range-partitioned sort. Spark samples the data to pick
  balanced range bounds, each task numbers its sorted rows, and a small table of
  per-(series, task) counts gives every piece its offset. The numbered rows are
  checkpointed to the shared checkpoint folder, which also cuts the lineage.
* Windows are built inside blocks of ``block_rows`` consecutive positions. The
  first ``L`` positions of each block are copied into the previous block too, so
  every window is complete inside the block where it starts; that copies only
  ``L / block_rows`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_small
from tickloom.session import checkpoint_root

DEFAULT_BLOCK_ROWS = 2048
WINDOW = 50


def positions(df: DataFrame, series: list[str], order: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``pos``, the 0-based place of each row in its series by ``order``."""
    if n_ranges is None:
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    # Range bounds come from sampling, and row order after a shuffle is not
    # fixed, so a second evaluation could number rows differently. A reliable
    # checkpoint pins one numbering for both the counts and the rows.
    ranged = (df.repartitionByRange(n_ranges, *series, order)
              .sortWithinPartitions(*series, order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_piece", F.shiftright("_rid", 33))
              .checkpoint(eager=True))
    pieces = ranged.groupBy(*series, "_piece").agg(F.count(F.lit(1)).alias("_c"),
                                                 F.min("_rid").alias("_r0"))
    before = Window.partitionBy(*series).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*series, "_piece", "_r0",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    # One offset row per (series, range piece): broadcast that side after a
    # size check, so the rows keep their range partitioning.
    return (join_small(ranged, offsets, [*series, "_piece"])
            .withColumn("pos", (F.col("_off") + F.col("_rid") - F.col("_r0")).cast("long"))
            .drop("_rid", "_piece", "_r0", "_off"))


def _blocked(rows: DataFrame, window: int, block_rows: int) -> DataFrame:
    if block_rows <= window:
        raise ValueError("block_rows must exceed the window length")
    own = F.floor(F.col("pos") / F.lit(block_rows)).cast("long")
    head = (F.col("pos") % F.lit(block_rows) < F.lit(window)) & (own > 0)
    return rows.withColumn("_own", own).withColumn(
        "_blk", F.explode(F.when(head, F.array(own, own - 1)).otherwise(F.array(own))))


def sliding_windows(rows: DataFrame, series: list[str], order: str, features: list[str],
                    target: str, window: int = WINDOW, block_rows: int = DEFAULT_BLOCK_ROWS,
                    target_order_name: str | None = None, dtype: str = "float", horizon: int | None = None) -> DataFrame:
    """Samples from positioned rows (see ``positions``).

    Returns ``series``, ``sample_idx``, the target row's ``order`` value (named
    ``target_order_name``), ``x`` (``window`` rows of ``features``) and ``y``; with ``horizon``,
    ``y`` is the array of the targets in the next ``horizon`` rows, all of which must exist.
    Values are cast to ``dtype`` after being computed in double.
    """
    target_order_name = target_order_name or f"target_{order}"
    w = Window.partitionBy(*series, "_blk").orderBy("pos")
    frame = w.rowsBetween(0, window - 1)
    feat = F.array(*[F.col(c).cast("double").cast(dtype) for c in features])
    last = window + (horizon or 1) - 1
    blocked = _blocked(rows, last, block_rows)
    ahead = [F.lead(F.col(target).cast("double").cast(dtype), k).over(w) for k in range(window, last + 1)]
    built = blocked.select(
        *series, "pos", "_own", "_blk",
        F.collect_list(feat).over(frame).alias("x"),
        (F.array(*ahead) if horizon else ahead[0]).alias("y"),
        F.lead(F.col(order), window).over(w).alias(target_order_name),
        F.lead(F.col("pos"), last).over(w).alias("_tpos"))
    return (built.where((F.col("_blk") == F.col("_own")) & F.col("_tpos").isNotNull())
            .select(*series, F.col("pos").alias("sample_idx"), target_order_name, "x", "y"))


def series_blocks(rows: DataFrame, series: list[str], order: str, features: list[str], target: str,
                  window: int = WINDOW, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Positioned rows packed into one row for each block, for kernels that cut the windows themselves.

    A window of ``sliding_windows`` repeats each of its rows; here a row is stored once, and the first
    ``window`` rows of a block a second time with the block before it. Returns ``series``, ``first`` (position
    of the block's first row), ``n_own`` (rows without the copies), and for each row in order its
    ``features`` (in one flat array, as float), ``target`` (as float) and ``order_values``.
    """
    feat = F.array(*[F.col(c).cast("double").cast("float") for c in features])
    packed = _blocked(rows, window, block_rows).groupBy(*series, "_blk").agg(
        F.array_sort(F.collect_list(F.struct(
            "pos", feat.alias("f"), F.col(target).cast("double").cast("float").alias("t"), F.col(order).alias("o")))).alias("_rows"),
        F.count_if(F.col("_own") == F.col("_blk")).alias("n_own"))
    return packed.select(
        *series, (F.col("_blk") * F.lit(block_rows)).alias("first"), "n_own",
        F.flatten(F.transform("_rows", lambda r: r["f"])).alias("features"),
        F.transform("_rows", lambda r: r["t"]).alias("target"),
        F.transform("_rows", lambda r: r["o"]).alias("order_values"))


def previous_and_target(rows: DataFrame, series: list[str], value: str, window: int = WINDOW,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For every sample, the value at its last input row and at its target row,
    unrounded, with the same blocking as ``sliding_windows``."""
    w = Window.partitionBy(*series, "_blk").orderBy("pos")
    blocked = _blocked(rows, window, block_rows)
    built = blocked.select(
        *series, "pos", "_own", "_blk",
        F.lead(F.col(value), window - 1).over(w).alias("prev"),
        F.lead(F.col(value), window).over(w).alias("y"),
        F.lead(F.col("pos"), window).over(w).alias("_tpos"))
    return (built.where((F.col("_blk") == F.col("_own")) & F.col("_tpos").isNotNull())
            .select(*series, F.col("pos").alias("sample_idx"), "prev", "y"))


def windows_at(rows: DataFrame, requests: DataFrame, series: list[str], order: str,
               features: list[str], target: str, window: int = WINDOW,
               dtype: str = "float", target_order_name: str | None = None) -> DataFrame:
    """The samples starting at requested positions only.

    ``requests`` has ``series``, ``requested`` and ``sample_idx``. Each request
    pulls just its ``window + 1`` rows, so a lookup never builds every window.
    """
    target_order_name = target_order_name or f"target_{order}"
    wanted = requests.select(*series, "requested", "sample_idx",
                             F.explode(F.sequence(F.col("sample_idx"),
                                                  F.col("sample_idx") + F.lit(window))).alias("pos"))
    feat = F.array(*[F.col(c).cast("double").cast(dtype) for c in features])
    picked = rows.select(*series, "pos", feat.alias("_f"),
                         F.col(target).cast("double").cast(dtype).alias("_t"), F.col(order).alias("_o"))
    joined = wanted.join(picked, [*series, "pos"])
    grouped = joined.groupBy(*series, "requested", "sample_idx").agg(
        F.array_sort(F.collect_list(F.struct("pos", "_f", "_t", "_o"))).alias("_rows"))
    return grouped.select(
        *series, "requested", "sample_idx",
        F.transform(F.slice("_rows", 1, window), lambda r: r["_f"]).alias("x"),
        F.element_at("_rows", window + 1)["_t"].alias("y"),
        F.element_at("_rows", window + 1)["_o"].alias(target_order_name))


def flatten_windows(samples: DataFrame) -> Column:
    """The ``L x F`` input as one time-major vector: element ``t*F + f`` is ``x[t][f]``."""
    return F.flatten(samples["x"])


def positional_code(t: Column, c: Column, d: int) -> Column:
    """Sinusoidal position code at position ``t`` and channel ``c`` of width ``d``:
    ``sin(t * w_k)`` on channel ``2k`` and ``cos(t * w_k)`` on ``2k+1``, with
    ``w_k = 10000^(-2k/d)``."""
    k = F.floor(c / F.lit(2))
    freq = F.pow(F.lit(10000.0), -(F.lit(2.0) * k) / F.lit(float(d)))
    angle = t.cast("double") * freq
    return F.when(c % 2 == 0, F.sin(angle)).otherwise(F.cos(angle))


def add_positional_encoding(x: Column, d: int, max_len: int = 5000) -> Column:
    """Add the position code to every row of a window, position 0 at its first row."""
    if d % 2:
        raise ValueError("the channel count must be even")
    return F.transform(x, lambda row, t: F.transform(
        row, lambda v, c: v.cast("double") + positional_code(t, c, d)))


def check_encoding_sizes(d: int, window: int, max_len: int = 5000) -> None:
    if d % 2:
        raise ValueError("the channel count must be even")
    if window > max_len:
        raise ValueError(f"windows longer than {max_len} have no position code")


def n_samples(n_rows: Column, window: int = WINDOW) -> Column:
    return F.greatest(n_rows - F.lit(window), F.lit(0)).cast("long")


def chunked_range(df: DataFrame, count_col: str, chunk: int = 1 << 16, out: str = "idx") -> DataFrame:
    """Explode ``0 .. count-1`` for each row without building a huge row in one
    task: first explode chunks, spread them, then explode inside each chunk."""
    chunks = df.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"),
        F.greatest(F.ceil(F.col(count_col) / F.lit(chunk)).cast("long") - 1, F.lit(-1).cast("long")))))
    chunks = chunks.where(F.col(count_col) > 0)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(n_parts, *[c for c in chunks.columns if c != count_col])
    start = F.col("_chunk") * F.lit(chunk)
    end = F.least(start + F.lit(chunk), F.col(count_col).cast("long")) - 1
    return spread.withColumn(out, F.explode(F.sequence(start, end))).drop("_chunk")

