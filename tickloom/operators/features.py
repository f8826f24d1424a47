"""Feature selection and per-series min-max scaling.

Scaling statistics are one row per series, so they are small next to the bars;
joining them back is left to the adaptive planner, which broadcasts them when
their measured size allows and otherwise runs a skew-aware sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["open", "high", "low", "volume"]
TARGET = "close"
SCALED = FEATURES + [TARGET]


def select_features(bars: DataFrame, features: list[str] = FEATURES, target: str = TARGET,
                    keys: list[str] | None = None) -> DataFrame:
    """``features`` as an array of doubles in the given order and ``target``."""
    if target in features:
        raise ValueError("the target may not also be a feature")
    keys = keys or ["instrument_id", "bar_interval", "bar_ts"]
    return bars.select(*keys, F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                       F.col(target).cast("double").alias("target"))


def minmax_stats(bars: DataFrame, series: list[str], columns: list[str] = SCALED) -> DataFrame:
    """Minimum and maximum of each column per series, plus ``n_bars``.

    NaN would poison ``max`` in Spark, so NaN is treated as missing.
    """
    aggs = [F.count(F.lit(1)).alias("n_bars")]
    for c in columns:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    return bars.groupBy(*series).agg(*aggs)


def scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(v - min) / (max - min), or 0 for a constant column."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value.cast("double") - lo) / (hi - lo))


def minmax_scale(bars: DataFrame, stats: DataFrame, series: list[str], keys: list[str],
                 columns: list[str] = SCALED, how: str = "inner") -> DataFrame:
    """Scale each column with its series' statistics into ``<column>_s``."""
    joined = bars.join(stats, series, how)
    return joined.select(*keys, *[
        scaled(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")).alias(f"{c}_s") for c in columns])


def unscale(value: Column, lo: Column, hi: Column) -> Column:
    """Map a scaled value back to its original units."""
    return value * (hi - lo) + lo
