"""Watching bars and forecasts in service: holes in series, and forecasts against what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.bars import SERIES
from tickloom.operators.features import unscale
from tickloom.operators.joins import join_small
from tickloom.plans.curation import clean_bars_table
from tickloom.sources.tables import read_table

SESSION_START, SESSION_SECONDS = 14 * 3600 + 30 * 60, 6 * 3600 + 30 * 60  # of bars of one second
BLOCK = 1 << 16


def trading_calendar(days: DataFrame) -> DataFrame:
    """Trading dates numbered from 0: one row a day, so a small table."""
    dates = days.where("trading_date is not null").select("trading_date").distinct()
    return dates.withColumn("day", (F.row_number().over(Window.orderBy("trading_date")) - 1).cast("long"))


def grid_places(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """``slot``: the place of each bar among all timestamps that its interval may have; other bars are left out."""
    second = F.hour("bar_ts") * 3600 + F.minute("bar_ts") * 60 + F.second("bar_ts") - SESSION_START
    whole = F.col("bar_ts") == F.date_trunc("second", "bar_ts").cast("timestamp_ntz")
    daily = F.when(F.col("bar_ts") == F.to_date("bar_ts").cast("timestamp_ntz"), F.col("day"))
    by_second = F.when(whole & second.between(0, SESSION_SECONDS - 1), F.col("day") * SESSION_SECONDS + second)
    slot = F.when(F.col("bar_interval") == "1d", daily).when(F.col("bar_interval") == "1s", by_second)
    dated = bars.select(*SERIES, "bar_ts", F.to_date("bar_ts").alias("trading_date"))
    return join_small(dated, calendar, "trading_date").select(*SERIES, slot.alias("slot")).where("slot is not null")


def missing_runs(places: DataFrame, series: list[str], block: int = BLOCK) -> DataFrame:
    """``first`` and ``last`` of every run of slots that a series lacks between its own.

    Slots are compared with the one before in blocks, and blocks by their ends, so a long series is spread over tasks.
    """
    blocks = places.withColumn("_block", F.floor(F.col("slot") / block))
    before = F.lag("slot").over(Window.partitionBy(*series, "_block").orderBy("slot"))
    inside = blocks.select(*series, before.alias("_before"), "slot")
    ends = blocks.groupBy(*series, "_block").agg(F.min("slot").alias("slot"), F.max("slot").alias("_last"))
    between = ends.select(*series, F.lag("_last").over(Window.partitionBy(*series).orderBy("_block")).alias("_before"), "slot")
    return inside.union(between).where("slot - _before > 1").select(
        *series, (F.col("_before") + 1).alias("first"), (F.col("slot") - 1).alias("last"))


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """The runs of missing timestamps inside every clean series of days or seconds."""
    calendar = trading_calendar(read_table(spark, root, "trading_days"))
    gaps = missing_runs(grid_places(clean_bars_table(spark, root), calendar), SERIES)
    seconds = F.col("bar_interval") == "1s"

    def timed(rows: DataFrame, slot: str, name: str) -> DataFrame:
        day = F.when(seconds, F.floor(F.col(slot) / SESSION_SECONDS)).otherwise(F.col(slot))
        into = F.when(seconds, F.col(slot) % SESSION_SECONDS + SESSION_START).otherwise(0)
        at = F.col("trading_date").cast("timestamp_ntz") + F.make_dt_interval(secs=into.cast("decimal(18,6)"))
        return join_small(rows.withColumn("day", day), calendar, "day").withColumn(name, at).drop("day", "trading_date")

    return timed(timed(gaps, "first", "gap_start"), "last", "gap_end").select(
        *SERIES, "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).alias("n_missing"))


def closes_around(bars: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (series and ``last_ts``) with ``previous``, the latest close up to then, and ``outcome``, the next one.

    Both are looked up within the day, then among the first and last closes of other days, so a task holds one day
    of a series.
    """
    rows = bars.select(*SERIES, F.col("bar_ts").alias("ts"), "close", F.lit(False).alias("_asks")).union(
        moments.select(*SERIES, "last_ts", F.lit(None).cast("double"), F.lit(True))).withColumn("_day", F.to_date("ts"))
    near = Window.partitionBy(*SERIES, "_day")
    far = Window.partitionBy(*SERIES)

    def latest(value: str, window, *order: Column) -> Column:
        return F.last(value, ignorenulls=True).over(window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    asked = rows.select(*SERIES, "ts", "_day", "_asks", latest("close", near, F.asc("ts"), F.asc("_asks")).alias("_previous"),
                        latest("close", near, F.desc("ts"), F.desc("_asks")).alias("_outcome")).where("_asks")
    priced = F.when(~F.col("_asks"), F.col("ts"))
    days = rows.groupBy(*SERIES, "_day").agg(F.min_by("close", priced).alias("_first"), F.max_by("close", priced).alias("_last"))
    days = days.select(*SERIES, "_day", latest("_last", far, F.asc("_day")).alias("_before"),
                       latest("_first", far, F.desc("_day")).alias("_after"))
    return asked.join(days, [*SERIES, "_day"]).select(
        *SERIES, F.col("ts").alias("last_ts"), F.coalesce("_previous", "_before").alias("previous"),
        F.coalesce("_outcome", "_after").alias("outcome"))


def served_forecast_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the forecasts served by each model and day, beside those of the previous close."""
    key = ["ckpt_id", *SERIES, "last_ts"]
    served = read_table(spark, root, "served_forecasts").groupBy(*key).agg(
        F.max(F.struct("served_at", "forecast_id", "predicted_scaled", "close_min", "close_max")).alias("f"))
    price = unscale(F.col("f.predicted_scaled"), F.col("f.close_min"), F.col("f.close_max"))
    served = served.select(*key, price.alias("price"))
    around = closes_around(clean_bars_table(spark, root), served.select(*SERIES, "last_ts").distinct())
    usable = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != float("inf"))
    scored = usable & F.col("previous").isNotNull() & F.col("outcome").isNotNull()
    error = lambda forecast: F.avg(F.when(scored, F.abs(F.col(forecast) - F.col("outcome")) / F.col("outcome")))
    return served.join(around, [*SERIES, "last_ts"]).groupBy("ckpt_id", "bar_interval", F.to_date("last_ts").alias("last_date")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(usable & F.col("outcome").isNull()).alias("pending"),
        F.count_if(scored).alias("scored"), error("price").alias("mape"), error("previous").alias("naive_mape"))
