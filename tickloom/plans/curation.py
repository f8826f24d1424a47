"""Bar curation, validation, quality reporting and series catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.timefns import iso_text, run_name
from tickloom.operators import bars as B
from tickloom.operators import quality as Q
from tickloom.operators.features import select_features
from tickloom.operators.windows import n_samples
from tickloom.session import work_dir
from tickloom.sources import versions as V
from tickloom.sources.sinks import write_run_record, write_table
from tickloom.sources.tables import read_table

DAY_US = 86_400_000_000


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars")


def clean_bars_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of the bars table under ``root``."""
    return B.clean_bars(raw_bars(spark, root))


def bars_clean(spark: SparkSession, root: str) -> DataFrame:
    """The current revision of each bar, kept only when it passes the bar rules."""
    return clean_bars_table(spark, root)


def feature_target_select(spark: SparkSession, root: str) -> DataFrame:
    """Forecasting features [open, high, low, volume] and target close per clean bar."""
    return select_features(clean_bars_table(spark, root))


def bars_batch_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load raw bar records with the declared schema, keep each bar's latest
    revision and write the curated table; a rerun replaces the table."""
    out = out or work_dir(spark, "curated_bars")
    write_table(B.curated_bars(raw_bars(spark, root)), out)
    return spark.read.parquet(out)


def bar_rules_check(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Check every distinct record against the bar rules; failing records and
    their reasons go to a quarantine table."""
    folder = quarantine or work_dir(spark, "bar_checks")
    checked_path = f"{folder}/checked"
    write_table(B.rules_check(raw_bars(spark, root)), checked_path)
    checked = spark.read.parquet(checked_path)
    write_table(checked.where(~F.col("is_valid")), f"{folder}/quarantine")
    return checked


def bars_daily_etl(spark: SparkSession, root: str, out: str | None = None,
                   load_dates: list[dt.date] | None = None) -> DataFrame:
    """Daily ETL by load date, over all days or those in ``load_dates``.

    Four tables are kept under ``out``; ``daily_output`` reads them. ``records`` has every distinct record
    with the rules it breaks, ``quarantine`` the failing ones, and ``run_log`` a summary of each day. A rerun
    replaces a day in all three, also when the day has no records any more. ``clean_bars`` has the clean
    current bars of all days run so far, by month of the bar. A run rebuilds only the months that its days
    touch now or touched before.
    """
    out = out or work_dir(spark, "daily_etl")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = int((started - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    raw = raw_bars(spark, root).withColumn("load_date", F.to_date("loaded_at"))
    days = None
    if load_dates:
        # The range on loaded_at reaches the Parquet scan; the day test is exact.
        lo = dt.datetime.combine(min(load_dates), dt.time())
        hi = dt.datetime.combine(max(load_dates) + dt.timedelta(days=1), dt.time())
        raw = raw.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi))
                        & F.col("load_date").isin(load_dates))
        days = spark.createDataFrame([(d,) for d in load_dates], "load_date date")
    records = (raw.drop("vendor_note").withColumn("reasons", B.reasons_expr())
               .dropDuplicates(["bar_id"])
               .withColumn("is_valid", F.size("reasons") == 0)
               .withColumn("bar_month", F.year("bar_ts") * 100 + F.month("bar_ts"))
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "bar_month", "load_date", "bar_id")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        months = None
        if load_dates:
            # One number for each month that a record of these days falls in, before or after this run.
            before = [daily_output(spark, out, "records").where(F.col("load_date").isin(load_dates))] if V.has_parts(spark, f"{out}/records") else []
            found = {r.bar_month for rows in (records, *before) for r in rows.select("bar_month").distinct().collect()}
            months = spark.createDataFrame([(m,) for m in sorted(found)], "bar_month int")
        V.replace_parts(records, f"{out}/records", run, "load_date", days, ["bar_month"])
        V.replace_parts(records.where(~F.col("is_valid")).select("bar_id", "reasons", "load_date"), f"{out}/quarantine", run,
                        "load_date", days)
        stored = daily_output(spark, out, "records")
        touched = stored if months is None else stored.where(F.col("bar_month").isin(sorted(found)))
        clean = B.clean_bars(touched).withColumn("bar_month", F.year("bar_ts") * 100 + F.month("bar_ts"))
        V.replace_parts(clean, f"{out}/clean_bars", run, "bar_month", months, ["bar_month"])
        summary = Q.quality_by(records.select("load_date", "is_valid"), ["load_date"]).select(
            "load_date", run_name("etl", F.lit(started)).alias("run_name"), F.lit("success").alias("status"),
            "records", "errors", "rows_processed", "data_quality_score")
        V.replace_parts(summary.coalesce(1), f"{out}/run_log", run, "load_date", days)
    finally:
        records.unpersist()
    return spark.read.parquet(f"{out}/run_log/data/run={run}")


DAILY_PARTS = {"records": "load_date", "quarantine": "load_date", "run_log": "load_date", "clean_bars": "bar_month"}


def daily_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current rows of one of the tables that ``bars_daily_etl`` keeps under ``out``."""
    return V.read_parts(spark, f"{out}/{name}", DAILY_PARTS[name])


ETL_PARAMS = {"pipeline_name": "etl_pipeline", "stage": "extraction_transformation"}


def etl_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One ETL summary over the whole bars table, published as a JSON run record;
    a failure tags the record ``failed`` and re-raises."""
    out = out or work_dir(spark, "etl_runs")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        totals = Q.quality_total(B.rules_check(raw_bars(spark, root)).select("is_valid"))
        summary = totals.select(iso_text(F.lit(started)).alias("etl_timestamp"),
                                F.lit("success").alias("status"), "records", "errors",
                                "rows_processed", "data_quality_score")
        row = summary.first()
        result = spark.createDataFrame([row], summary.schema)
        write_run_record(spark, out, "etl", started, "success", ETL_PARAMS, result)
        return result
    except Exception as exc:
        write_run_record(spark, out, "etl", started, "failed", ETL_PARAMS, None, error=repr(exc))
        raise


def bars_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values of every column of the raw bars."""
    return Q.column_profile(raw_bars(spark, root))


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays and revisions of bar records per interval and load day."""
    raw = raw_bars(spark, root).where(F.col("bar_interval").isin("1d", "1s"))
    bar_end = F.when(F.col("bar_interval") == "1d", F.timestamp_add("DAY", F.lit(1), "bar_ts")) \
        .otherwise(F.timestamp_add("SECOND", F.lit(1), "bar_ts"))
    delay_us = F.timestamp_diff("MICROSECOND", bar_end, F.col("loaded_at"))
    records = (raw.select("bar_id", "bar_interval", F.to_date("loaded_at").alias("load_date"),
                          delay_us.alias("delay_us"))
               .dropDuplicates(["bar_id"]))
    per_day = records.groupBy("bar_interval", "load_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_us") > F.lit(DAY_US)).alias("late_records"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))
    firsts = (raw.groupBy(*B.BAR_KEY).agg(F.min(F.struct("loaded_at", "bar_id")).alias("f"))
              .groupBy("bar_interval", F.to_date("f.loaded_at").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    return per_day.join(firsts, ["bar_interval", "load_date"], "left").select(
        "bar_interval", "load_date", "records", "late_records", "max_delay_seconds",
        (F.col("records") - F.coalesce("firsts", F.lit(0))).cast("long").alias("revisions"))


def symbol_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Instrument ids for records delivered without one, by normalised symbol."""
    instruments = read_table(spark, root, "instruments").select("instrument_id", "symbol")
    return B.resolve_symbols(raw_bars(spark, root).select("bar_id", "instrument_id", "symbol"),
                             instruments)


def series_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*B.SERIES).agg(F.count(F.lit(1)).alias("n_bars"),
                                        F.min("bar_ts").alias("first_ts"),
                                        F.max("bar_ts").alias("last_ts"))


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every clean series with its length, time range and sample count at window 50."""
    cat = series_stats(clean_bars_table(spark, root))
    return cat.select(*B.SERIES, "n_bars", "first_ts", "last_ts",
                      n_samples(F.col("n_bars")).alias("n_samples"))


def instrument_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Every listed instrument with its clean daily coverage, bars or not."""
    daily = clean_bars_table(spark, root).where(F.col("bar_interval") == "1d")
    cover = daily.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n_bars"),
                                               F.min("bar_ts").alias("first_ts"),
                                               F.max("bar_ts").alias("last_ts"))
    inst = read_table(spark, root, "instruments")
    n = F.coalesce("n_bars", F.lit(0).cast("long"))
    return inst.join(cover, "instrument_id", "left").select(
        "instrument_id", "symbol", F.btrim("name").alias("name"), "exchange",
        F.col("delisted_on").isNull().alias("is_listed"), n.alias("n_bars"), "first_ts", "last_ts",
        n_samples(n).alias("n_samples"))

