"""Daily ETL: per-day totals, stored outputs and reruns of one day."""

import tempfile

from pyspark.sql import functions as F

from tickloom.operators import bars as B
from tickloom.plans import curation as C


def test_day_totals_stored_rows_and_rerun(spark, odd):
    out = tempfile.mkdtemp(prefix="tickloom-etl-test-")
    first = {r.load_date: r for r in C.bars_daily_etl(spark, odd, out=out).collect()}
    raw = C.raw_bars(spark, odd).dropDuplicates(["bar_id"])
    per_day = {r.d: r.n for r in raw.groupBy(F.to_date("loaded_at").alias("d")).count()
               .withColumnRenamed("count", "n").collect()}
    assert {d: r.records for d, r in first.items()} == per_day
    stored = C.daily_output(spark, out, "records")
    assert stored.count() == sum(per_day.values())
    assert C.daily_output(spark, out, "quarantine").count() == sum(r.errors for r in first.values())
    assert all(r.rows_processed == r.records and r.status == "success" for r in first.values())

    day = sorted(first)[len(first) // 2]
    again = C.bars_daily_etl(spark, odd, out=out, load_dates=[day]).collect()
    assert [(r.load_date, r.records, r.errors) for r in again] == \
        [(day, first[day].records, first[day].errors)]
    assert C.daily_output(spark, out, "records").count() == sum(per_day.values())


def test_clean_bars_are_published_and_mended_records_leave_quarantine(spark, odd, tmp_path):
    rows = C.raw_bars(spark, odd)
    bad = C.bar_rules_check(spark, odd).where("not is_valid").first().bar_id
    for name, bars in (("before", rows), ("after", rows.where(F.col("bar_id") != bad))):
        bars.write.parquet(str(tmp_path / name / "bars.parquet"))
    day = rows.where(F.col("bar_id") == bad).select(F.to_date("loaded_at").alias("d")).first().d
    out = str(tmp_path / "out")
    C.bars_daily_etl(spark, str(tmp_path / "before"), out=out)
    key = ["instrument_id", "bar_interval", "bar_ts", "bar_id"]
    published = lambda: {tuple(r) for r in C.daily_output(spark, out, "clean_bars").select(*key).collect()}
    assert published() == {tuple(r) for r in C.bars_clean(spark, odd).select(*key).collect()}
    quarantined = lambda: C.daily_output(spark, out, "quarantine").where(F.col("bar_id") == bad).count()
    assert quarantined() == 1
    C.bars_daily_etl(spark, str(tmp_path / "after"), out=out, load_dates=[day])
    assert quarantined() == 0
    assert published() == {tuple(r) for r in C.bars_clean(spark, str(tmp_path / "after")).select(*key).collect()}


def test_a_rerun_clears_an_emptied_day_and_leaves_other_months_alone(spark, odd, tmp_path):
    rows = C.raw_bars(spark, odd).persist()
    # The load day with the fewest months of bars, so that others stay untouched.
    loaded = F.to_date("loaded_at").alias("d")
    day = rows.groupBy(loaded).agg(F.count_distinct(F.trunc("bar_ts", "month")).alias("n"), F.count("*").alias("c")).orderBy("n", F.desc("c")).first().d
    rest = rows.where(F.to_date("loaded_at") != day)
    for name, bars in (("before", rows), ("after", rest)):
        bars.write.parquet(str(tmp_path / name / "bars.parquet"))
    out = str(tmp_path / "out")
    C.bars_daily_etl(spark, str(tmp_path / "before"), out=out)
    assert C.bars_daily_etl(spark, str(tmp_path / "after"), out=out, load_dates=[day]).count() == 0
    for name in ("records", "quarantine", "run_log"):
        assert C.daily_output(spark, out, name).where(F.col("load_date") == day).count() == 0
    bars = lambda df: sorted(map(tuple, df.select("instrument_id", "bar_interval", "bar_ts", "bar_id", "close").collect()), key=repr)
    assert bars(C.daily_output(spark, out, "clean_bars")) == bars(C.bars_clean(spark, str(tmp_path / "after")))
    months = spark.read.parquet(f"{out}/clean_bars/data").groupBy("run").agg(F.collect_set("bar_month").alias("m")).orderBy("run").collect()
    touched = {r.m for r in rows.where(F.to_date("loaded_at") == day).select((F.year("bar_ts") * 100 + F.month("bar_ts")).alias("m")).distinct().collect()}
    assert len(months[0].m) > len(touched) and all(set(r.m) <= touched for r in months[1:])
    # The same day comes back, then all days run again.
    C.bars_daily_etl(spark, str(tmp_path / "before"), out=out, load_dates=[day])
    assert bars(C.daily_output(spark, out, "clean_bars")) == bars(C.bars_clean(spark, odd))
    C.bars_daily_etl(spark, str(tmp_path / "after"), out=out)
    assert bars(C.daily_output(spark, out, "clean_bars")) == bars(C.bars_clean(spark, str(tmp_path / "after")))


def test_days_can_run_one_after_another(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    days = [r.d for r in C.raw_bars(spark, odd).groupBy(F.to_date("loaded_at").alias("d")).count().orderBy(F.desc("count")).limit(3).collect()]
    for day in days:
        assert C.bars_daily_etl(spark, odd, out=out, load_dates=[day]).count() == 1
    seen = C.raw_bars(spark, odd).where(F.to_date("loaded_at").isin(days))
    assert C.daily_output(spark, out, "clean_bars").count() == B.clean_bars(seen).count()
    assert C.daily_output(spark, out, "run_log").count() == 3
