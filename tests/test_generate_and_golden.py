"""Typed generation laws and small golden cases built in the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tickloom.operators import sampling as S
from tickloom.operators import windows as W
from tickloom.plans import generation as G
from tickloom.sources import generate as GEN
from tests.conftest import sf_dir


def test_keyed_draws_match_golden_values(spark):
    df = GEN.generate_wide(spark, [("Open", "float"), ("Volume", "int")], 3, seed=42,
                           as_of=dt.datetime(2027, 1, 1))
    rows = sorted(df.collect())
    assert [round(r.Open, 8) for r in rows] == [41.78531703, 22.8521928, 97.77920357]
    assert [r.Volume for r in rows] == [21, 586, 53]


def test_wide_table_is_partitioning_independent(spark):
    cols = [("a", "float"), ("b", "int"), ("c", "string"), ("d", "bool"), ("e", "date"),
            ("f", "timestamp")]
    at = dt.datetime(2027, 1, 1, 12, 0, 0)
    one = GEN.generate_wide(spark, cols, 500, seed=7, as_of=at, num_partitions=1).collect()
    many = GEN.generate_wide(spark, cols, 500, seed=7, as_of=at, num_partitions=7).collect()
    assert sorted(one) == sorted(many)
    for r in one:
        assert 0 <= r.a < 100 and 0 <= r.b <= 999 and r.c.startswith("c_")
        assert 0 <= (at.date() - r.e).days <= 29
        assert 0 <= (at - r.f).total_seconds() <= 86399


def test_unknown_type_raises_before_any_job(spark):
    with pytest.raises(GEN.UnsupportedType):
        GEN.generate_wide(spark, [("x", "decimal")], 10, seed=1)


def test_typed_table_generate_laws(spark):
    root = sf_dir("sf0.001")
    specs = spark.read.parquet(f"{root}/type_specs.parquet")
    valid = {r.spec_id: r.valid for r in G.typed_spec_validate(spark, root).collect()}
    out = G.typed_table_generate(spark, root)
    counts = {r.spec_id: r.n for r in out.groupBy("spec_id").agg(F.count("*").alias("n")).collect()}
    expected = {r.spec_id: r.n_rows * r.k for r in specs.groupBy("spec_id").agg(
        F.max("n_rows").alias("n_rows"), F.count("*").alias("k")).collect() if valid[r.spec_id] and r.n_rows}
    assert counts == expected
    assert out.where(F.col("value").isNull()).count() == 0
    small = out.where(F.col("spec_id") != 8)
    ints = small.where(F.col("spark_type") == "bigint").select(F.col("value").cast("long").alias("v"))
    assert ints.where((F.col("v") < 0) | (F.col("v") > 999)).count() == 0
    dbl = small.where(F.col("spark_type") == "double").select(F.col("value").cast("double").alias("v"))
    assert dbl.where((F.col("v") < 0) | (F.col("v") >= 100) | F.col("v").isNull()).count() == 0
    seeded = out.where(F.col("spec_id") == 2).orderBy("row_idx", "position").collect()
    again = G.typed_table_generate(spark, root).where(F.col("spec_id") == 2).orderBy(
        "row_idx", "position").collect()
    assert seeded == again


def test_ohlcv_dummy(spark):
    df = G.ohlcv_dummy_generate(spark, sf_dir("sf0.001"))
    assert df.columns == ["row_idx", "Open", "High", "Low", "Close", "Volume"]
    assert df.count() == 1500
    bad = df.where((F.col("Open") < 0) | (F.col("Open") >= 100) | (F.col("Volume") < 0) |
                   (F.col("Volume") > 999))
    assert bad.count() == 0


def test_split_sizes_match_binary_truncation():
    assert S.split_sizes(1450, (0.7, 0.15)) == [1014, 217, 219]
    assert S.holdout_sizes(150, 0.2) == (120, 30)
    assert S.split_sizes(0, (0.7, 0.15)) == [0, 0, 0]


def test_three_way_split_exact_and_batched(spark):
    keys = spark.range(1450).withColumnRenamed("id", "sample_idx")
    split = S.three_way_split(keys, ["sample_idx"], 42, 1450)
    sizes = {r.split: r.n for r in split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"train": 1014, "val": 217, "test": 219}
    again = S.three_way_split(keys.repartition(7), ["sample_idx"], 42, 1450)
    assert sorted(split.collect()) == sorted(again.collect())
    batches = S.eval_batches(split.where(F.col("split") != "train"))
    per = batches.groupBy("split", "batch_id").count().groupBy("split").agg(
        F.count("*").alias("nb"), F.min("count").alias("last"))
    assert {r.split: (r.nb, r.last) for r in per.collect()} == {"val": (7, 25), "test": (7, 27)}
    epochs = S.epoch_batches(split.where(F.col("split") == "train"), ["sample_idx"], 42, 1014, epochs=20)
    assert epochs.select("epoch", "batch_id").distinct().count() == 640
    assert epochs.where("epoch = 1 AND batch_id = 31").count() == 22


def test_scaling_and_windows_golden(spark):
    from tickloom.operators import features as FE
    rows = [Row(s=1, t=i, f=float(v), c=7.0, y=float(y))
            for i, (v, y) in enumerate(zip([10, 20, 30, 40, 50], [1, 3, 2, 5, 4]))]
    df = spark.createDataFrame(rows)
    stats = FE.minmax_stats(df, ["s"], ["f", "c", "y"])
    scaled = FE.minmax_scale(df, stats, ["s"], ["s", "t"], ["f", "c", "y"])
    pos = W.positions(scaled, ["s"], "t")
    got = W.sliding_windows(pos, ["s"], "t", ["f_s", "c_s"], "y_s", window=2, block_rows=3, dtype="double")
    out = sorted((r.sample_idx, r.x, r.y) for r in got.collect())
    assert out == [(0, [[0.0, 0.0], [0.25, 0.0]], 0.25), (1, [[0.25, 0.0], [0.5, 0.0]], 1.0),
                   (2, [[0.5, 0.0], [0.75, 0.0]], 0.75)]
    none = W.sliding_windows(pos, ["s"], "t", ["f_s", "c_s"], "y_s", window=5, block_rows=8)
    assert none.count() == 0


def test_blocked_windows_equal_plain_windows(spark):
    from pyspark.sql import Window
    n = 1000
    df = spark.range(n).select(F.lit("a").alias("s"), F.col("id").alias("t"),
                               F.sin(F.col("id")).alias("v"), F.cos(F.col("id")).alias("w"))
    pos = W.positions(df, ["s"], "t", n_ranges=5)
    blocked = W.sliding_windows(pos, ["s"], "t", ["v"], "w", window=7, block_rows=64, dtype="double")
    w = Window.partitionBy("s").orderBy("t")
    plain = (df.withColumn("i", F.row_number().over(w) - 1)
             .select("s", F.col("i").alias("sample_idx"),
                     F.collect_list(F.array("v")).over(w.rowsBetween(0, 6)).alias("x"),
                     F.lead("w", 7).over(w).alias("y"))
             .where(F.col("sample_idx") <= n - 8))
    assert blocked.count() == n - 7
    assert sorted((r.sample_idx, r.x, r.y) for r in blocked.collect()) == \
        sorted((r.sample_idx, r.x, r.y) for r in plain.collect())


def test_positions_keep_the_range_partitioning(spark):
    df = spark.range(5000).select(F.lit("a").alias("s"), (F.col("id") * 3).alias("t"))
    pos = W.positions(df, ["s"], "t", n_ranges=5)
    assert pos.rdd.getNumPartitions() == 5
    assert sorted((r.t, r.pos) for r in pos.collect()) == [(3 * i, i) for i in range(5000)]


def test_positional_code_golden(spark):
    df = spark.createDataFrame([Row(x=[[0.0] * 4, [0.0] * 4])])
    got = df.select(W.add_positional_encoding(F.col("x"), 4).alias("p")).collect()[0].p[1]
    assert [round(v, 8) for v in got] == [0.84147098, 0.54030231, 0.00999983, 0.99995]


def test_epoch_copies_are_made_after_the_rows_are_spread(spark, monkeypatch):
    plans, rank = [], S.random_rank
    monkeypatch.setattr(S, "random_rank", lambda df, *a, **k: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or rank(df, *a, **k))
    rows = S.epoch_batches(spark.range(50).toDF("k"), ["k"], 1, 50, epochs=3, batch_size=8)
    assert rows.count() == 150
    assert plans[0].index("Generate") < plans[0].index("Exchange")  # a plan is printed from its last step
