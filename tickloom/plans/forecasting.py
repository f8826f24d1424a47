"""Preparing forecasting samples: scaling, windows, splits and batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.timefns import hour_start
from tickloom.operators import features as FE
from tickloom.operators import sampling as S
from tickloom.operators import windows as W
from tickloom.operators.bars import SERIES
from tickloom.plans.curation import clean_bars_table, series_stats
from tickloom.sources.tables import read_table

KEY = SERIES + ["bar_ts"]
SCALED_FEATURES = [f"{c}_s" for c in FE.FEATURES]
SCALED_TARGET = "close_s"
SEED = 42
FIT_CUTOFF = dt.datetime(2025, 1, 1)
HOT_SERIES = (99999000001, "1s")


def scaled_bars(clean: DataFrame) -> DataFrame:
    """Clean bars scaled per series, features and target column by column."""
    stats = FE.minmax_stats(clean, SERIES)
    return FE.minmax_scale(clean, stats, SERIES, KEY)


def samples_of(scaled: DataFrame, window: int = W.WINDOW,
               block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sliding-window samples of scaled bars: ``x`` is ``window`` rows of the
    scaled features, ``y`` the next row's scaled close, ``target_ts`` its time."""
    positioned = W.positions(scaled, SERIES, "bar_ts")
    return W.sliding_windows(positioned, SERIES, "bar_ts", SCALED_FEATURES, SCALED_TARGET,
                             window=window, block_rows=block_rows, target_order_name="target_ts")


def samples_table(spark: SparkSession, root: str) -> DataFrame:
    return samples_of(scaled_bars(clean_bars_table(spark, root)))


def series_minmax_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-series minimum and maximum of every feature and the target."""
    return FE.minmax_stats(clean_bars_table(spark, root), SERIES)


def series_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every clean bar scaled to [0, 1] with its own series' statistics."""
    return scaled_bars(clean_bars_table(spark, root))


def scale_with_fitted_stats(spark: SparkSession, root: str,
                            cutoff: dt.datetime = FIT_CUTOFF) -> DataFrame:
    """Scale all clean bars with statistics fitted only on bars before ``cutoff``."""
    clean = clean_bars_table(spark, root)
    stats = FE.minmax_stats(clean.where(F.col("bar_ts") < F.lit(cutoff)), SERIES)
    joined = clean.join(stats, SERIES)
    return joined.select(*KEY, (F.col("bar_ts") < F.lit(cutoff)).alias("fitted"), *[
        FE.scaled(F.col(c), F.col(f"{c}_min"), F.col(f"{c}_max")).alias(f"{c}_s") for c in FE.SCALED])


def unscale_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Logged scaled forecasts mapped back to prices with their series' close range."""
    clean = clean_bars_table(spark, root)
    stats = FE.minmax_stats(clean, SERIES).select(*SERIES, "close_min", "close_max")
    preds = (read_table(spark, root, "predictions").where(F.col("task") == "forecast")
             .select("pred_id", "run_id", "bar_id", "actual", "predicted")
             .dropDuplicates(["pred_id"]))
    located = preds.join(clean.select("bar_id", *KEY), "bar_id").join(stats, SERIES)
    lo, hi = F.col("close_min"), F.col("close_max")
    return located.select("pred_id", "run_id", "bar_id", *KEY,
                          FE.unscale(F.col("actual"), lo, hi).alias("actual_price"),
                          FE.unscale(F.col("predicted"), lo, hi).alias("predicted_price"))


def sliding_window_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples of 50 scaled feature rows and the next scaled close, per series."""
    return samples_table(spark, root)


LOOKUP_POSITIONS = (0, 1000, -1)


def sample_lookup(spark: SparkSession, root: str,
                  requested: tuple[int, ...] = LOOKUP_POSITIONS) -> DataFrame:
    """Each series' sample count and the samples at the given positions
    (negative positions count from the end), built from only the rows they use."""
    clean = clean_bars_table(spark, root)
    counts = series_stats(clean).select(*SERIES, W.n_samples(F.col("n_bars")).alias("n_samples"))
    req = counts.withColumn("requested", F.explode(F.array(*[F.lit(p).cast("long") for p in requested])))
    idx = F.when(F.col("requested") < 0, F.col("n_samples") + F.col("requested")).otherwise(F.col("requested"))
    req = req.withColumn("sample_idx", idx).where((F.col("sample_idx") >= 0) &
                                                  (F.col("sample_idx") < F.col("n_samples")))
    positioned = W.positions(scaled_bars(clean), SERIES, "bar_ts")
    got = W.windows_at(positioned, req.select(*SERIES, "requested", "sample_idx"), SERIES, "bar_ts",
                       SCALED_FEATURES, SCALED_TARGET, target_order_name="target_ts")
    return got.join(req.select(*SERIES, "requested", "n_samples"), [*SERIES, "requested"]).select(
        *SERIES, "requested", "sample_idx", "n_samples", "x", "y")


def window_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each 50 x 4 window as one time-major vector of 200 values."""
    s = samples_table(spark, root)
    return s.select(*SERIES, "sample_idx", W.flatten_windows(s).alias("x_flat"), "y")


def positional_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Each window with the sinusoidal position code added channel by channel."""
    d = len(SCALED_FEATURES)
    W.check_encoding_sizes(d, W.WINDOW)
    s = samples_table(spark, root)
    return s.select(*SERIES, "sample_idx", W.add_positional_encoding(F.col("x"), d).alias("x_pe"))


def hot_series_windows(spark: SparkSession, root: str, instrument_id: int = HOT_SERIES[0],
                       bar_interval: str = HOT_SERIES[1]) -> DataFrame:
    """Samples of one long series, built in parallel blocks rather than one task."""
    clean = clean_bars_table(spark, root).where(
        (F.col("instrument_id") == instrument_id) & (F.col("bar_interval") == bar_interval))
    return samples_of(scaled_bars(clean)).select("sample_idx", "target_ts", "x", "y")


def forecast_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the previous-close and series-mean forecasters per series."""
    positioned = W.positions(scaled_bars(clean_bars_table(spark, root)).select(*KEY, SCALED_TARGET),
                             SERIES, "bar_ts")
    pairs = W.previous_and_target(positioned, SERIES, SCALED_TARGET)
    return pairs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg((F.col("prev") - F.col("y")) ** 2).alias("naive_mse"),
        F.var_pop("y").alias("mean_mse"))


def sample_keys(clean: DataFrame) -> DataFrame:
    """(series, sample_idx) of every sample, derived from series lengths alone."""
    counts = series_stats(clean).select(*SERIES, W.n_samples(F.col("n_bars")).alias("n"))
    return W.chunked_range(counts, "n", out="sample_idx").select(*SERIES, "sample_idx")


def sample_count(clean: DataFrame) -> int:
    """Number of samples over all series, from series lengths (a small aggregate)."""
    counts = series_stats(clean).select(W.n_samples(F.col("n_bars")).alias("n"))
    return int(counts.agg(F.sum("n")).first()[0] or 0)


def split_samples(clean: DataFrame, seed=SEED, ratios: tuple[float, float] = (0.7, 0.15)) -> DataFrame:
    """Every sample of clean bars with its split and its rank in the split."""
    return S.three_way_split(sample_keys(clean), [*SERIES, "sample_idx"], seed, sample_count(clean), ratios)


def three_way_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 70 / 15 / rest random split of all samples with in-split ranks."""
    return split_samples(clean_bars_table(spark, root))


def eval_batches(spark: SparkSession, root: str, batch_size: int = 32) -> DataFrame:
    """Ordered batches of 32 over the validation and test splits."""
    held = split_samples(clean_bars_table(spark, root)).where(F.col("split").isin("val", "test"))
    return S.eval_batches(held, batch_size).select(*SERIES, "sample_idx", "split", "batch_id",
                                                   "pos_in_batch")


def train_epoch_batches(spark: SparkSession, root: str, epochs: int = 20,
                        batch_size: int = 32, seed=SEED) -> DataFrame:
    """Training batches of 32 in a fresh random order every epoch."""
    clean = clean_bars_table(spark, root)
    train = split_samples(clean, seed).where(F.col("split") == "train").select(*SERIES, "sample_idx")
    n_train = S.split_sizes(sample_count(clean), (0.7, 0.15))[0]
    return S.epoch_batches(train, [*SERIES, "sample_idx"], seed, n_train, epochs, batch_size).select(
        "epoch", *SERIES, "sample_idx", "batch_id")


def events_bars(events: DataFrame) -> DataFrame:
    """Hourly OHLCV bars per event type from an event stream."""
    kept = events.where(F.col("ts").isNotNull() & F.col("event_type").isNotNull() &
                        F.col("value").isNotNull() & ~F.isnan("value")).dropDuplicates()
    hourly = kept.groupBy("event_type", hour_start(F.col("ts")).alias("hour")).agg(
        F.min(F.struct("ts", "event_id", "value")).alias("_first"),
        F.max(F.struct("ts", "event_id", "value")).alias("_last"),
        F.max("value").alias("high"), F.min("value").alias("low"),
        F.count(F.lit(1)).alias("volume"))
    return hourly.select("event_type", "hour", F.col("_first.value").alias("open"), "high", "low",
                         F.col("_last.value").alias("close"), "volume")


def events_hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per event type of the shared event table."""
    return events_bars(read_table(spark, root, "events"))


def events_windows(bars: DataFrame) -> DataFrame:
    stats = FE.minmax_stats(bars, ["event_type"])
    scaled = FE.minmax_scale(bars, stats, ["event_type"], ["event_type", "hour"])
    positioned = W.positions(scaled, ["event_type"], "hour")
    return W.sliding_windows(positioned, ["event_type"], "hour", SCALED_FEATURES, SCALED_TARGET,
                             target_order_name="target_hour")


def events_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Scaled 50-hour windows of hourly event bars and the next hour's close."""
    return events_windows(events_hourly_bars(spark, root))
