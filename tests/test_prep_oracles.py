"""Curation and forecasting-preparation queries against their reference SQL."""

import pytest

from tickloom.plans import curation as C
from tickloom.plans import curation_sql as CS
from tickloom.plans import forecasting as FC
from tickloom.plans import forecasting_sql as FS
from tests.conftest import sf_dir
from tests.oracle import assert_matches

BAR_KEY = ["instrument_id", "bar_interval", "bar_ts"]
SERIES = ["instrument_id", "bar_interval"]
SAMPLE_KEY = SERIES + ["sample_idx"]

CASES = [
    (C.bars_clean, CS.BARS_CLEAN_SQL, BAR_KEY),
    (C.feature_target_select, CS.FEATURE_TARGET_SELECT_SQL, BAR_KEY),
    (C.bars_batch_ingest, CS.BARS_BATCH_INGEST_SQL, BAR_KEY),
    (C.bar_rules_check, CS.BAR_RULES_CHECK_SQL, ["bar_id"]),
    (C.bars_column_profile, CS.BARS_COLUMN_PROFILE_SQL, ["column_name"]),
    (C.late_bar_report, CS.LATE_BAR_REPORT_SQL, ["bar_interval", "load_date"]),
    (C.symbol_resolution, CS.SYMBOL_RESOLUTION_SQL, ["bar_id"]),
    (C.series_catalog, CS.SERIES_CATALOG_SQL, SERIES),
    (C.instrument_series_report, CS.INSTRUMENT_SERIES_REPORT_SQL, ["instrument_id"]),
    (FC.series_minmax_stats, FS.SERIES_MINMAX_STATS_SQL, SERIES),
    (FC.series_minmax_scale, FS.SERIES_MINMAX_SCALE_SQL, BAR_KEY),
    (FC.scale_with_fitted_stats, FS.SCALE_WITH_FITTED_STATS_SQL, BAR_KEY),
    (FC.unscale_forecasts, FS.UNSCALE_FORECASTS_SQL, ["pred_id"]),
    (FC.sliding_window_samples, FS.SLIDING_WINDOW_SAMPLES_SQL, SAMPLE_KEY),
    (FC.sample_lookup, FS.SAMPLE_LOOKUP_SQL, SERIES + ["requested"]),
    (FC.window_flatten, FS.WINDOW_FLATTEN_SQL, SAMPLE_KEY),
    (FC.positional_encoding, FS.POSITIONAL_ENCODING_SQL, SAMPLE_KEY),
    (FC.hot_series_windows, FS.HOT_SERIES_WINDOWS_SQL, ["sample_idx"]),
    (FC.forecast_baselines, FS.FORECAST_BASELINES_SQL, SERIES),
    (FC.three_way_split, FS.THREE_WAY_SPLIT_SQL, SAMPLE_KEY),
    (FC.eval_batches, FS.EVAL_BATCHES_SQL, SAMPLE_KEY),
    (FC.train_epoch_batches, FS.TRAIN_EPOCH_BATCHES_SQL, ["epoch"] + SAMPLE_KEY),
    (FC.events_hourly_bars, FS.EVENTS_HOURLY_BARS_SQL, ["event_type", "hour"]),
    (FC.events_hourly_windows, FS.EVENTS_HOURLY_WINDOWS_SQL, ["event_type", "sample_idx"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql, key):
    root = sf_dir(folder)
    assert_matches(query(spark, root), sql, root, key=key)
