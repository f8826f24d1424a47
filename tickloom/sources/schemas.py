"""Declared schemas of the input tables.

Reading with a declared schema keeps a job from silently adapting to a
changed vendor file; ``tables.read_table`` fails when a file disagrees.
"""

from __future__ import annotations

from pyspark.sql import types as T

BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("bar_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("vendor_note", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("lot_size", T.IntegerType()),
])

SIGNALS = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("ret_1d", T.DoubleType()),
    T.StructField("ret_5d", T.DoubleType()),
    T.StructField("vol_10d", T.DoubleType()),
    T.StructField("volume_z", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RUN_METRICS = T.StructType([
    T.StructField("rows_processed", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("train_samples", T.LongType()),
    T.StructField("test_samples", T.LongType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("test_loss", T.DoubleType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("metrics", RUN_METRICS),
    T.StructField("error_text", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("split_pos", T.LongType()),
    T.StructField("signal_id", T.LongType()),
    T.StructField("bar_id", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
])

MODEL_CONFIG = T.StructType([
    T.StructField("input_size", T.IntegerType()),
    T.StructField("seq_len", T.IntegerType()),
    T.StructField("output_size", T.IntegerType()),
    T.StructField("hidden_size", T.IntegerType()),
    T.StructField("num_layers", T.IntegerType()),
    T.StructField("bidirectional", T.BooleanType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("n_blocks", T.IntegerType()),
    T.StructField("n_layers", T.IntegerType()),
    T.StructField("d_model", T.IntegerType()),
    T.StructField("nhead", T.IntegerType()),
    T.StructField("dim_feedforward", T.IntegerType()),
])

CHECKPOINTS = T.StructType([
    T.StructField("ckpt_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("tensor_name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
    T.StructField("config", MODEL_CONFIG),
    T.StructField("saved_at", T.TimestampNTZType()),
])

TYPE_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("seed", T.LongType()),
    T.StructField("as_of", T.TimestampNTZType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TRADING_DAYS = T.StructType([
    T.StructField("day_id", T.LongType()),
    T.StructField("trading_date", T.DateType()),
])

SERVED_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("ckpt_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("served_at", T.TimestampNTZType()),
    T.StructField("predicted_scaled", T.DoubleType()),
    T.StructField("close_min", T.DoubleType()),
    T.StructField("close_max", T.DoubleType()),
])

DECLARED = {
    "bars": BARS,
    "instruments": INSTRUMENTS,
    "signals": SIGNALS,
    "runs": RUNS,
    "predictions": PREDICTIONS,
    "checkpoints": CHECKPOINTS,
    "type_specs": TYPE_SPECS,
    "trading_days": TRADING_DAYS,
    "served_forecasts": SERVED_FORECASTS,
    "events": EVENTS,
    "embeddings": EMBEDDINGS,
}
