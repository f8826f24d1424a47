"""Stored network weights: loading, inventory, saving and reading back.

A checkpoint is the set of rows of one ``ckpt_id``: one row per tensor with its
shape, row-major float values and the model configuration. Weights are small
next to the samples, but not free: ``load_models``, for the one model that a job trains,
checks their size before anything reaches the driver. Scoring any number of checkpoints
sends them to tasks as rows (``scoring.score_series``).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.schemas import CHECKPOINTS

MAX_WEIGHT_VALUES = 64_000_000
CKPT_COLUMNS = ["ckpt_id", "model_name", "model_kind", "tensor_name", "shape", "values", "config"]


def shape_size(shape: Column) -> Column:
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))


def inventory(ckpts: DataFrame) -> DataFrame:
    """Tensor and parameter counts per checkpoint, and whether every tensor's
    values fill its shape."""
    return ckpts.groupBy("ckpt_id").agg(
        F.first("model_name").alias("model_name"), F.first("model_kind").alias("model_kind"),
        F.count(F.lit(1)).alias("n_tensors"), F.sum(shape_size(F.col("shape"))).alias("n_params"),
        F.bool_and(F.size("values") == shape_size(F.col("shape"))).alias("consistent"))


def load_models(ckpts: DataFrame, max_values: int = MAX_WEIGHT_VALUES) -> dict[int, dict]:
    """Weights of the selected checkpoints as NumPy arrays, keyed by ckpt_id.

    Raises if the selection holds more than ``max_values`` weights, so a wrong
    filter cannot pull a large table into the driver.
    """
    total = ckpts.agg(F.sum(F.size("values"))).first()[0] or 0
    if total > max_values:
        raise ValueError(f"selected checkpoints hold {total} weights, above {max_values}")
    return assemble({**r.asDict(), "config": r["config"].asDict()} for r in ckpts.select(*CKPT_COLUMNS).collect())


def assemble(rows: Iterable[dict]) -> dict[int, dict]:
    """Models from checkpoint rows, one row for each tensor."""
    models: dict[int, dict] = {}
    for r in rows:
        m = models.setdefault(int(r["ckpt_id"]), {
            "name": r["model_name"], "kind": r["model_kind"], "cfg": dict(r["config"]), "params": {}})
        shape = tuple(int(d) for d in r["shape"])
        values = np.asarray(r["values"], dtype=np.float32)
        if values.size != int(np.prod(shape, dtype=np.int64)):
            raise ValueError(f"tensor {r['tensor_name']} of checkpoint {r['ckpt_id']} does not fill {shape}")
        m["params"][r["tensor_name"]] = values.astype(np.float64).reshape(shape)
    return models


def to_rows(spark: SparkSession, models: dict[int, dict], saved_at=None) -> DataFrame:
    """Checkpoint rows of in-memory weights (float32 values, row-major)."""
    import datetime as dt

    saved_at = saved_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fields = [f.name for f in CHECKPOINTS["config"].dataType.fields]
    rows = []
    for cid, m in models.items():
        cfg = tuple(m["cfg"].get(f) for f in fields)
        for name, arr in m["params"].items():
            a = np.asarray(arr, dtype=np.float32)
            rows.append((int(cid), m["name"], m["kind"], name, [int(d) for d in a.shape],
                         [float(v) for v in a.reshape(-1)], cfg, saved_at))
    return spark.createDataFrame(rows, CHECKPOINTS)


def save(ckpts: DataFrame, path: str) -> None:
    """Write checkpoint rows, weights with their configuration, one folder per checkpoint."""
    ckpts.select(*CKPT_COLUMNS, "saved_at").write.mode("overwrite").partitionBy("ckpt_id").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    # The id comes back from folder names, so its type has to be restored.
    return spark.read.parquet(path).withColumn("ckpt_id", F.col("ckpt_id").cast("long")).select(*CKPT_COLUMNS, "saved_at")
