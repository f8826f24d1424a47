"""Typed table generation from the column specs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources import generate as G
from tickloom.sources.tables import read_table

OHLCV_SPEC = 1


def typed_spec_validate(spark: SparkSession, root: str) -> DataFrame:
    """Which specs can be generated and which unsupported types reject the others."""
    return G.validate_specs(read_table(spark, root, "type_specs"))


def typed_table_generate(spark: SparkSession, root: str) -> DataFrame:
    """Every valid spec generated in long form, one row per cell."""
    return G.generate_long(read_table(spark, root, "type_specs"))


def ohlcv_dummy_generate(spark: SparkSession, root: str, spec_id: int = OHLCV_SPEC) -> DataFrame:
    """The stand-in OHLCV table of one spec: independent random prices and
    volumes with the row index kept as time."""
    spec = (read_table(spark, root, "type_specs").where(F.col("spec_id") == spec_id)
            .orderBy("position").collect())
    if not spec:
        raise ValueError(f"no spec {spec_id}")
    columns = [(r["column_name"], r["type_name"]) for r in spec]
    first = spec[0]
    return G.generate_wide(spark, columns, int(first["n_rows"]), seed=first["seed"], as_of=first["as_of"])
