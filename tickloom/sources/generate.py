"""Typed random table generator.

A spec is an ordered list of (column name, type name). Type names are matched
after lower-casing, without trimming. Every cell is an independent keyed draw on
(seed, column name, row index), so a seeded table is the same under any
partitioning and on retried tasks; an unseeded spec takes a fresh seed per run.
Rows are generated where they are used: ``spark.range`` for a wide table, and a
chunked range for the long form, so no task builds a whole large table.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.draws import uniform_of_text
from tickloom.operators.joins import join_small
from tickloom.operators.windows import chunked_range

# Accepted type names (after lower-casing) and the Spark type each produces.
SPARK_TYPES = {
    "int": "bigint", "integer": "bigint",
    "float": "double", "double": "double",
    "string": "string", "str": "string",
    "bool": "boolean", "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz", "datetime": "timestamp_ntz",
}


class UnsupportedType(ValueError):
    """A spec names a column type the generator does not produce."""


def supported(type_name: Column) -> Column:
    return F.lower(type_name).isin(list(SPARK_TYPES))


def validate_specs(specs: DataFrame) -> DataFrame:
    """One row per spec: column count, the unsupported type names (sorted,
    distinct, as written) and whether the spec can be generated."""
    agg = specs.groupBy("spec_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.array_sort(F.collect_set(F.when(~supported(F.col("type_name")), F.col("type_name"))))
        .alias("bad_types"))
    return agg.select("spec_id", "n_columns", (F.size("bad_types") == 0).alias("valid"), "bad_types")


def run_seed() -> int:
    return random.SystemRandom().getrandbits(52)


def _draw(seed: Column, name: Column, row_idx: Column) -> Column:
    return uniform_of_text(F.concat(seed.cast("string"), F.lit(":"), name, F.lit(":"),
                                    row_idx.cast("string")))


def typed_value(kind: str, u: Column, name: Column, as_of: Column) -> Column:
    """The typed cell for a lower-cased type name and a draw ``u`` in [0, 1)."""
    spark_type = SPARK_TYPES[kind]
    if spark_type == "bigint":
        return F.floor(u * F.lit(1000.0)).cast("long")
    if spark_type == "double":
        return u * F.lit(100.0)
    if spark_type == "string":
        return F.concat(name, F.lit("_"), F.floor(u * F.lit(1000.0)).cast("string"))
    if spark_type == "boolean":
        return u < F.lit(0.5)
    if spark_type == "date":
        return F.date_sub(F.to_date(as_of), F.floor(u * F.lit(30.0)).cast("int"))
    return F.timestamp_add("SECOND", -F.floor(u * F.lit(86400.0)), as_of)


def as_text(kind: str, value: Column) -> Column:
    """A cell as text: plain decimal digits, true/false, ISO date or timestamp."""
    if SPARK_TYPES[kind] == "double":
        digits = value.cast("decimal(38,20)").cast("string")
        return F.regexp_replace(F.regexp_replace(digits, "0+$", ""), "\\.$", ".0")
    return value.cast("string")


def generate_long(specs: DataFrame, seed_for_unseeded: int | None = None,
                  chunk: int = 1 << 16) -> DataFrame:
    """Cells of every valid spec, one row per (spec_id, row_idx, position)."""
    seed_for_unseeded = run_seed() if seed_for_unseeded is None else seed_for_unseeded
    valid = validate_specs(specs).where("valid").select("spec_id")
    cols = (specs.join(valid, "spec_id")
            .withColumn("kind", F.lower("type_name"))
            .withColumn("seed", F.coalesce(F.col("seed"), F.lit(seed_for_unseeded).cast("long")))
            .withColumn("as_of", F.coalesce(F.col("as_of"), F.localtimestamp())))
    sizes = cols.groupBy("spec_id").agg(F.max("n_rows").alias("n_rows"))
    rows = chunked_range(sizes, "n_rows", chunk=chunk, out="row_idx").select("spec_id", "row_idx")
    spark_type = F.create_map(*[x for k, t in SPARK_TYPES.items() for x in (F.lit(k), F.lit(t))])[F.col("kind")]
    columns = cols.select("spec_id", "position", "column_name", spark_type.alias("spark_type"), "seed", "as_of")
    cells = join_small(rows, columns, "spec_id")
    u = _draw(F.col("seed"), F.col("column_name"), F.col("row_idx"))
    name, as_of, st = F.col("column_name"), F.col("as_of"), F.col("spark_type")
    representative = {}
    for k, t in SPARK_TYPES.items():
        representative.setdefault(t, k)
    value = F.lit(None).cast("string")
    for t, k in representative.items():
        value = F.when(st == t, as_text(k, typed_value(k, u, name, as_of))).otherwise(value)
    return cells.select("spec_id", "row_idx", "position", "column_name", "spark_type", value.alias("value"))


def generate_wide(spark: SparkSession, columns: list[tuple[str, str]], n_rows: int,
                  seed: int | None = None, as_of=None, index_col: str = "row_idx",
                  num_partitions: int | None = None) -> DataFrame:
    """A typed table with ``index_col`` 0 .. n_rows-1 and one column per spec entry.

    Raises ``UnsupportedType`` before any job starts if a type is unknown.
    """
    bad = sorted({t for _, t in columns if t.lower() not in SPARK_TYPES})
    if bad:
        raise UnsupportedType(f"unsupported column types: {bad}")
    seed = run_seed() if seed is None else seed
    at = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    rows = spark.range(0, n_rows, numPartitions=num_partitions).withColumnRenamed("id", index_col)
    idx = F.col(index_col)
    out = [idx]
    for name, type_name in columns:
        u = _draw(F.lit(seed), F.lit(name), idx)
        out.append(typed_value(type_name.lower(), u, F.lit(name), at).alias(name))
    return rows.select(*out)
