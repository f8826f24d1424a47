"""Readers for the Parquet tables a job takes as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickloom.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found_types = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        have = found_types.get(field.name)
        want = _strip_nullability(field.dataType)
        if have is None:
            problems.append(f"missing column {field.name} ({want})")
        elif have != want:
            problems.append(f"column {field.name} is {have}, declared {want}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``strict`` the file footer is compared with the declared schema first
    (a metadata-only read), so a vendor change fails loudly instead of producing
    NULL columns. Tables without a declared schema are read as they are.
    """
    path = table_path(root, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
