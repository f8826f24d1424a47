"""Keyed uniform draws.

``rand(seed)`` depends on how rows are spread over partitions, so a retried or
repartitioned job would draw differently. A keyed draw hashes
``"<seed>:<salt>:<key>"`` with MD5 and reads the first 13 hex digits (52 bits)
as a fraction of 2**52: the same key always gives the same number in [0, 1),
whatever the partitioning, and DuckDB computes the identical value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def keyed_text(seed, salt: str, *keys) -> Column:
    parts = [F.lit(f"{seed}:{salt}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(key.cast("string") if isinstance(key, Column) else F.col(key).cast("string"))
    return F.concat(*parts)


def uniform(seed, salt: str, *keys) -> Column:
    """A repeatable uniform draw in [0, 1) keyed on (seed, salt, keys)."""
    hex13 = F.substring(F.md5(keyed_text(seed, salt, *keys)), 1, 13)
    return F.conv(hex13, 16, 10).cast("double") / F.lit(TWO_POW_52)


def uniform_of_text(text: Column) -> Column:
    """A repeatable uniform draw in [0, 1) keyed on an already-built text."""
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)
