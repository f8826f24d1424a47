"""Joins against a side that is expected to be small.

The optimizer estimates sizes from the input files, which misleads it after an
explode: a table generated from a few spec rows looks tiny and may be chosen as
the broadcast side. These helpers measure the small side first and broadcast it
only below a row limit; above it they ask for a sort-merge join instead, so
neither side is broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small)`` broadcasting ``small`` only if it has at most ``max_rows`` rows."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.hint("merge").join(small, on, how)
