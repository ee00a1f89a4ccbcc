"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Mark ``dim`` for broadcast if it holds at most ``max_rows`` rows.

    ``source`` is the table ``dim`` is filtered or aggregated from, and has at
    least as many rows; counting an unfiltered Parquet table is answered from
    the file footers, so the check stays cheap however large the table grows.
    A table above the bound is returned unmarked and joins by shuffle, where
    adaptive execution splits a skewed key.
    """
    if (source if source is not None else dim).count() <= max_rows:
        return F.broadcast(dim)
    return dim
