"""Broadcasts behind a size check.

A join side is broadcast only when measuring it (stopping at the bound) proves that its rows
and bytes are few; otherwise the side is left to a shuffled join. The check runs on
dimension-sized inputs (blocklist keys, token and gram indexes), so it is cheap, and the
explicit hint keeps the planner from broadcasting the other, data-sized side when its
estimate happens to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for a side's row count; rows of these indexes are tens to hundreds of bytes.
NARROW_ROWS = 2_000_000
WIDE_ROWS = 200_000
# Bound for a side's size, whatever its row count.
MAX_BYTES = 64 << 20


def broadcast_if_bounded(df: DataFrame, max_rows: int = NARROW_ROWS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows that together take at most
    ``max_bytes`` as text, else ``df`` unchanged.

    Bytes are measured on the rows as they would be sent, so a few rows that each gather many
    entries do not pass for a small table.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, taken = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return F.broadcast(df) if rows <= max_rows and (taken or 0) <= max_bytes else df


def is_bounded(df: DataFrame, max_rows: int = NARROW_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (the count stops at the bound).

    Count a stored table rather than a derived one where possible: a table derived from it
    row by row, by filters, joins to unique keys or aggregations, inherits the bound.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when its size has been proven small, else ``df`` unchanged."""
    return F.broadcast(df) if small else df
