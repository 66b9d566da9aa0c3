"""Rates and UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_percentage(part: Column | str, total: Column | str) -> Column:
    """Whole-number percentage ``part / total * 100`` rounded half up, in doubles and in
    that order of operations (29 of 200 gives 14, 1 of 8 gives 13); 0 when total is 0."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    ratio = p.cast("double") / t.cast("double") * F.lit(100.0)
    return F.when(t == 0, F.lit(0)).otherwise(F.floor(ratio + F.lit(0.5))).cast("int")


def _bucket(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _bucket(F.col(ts) if isinstance(ts, str) else ts, 3600)


def utc_minute(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return _bucket(F.col(ts) if isinstance(ts, str) else ts, 60)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(value: str | datetime) -> datetime:
    """Parse an instant given as ISO text or a datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)
