"""Calendar parts of timestamps in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(s / seconds) * seconds)


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))
