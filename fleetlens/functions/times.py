"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_format``, ``date_trunc`` and ``unix_*`` functions convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. This module uses interval arithmetic, which is unaffected.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName, as_column


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``None`` becomes null, so before/after comparisons with it never match."""
    if timestamp is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return the number of whole intervals between two timestamps, truncated toward zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(interval))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return intervals_between(start, end, timedelta.resolution) / 1e6


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. Buckets that evenly divide a day align to midnight."""
    return intervals_between(timestamp_literal(datetime.min), timestamp, width)


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_literal(datetime.min) + F.lit(width) * as_column(bucket_index)


def format_timestamp_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    text = as_column(timestamp).cast("timestamp_ntz").cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )


def day_number(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since 0001-01-01 for a timestamp or date."""
    return time_bucket(as_column(timestamp).cast("timestamp_ntz"), timedelta(days=1))
