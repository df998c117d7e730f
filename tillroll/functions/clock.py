"""Timestamp formatting and arithmetic that are independent of the session time zone.

``date_format`` would convert a ``timestamp_ntz`` through the session time zone and shift values that fall in
a daylight-saving gap, so timestamps are formatted by casting to string instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, substring_index

# UTC offset of the shop's local time, also used for timestamps displayed to staff.
SHOP_OFFSET_MINUTES = 330


def now(offset_minutes: int = 0) -> datetime:
    """Return the current time in the time zone ``offset_minutes`` ahead of UTC."""
    return datetime.now(timezone(timedelta(minutes=offset_minutes)))


def from_utc(utc_timestamp: str, offset_minutes: int) -> Column:
    """Convert a UTC timestamp to local time in the time zone ``offset_minutes`` ahead of UTC."""
    return expr(f"{utc_timestamp} + INTERVAL '{offset_minutes:d}' MINUTE")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month, a cheaper grouping key than ``month_label``."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def month_label(column: str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return expr(f"substring(CAST(CAST({column} AS date) AS string), 1, 7)")
