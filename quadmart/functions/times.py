"""Helpers for ``timestamp_ntz`` values. Results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, to_date, trunc

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime | Column) -> Column:
    """Convert a datetime or column to ``timestamp_ntz``."""
    value = (
        timestamp
        if isinstance(timestamp, Column)
        else lit(timestamp.isoformat(sep=" "))
    )
    return value.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def descending_time_key(timestamp: Column) -> Column:
    """Return an ascending sort key that puts the latest timestamp first."""
    return -(timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def format_to_minute(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm``."""
    return substring_index(timestamp.cast("string"), ":", 2)
