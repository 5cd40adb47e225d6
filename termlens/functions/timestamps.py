"""Helpers for wall-clock timestamps that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import day, hour, lit, make_timestamp_ntz, month, year


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), zero, zero)
