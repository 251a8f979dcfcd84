"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps near a daylight-saving transition. These expressions are time zone independent.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    hour,
    make_dt_interval,
    trunc,
    weekday,
)

from recoup.functions.numeric import ColumnOrName, as_column


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal; ``lit`` would attach a time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    day = truncate_to_day(timestamp)
    return date_sub(day, weekday(day))


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def full_periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count the full periods between ``start`` and ``end``. Assumes ``end >= start``."""
    return call_function("div", as_column(end) - as_column(start), interval(period))
