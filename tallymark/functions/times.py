"""Column expressions for timestamps without time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts local times that fall
in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, trunc


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column) -> Column:
    """Return the calendar date of ``timestamp``."""
    return timestamp.cast("date")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the date of ``timestamp``."""
    return trunc(to_calendar_date(timestamp), "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the tumbling window of length ``bucket_seconds`` that contains ``timestamp``."""
    return floor(
        (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")
        / bucket_seconds
    )
