"""Helpers for dates and timestamps without a time zone (``timestamp_ntz``).

Spark's built-in epoch, truncation and formatting functions use the session time zone, which shifts
times that fall in a daylight saving gap. These expressions use wall-clock arithmetic only.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_date,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    timestamp_add,
    trunc,
    when,
)

DAYS_PER_YEAR = 365
MILLIS_PER_HOUR = 3_600_000
MICROS_PER_HOUR = 1_000 * MILLIS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_millis(moment: datetime) -> int:
    """Convert a naive datetime, interpreted as UTC, to epoch milliseconds."""
    return (moment - _EPOCH) // timedelta(milliseconds=1)


def timestamp_ntz_literal(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_or_today(day: date | None) -> Column:
    return current_date() if day is None else lit(day)


def _epoch_in_range_or_null(offset: Column, unit: timedelta) -> Column:
    """Return the epoch ``offset``, measured in ``unit``, if it falls within years 1 to 9999, otherwise null."""
    return when(
        offset.between(
            (datetime.min - _EPOCH) // unit, (datetime.max - _EPOCH) // unit
        ),
        offset,
    )


def from_epoch_days(days: Column) -> Column:
    return date_from_unix_date(_epoch_in_range_or_null(days, timedelta(days=1)))


def from_epoch_millis(millis: Column) -> Column:
    return timestamp_add(
        "MILLISECOND",
        _epoch_in_range_or_null(millis, timedelta(milliseconds=1)),
        timestamp_ntz_literal(_EPOCH),
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add(
        "MICROSECOND",
        _epoch_in_range_or_null(micros, timedelta(microseconds=1)),
        timestamp_ntz_literal(_EPOCH),
    )


def epoch_micros(moment: Column) -> Column:
    return call_function(
        "div",
        moment - timestamp_ntz_literal(_EPOCH),
        expr("INTERVAL '0.000001' SECOND"),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact even beyond 53 bits."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def whole_years(days: Column) -> Column:
    """Convert a number of days to whole 365-day years. Leap days are ignored by convention."""
    return floor(days / DAYS_PER_YEAR)


def age_on(as_of_date: Column, birth_date: Column) -> Column:
    return whole_years(datediff(as_of_date, birth_date))


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")
