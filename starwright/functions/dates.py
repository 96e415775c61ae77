"""Calendar attributes of timezone-naive timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, in the order of Spark's ``weekday``.
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight. It goes through text, so no zone shifts it."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(WEEKDAYS), F.weekday(timestamp))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def date_attributes(timestamp: Column) -> dict[str, Column]:
    """Return the date dimension attributes of a timestamp, keyed by column name."""
    return {
        "day": F.dayofmonth(timestamp),
        "month": F.month(timestamp),
        "year_": F.year(timestamp),
        "hour_": F.hour(timestamp),
        "weekday": weekday_name(timestamp),
    }


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in a daylight saving gap."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
