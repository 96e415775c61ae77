"""Timestamp parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_DASHED = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SLASHED = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_NOT_YEAR_ZERO = r"(?!.*0000)"
_VALID_TIMESTAMP = (
    rf"\A{_NOT_YEAR_ZERO}(?:{_DASHED}(?:[ T]{_TIME})?|{_SLASHED}(?: {_TIME})?)\z"
)
_MONTH_FIRST = r"\A(0?[0-9]|1[0-2])/([0-9]+)/([0-9]+)"
_DAY_FIRST = r"\A([0-9]+)/([0-9]+)/([0-9]+)"


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a string column with mixed date formats as ``timestamp_ntz``.

    The date is ``yyyy-MM-dd`` or ``a/b/yyyy``, which is month-first unless ``a`` exceeds 12.
    ``H:mm`` or ``H:mm:ss`` may follow after a space, or after ``T`` in the dashed form. Leading and
    trailing spaces are ignored. Invalid values return null, or fail the job if ``strict`` is set.
    """
    trimmed = F.trim(text)
    year_first = F.regexp_replace(
        F.regexp_replace(trimmed, _MONTH_FIRST, "$3-$1-$2"), _DAY_FIRST, "$3-$2-$1"
    )
    parsed = F.when(
        trimmed.rlike(_VALID_TIMESTAMP), year_first.try_cast("timestamp_ntz")
    )
    if not strict:
        return parsed
    error_message = F.concat(F.lit("unreadable timestamp: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(error_message)))


def render_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which shifts times in a daylight saving gap."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
