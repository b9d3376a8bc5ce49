"""Parse and bucket timezone-naive timestamps.

Flow timestamps have no time zone. These functions never convert to a timezone-aware type, so the
session time zone and its daylight-saving gaps cannot shift a value.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    regexp_replace,
    to_date,
    to_timestamp_ntz,
    trunc,
    when,
)

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME_WITH_T = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_SLASHED_TIME = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d(?::\d\d)?)\z"

SECONDS_PER_DAY = 86_400
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3_600, "day": SECONDS_PER_DAY}
_CALENDAR_LENGTHS = {"week": "INTERVAL '7' DAY", "month": "INTERVAL '1' MONTH"}


def _parse_timestamp(text: Column, iso_pattern: str, iso_replacement: str) -> Column:
    iso_text = when(text.rlike(iso_pattern), text).when(
        text.rlike(_SLASHED_TIME), regexp_replace(text, _SLASHED_TIME, iso_replacement)
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """Parse ``d/M/yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss``; otherwise return null."""
    return _parse_timestamp(text, _ISO_TIME, "$3-$2-$1 $4")


def parse_month_first(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss`` (space or T); otherwise return null."""
    return _parse_timestamp(text, _ISO_TIME_WITH_T, "$3-$1-$2 $4")


def width_seconds(grain: str) -> int | None:
    """Convert a grain like ``hour`` or ``50 minutes`` to seconds; None for ``week`` and ``month``."""
    if grain in _CALENDAR_LENGTHS:
        return None
    match = re.fullmatch(rf"(?:([1-9][0-9]*) )?({'|'.join(_UNIT_SECONDS)})s?", grain)
    if match is None:
        raise ValueError(
            f"Unknown grain {grain!r}; give week, month or a width such as '6 hours'"
        )
    return int(match[1] or 1) * _UNIT_SECONDS[match[2]]


def period_length(grain: str) -> Column:
    """Return the length of one period as an interval."""
    return expr(
        _CALENDAR_LENGTHS.get(grain) or f"INTERVAL '{width_seconds(grain)}' SECOND"
    )


def period_start(
    timestamp: Column | str, grain: str, origin_date: Column | None = None
) -> Column:
    """Truncate a timestamp to the start of its period. Weeks start on Monday.

    Fixed-width periods are tumbling windows aligned to midnight at the start of ``origin_date``,
    which is only required if the width does not divide a day evenly.
    """
    period_seconds = width_seconds(grain)
    day = to_date(timestamp)
    if period_seconds is None:
        return trunc(day, grain).cast("timestamp_ntz")
    if origin_date is None and SECONDS_PER_DAY % period_seconds:
        raise ValueError(f"Periods of {grain} need a day to start from")
    origin = (day if origin_date is None else origin_date).cast("timestamp_ntz")
    elapsed_seconds = (to_timestamp_ntz(timestamp) - origin).cast("bigint")
    return origin + period_length(grain) * floor(elapsed_seconds / period_seconds)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of wall-clock hours between two timestamps, rounded down."""
    return floor((end - start).cast("bigint") / 3600)
