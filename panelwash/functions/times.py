"""Column expressions for parsing time labels. None of them depend on the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_DURATION_PATTERN = r"^\d{1,2}:[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"


def parse_timestamp(label: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as ``timestamp_ntz``, or return null if the format or date is invalid."""
    return F.when(label.rlike(_TIMESTAMP_PATTERN), label.try_cast("timestamp_ntz"))


def parse_timestamp_to_second(label: Column) -> Column:
    """Parse a label like :func:`parse_timestamp`, truncating fractional seconds."""
    return F.when(
        label.rlike(_TIMESTAMP_PATTERN),
        F.substring_index(label, ".", 1).try_cast("timestamp_ntz"),
    )


def parse_date(label: Column) -> Column:
    """Return the date of a valid timestamp label, or null."""
    return F.when(label.rlike(_TIMESTAMP_PATTERN), label.try_cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def parse_duration_seconds(label: Column) -> Column:
    """Parse ``[H]H:MM:SS[.ffffff]`` as a duration in seconds, or return null. Hours may exceed 23."""
    hours = F.substring_index(label, ":", 1).try_cast("int")
    minutes = F.substring_index(F.substring_index(label, ":", 2), ":", -1).try_cast(
        "int"
    )
    seconds = F.substring_index(label, ":", -1).try_cast("double")
    return F.when(
        label.rlike(_DURATION_PATTERN),
        hours * SECONDS_PER_HOUR + minutes * 60 + seconds,
    )


def clock_order(label: Column) -> Column:
    """Return a sort key that puts ``9:05:00`` before ``10:00:00``. Labels that are not clock times sort last."""
    return F.coalesce(parse_duration_seconds(label), F.lit(math.inf))
