"""Arithmetic and formatting for TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    substring,
    substring_index,
    when,
)

# The queue stores upload times as dd.MM.yyyy, HH:mm:ss.
_QUEUE_TIMESTAMP_PATTERN = (
    r"\A(\d\d)\.(\d\d)\.((?!0000)\d{4}), ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def month_before(time: Column) -> Column:
    """Subtract one calendar month, preserving the time of day."""
    return time - expr("INTERVAL 1 MONTH")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("bigint")


def floor_to_interval(time: Column, minutes: int) -> Column:
    """Round `time` down to the start of its `minutes`-long interval, aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def format_uploaded(time: Column) -> Column:
    """Format an upload time as a queue timestamp string, truncated to whole seconds."""
    time_of_day = substring(substring_index(time.cast("string"), " ", -1), 1, 8)
    return concat(date_format(time.cast("date"), "dd.MM.yyyy"), lit(", "), time_of_day)


def parse_uploaded(text: Column) -> Column:
    """Parse a queue timestamp string, returning null for other formats and invalid dates."""
    iso_text = regexp_replace(text, _QUEUE_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return when(
        text.rlike(_QUEUE_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
