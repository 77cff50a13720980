"""Column expressions for release codes (yyyyMM), validity dates, and archive and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    get,
    last_day,
    lit,
    lower,
    make_date,
    months_between,
    split,
    substring,
    substring_index,
    translate,
    when,
)

# Sentinel year for open-ended validity: the latest release ends with its own month in this year.
OPEN_END_YEAR = 9999


def is_valid_release(code: Column) -> Column:
    """Return whether a release code is a valid yyyyMM month."""
    return code.rlike(r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z")


def release_start(code: Column) -> Column:
    """Return the first day of a release, or null if the code is invalid."""
    year, month = (substring(code, *span).try_cast("int") for span in ((1, 4), (5, 2)))
    return make_date(year, when(is_valid_release(code), month), lit(1))


def release_end_date(code: Column, next_code: Column) -> Column:
    """Return a release's last valid day, or null if the code it is derived from is invalid."""
    open_end_date = last_day(
        make_date(lit(OPEN_END_YEAR), F.month(release_start(code)), lit(1))
    )
    return when(next_code.isNull(), open_end_date).otherwise(
        date_sub(release_start(next_code), 1)
    )


def months_between_releases(start_code: Column, end_code: Column) -> Column:
    """Return the calendar months between two releases, or null if either code is invalid."""
    return months_between(release_start(end_code), release_start(start_code)).cast(
        "int"
    )


def file_name(link: Column) -> Column:
    """Return the part of a link after the last slash, including any query string."""
    return substring_index(link, "/", -1)


def extract_release_from_link(link: Column) -> Column:
    """Extract the unvalidated release code from a link to `<release>_<sheet>_<State>.zip`."""
    return substring_index(file_name(link), "_", 1)


def stage_table_name(link: Column, prefix: str = "stage") -> Column:
    """Build `<prefix>_<state>_<release>` from an archive link, or null if a part is missing."""
    tokens = split(substring_index(file_name(link), ".zip", 1), "_")
    state = translate(lower(get(tokens, 2)), "-", "_")
    return concat(lit(f"{prefix}_"), state, lit("_"), get(tokens, 0))
