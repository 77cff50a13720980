"""Column expressions for normalizing and comparing coverage measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nanvl, rint, when

from gridtally.schemas import MEASURES


def level(value: Column | str) -> Column:
    """Round a measure half-even to a whole number for comparison, treating null and NaN as 0.

    Columns added by later releases are stored as strings, so the value is cast to double first.
    """
    number = (col(value) if isinstance(value, str) else value).try_cast("double")
    # Adding zero turns -0.0 into 0.0.
    return coalesce(nanvl(rint(number), lit(0.0)), lit(0.0)) + 0.0


def level_columns(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Apply `level` to each of `measures`, preserving the column names."""
    return [level(name).alias(name) for name in measures]


def is_served(value: Column | str) -> Column:
    """Return whether at least one network serves the cell, i.e. the value is above 0.5."""
    return level(value) >= 1


def has_broadband() -> Column:
    """Return whether the row's cell has 4G or 5G coverage."""
    return is_served("lte") | is_served("nr")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
