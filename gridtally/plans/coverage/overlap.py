"""Estimate the cell overlap between releases using one theta sketch per release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from gridtally.operators.calendar import ReleaseCalendar
from gridtally.schemas import CELL_KEY, RELEASE

# 2^14 retained hashes: at most 128 KiB per sketch, with a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def build_release_sketches(df: DataFrame) -> DataFrame:
    """Build a theta sketch of each release's cell keys. New releases can be added incrementally."""
    sketch = theta_sketch_agg(xxhash64(*CELL_KEY), _SKETCH_PRECISION)
    return df.dropna(subset="id").groupBy(RELEASE).agg(sketch.alias("sketch"))


def estimate_overlaps(sketches_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection cell counts for each release and every later one."""
    calendar = ReleaseCalendar.of(sketches_df)
    later_releases = F.slice(calendar.codes(), col("pos") + 1, len(calendar.releases))
    left_df = calendar.attach(sketches_df, "pos").select(
        col(RELEASE).alias("release_a"),
        col("sketch").alias("a"),
        explode(later_releases).alias(RELEASE),
    )
    sketch_cols = {
        "cells_a": col("a"),
        "cells_b": col("sketch"),
        "cells_either": theta_union("a", "sketch", _SKETCH_PRECISION),
        "cells_both": theta_intersection("a", "sketch"),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_cols.items()
    )
    pairs_df = left_df.join(sketches_df, RELEASE)
    return pairs_df.select("release_a", col(RELEASE).alias("release_b"), *estimates)
