"""The latest coverage as tables of grid polygons, for a map server to publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit

from gridtally.functions.measures import is_served
from gridtally.operators import grid
from gridtally.operators.snapshots import get_cell_levels
from gridtally.schemas import RELEASE
from gridtally.sources.tables import Database, Table

# The first size is the native cell size, and each size must evenly divide the next.
GRID_SIZES_METERS = (100, 1_000, 10_000)
MAPPED_MEASURES = ("gsm_out", "lte", "nr")

_COUNT_COLUMNS = ("cells", *(f"served_{name}" for name in MAPPED_MEASURES))


def publish_layers(
    df: DataFrame, database: Database, prefix: str = "map"
) -> list[Table]:
    """Overwrite the `<prefix>_<size>m` tables with the latest release and return them.

    A cell is served if any state reports it as served. Each layer is rolled up from the next finer
    one. Rows without a valid grid id are written to `<prefix>_unplaced`.
    """
    latest_df = df.filter(col(RELEASE) == df.agg(F.max(RELEASE)).first()[0])
    square = grid.parse_square_id(col("id"))
    database.table(f"{prefix}_unplaced").replace(latest_df.filter(square.isNull()))

    served_aggs = (F.max(is_served(name).cast("bigint")) for name in MAPPED_MEASURES)
    cells_df = get_cell_levels(latest_df.filter(square.isNotNull()), MAPPED_MEASURES)
    north, east = (
        index * GRID_SIZES_METERS[0] for index in grid.square_coordinates(square)
    )
    finer_df = (
        cells_df.groupBy(east, north)
        .agg(lit(1), *served_aggs)
        .toDF("east_m", "north_m", *_COUNT_COLUMNS)
    )
    tables = [database.table(f"{prefix}_{size}m") for size in GRID_SIZES_METERS]
    for size, table in zip(GRID_SIZES_METERS, tables):
        corner_columns = (
            (col(axis) - col(axis) % size).alias(axis) for axis in ("east_m", "north_m")
        )
        sum_aggs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        layer_df = (
            finer_df
            if size == GRID_SIZES_METERS[0]
            else finer_df.groupBy(*corner_columns).agg(*sum_aggs)
        )
        bigint_columns = (col(name).cast("bigint") for name in layer_df.columns)
        table.replace(
            layer_df.select(
                lit(size).alias("size_m"), *bigint_columns, _square_wkt(size)
            )
        )
        finer_df = table.read()
    return tables


def _square_wkt(size: int) -> Column:
    """Build a square's WKT polygon, counterclockwise from its south-west corner."""
    offsets = ((0, 0), (size, 0), (size, size), (0, size), (0, 0))
    points = (concat_ws(" ", col("east_m") + x, col("north_m") + y) for x, y in offsets)
    return concat(lit("POLYGON(("), concat_ws(",", *points), lit("))")).alias("geom")
