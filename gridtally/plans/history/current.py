"""Point-in-time coverage: as-of snapshots and the latest known levels of each cell."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.functions.measures import level_columns
from gridtally.functions.releases import is_valid_release
from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.joins import join_lookup
from gridtally.operators.keyed import last_per_key
from gridtally.operators.snapshots import get_cell_levels, filter_latest_deliveries
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, MEASURES, RELEASE, STATE
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Table

CURRENT_DDL = (
    "partitioned bigint, id string, change_from string, row_id bigint, first_release string, "
    "retired boolean, " + ", ".join(f"{name} double" for name in MEASURES)
)


def get_snapshot_as_of(df: DataFrame, valid_on: date, known_at: datetime) -> DataFrame:
    """Return each state's latest snapshot effective by `valid_on` and loaded by `known_at`."""
    release = col(RELEASE)
    is_effective = is_valid_release(release) & (
        release <= f"{valid_on.year:04}{valid_on.month:02}"
    )
    known_df = df.filter(
        is_effective & (col("loaded_at") <= timestamp_ntz_literal(known_at))
    )
    return get_cell_levels(filter_latest_deliveries(known_df))


def upsert_load(
    load_df: DataFrame, current_table: Table, quarantine_table: Table
) -> None:
    """Upsert one load into the table of each cell's latest known levels.

    Each cell keeps the row from its latest release, so the upsert is idempotent and loads may
    arrive out of order. A cell is `retired` once its state has delivered a later release. Rows with
    a null id go to `quarantine_table`, but still count when determining a state's latest release.
    `current_table` is replaced in a single write.
    """
    current_table.create(CURRENT_DDL)
    quarantine_table.append_missing(load_df.filter(col("id").isNull()), ["row_id"])
    incoming_df = load_df.dropna(subset="id").select(
        *CELL_KEY,
        RELEASE,
        "row_id",
        col(RELEASE).alias("first_release"),
        *level_columns(),
    )
    candidates_df = current_table.read().drop("retired").unionByName(incoming_df)
    earliest_release = F.min("first_release").alias("earliest")
    merged_df = pin(
        last_per_key(candidates_df, CELL_KEY, [RELEASE, "row_id"], earliest_release)
    )
    deliveries_df = (
        merged_df.select(*DELIVERY_KEY)
        .union(quarantine_table.read().select(*DELIVERY_KEY))
        .distinct()
    )
    latest_release_df = deliveries_df.groupBy(STATE).agg(F.max(RELEASE).alias("newest"))
    derived_cols = {
        "first_release": col("earliest"),
        "retired": col(RELEASE) < col("newest"),
    }
    updated_df = join_lookup(merged_df, latest_release_df, [STATE]).withColumns(
        derived_cols
    )
    current_table.replace(updated_df.drop("earliest", "newest"))
