"""Consistency checks between the checkpoint, the coverage table and the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when

from gridtally.functions.measures import level_columns
from gridtally.functions.releases import is_valid_release
from gridtally.operators.joins import join_lookup
from gridtally.plans.ingest.portal import explode_links, add_delivery_columns
from gridtally.schemas import DELIVERY_KEY, MEASURES, RELEASE, STATE
from gridtally.sources.archives import (
    archive_verdicts,
    read_records,
    select_archive_records,
)
from gridtally.sources.scratch import pin
from gridtally.sources.web import HTTP_OK, make_replay_fetcher


def audit_checkpoint(
    checkpoint_df: DataFrame, coverage_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Compare each state's checkpoint with its loaded releases and its matched portal links."""
    release = col(RELEASE)
    last_upload = col("last_upload")
    newest_loaded = col("newest_loaded")
    loaded_df = coverage_df.select(
        col(STATE).alias("kennung"), RELEASE, lit(True).alias("loaded")
    )
    valid_links_df = matches_df.filter(is_valid_release(col("release")))
    state_stats_df = (
        loaded_df.union(valid_links_df.select("kennung", "release", lit(False)))
        .groupBy("kennung", RELEASE)
        .agg(
            bool_or("loaded").alias("loaded"), bool_or(~col("loaded")).alias("offered")
        )
        .groupBy("kennung")
        .agg(
            F.max(when(col("loaded"), release)).alias("newest_loaded"),
            F.max(when(col("offered"), release)).alias("newest_offered"),
            count_if(~col("loaded")).alias("releases_to_load"),
        )
    )
    verdict = (
        when(last_upload.isNull() & newest_loaded.isNull(), "never_loaded")
        .when(last_upload == newest_loaded, "ok")
        .when(last_upload.isNull() | (last_upload < newest_loaded), "behind")
        .otherwise("ahead")
    )
    states_df = checkpoint_df.select("kennung", "last_upload").join(
        state_stats_df, "kennung", "left"
    )
    return states_df.fillna({"releases_to_load": 0}).withColumn("verdict", verdict)


def find_unmatched_links(fetches_df: DataFrame, archives_df: DataFrame) -> DataFrame:
    """Return links with no response ('dead') or an error ('failing'), and 'unlinked' archives.

    Each result is a map sheet that the ingest job will never load.
    """
    by_url = explode_links(fetches_df).groupBy(col("link").alias("url"))
    listing_periods_df = by_url.agg(
        F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"),
    )
    problem = (
        when(col("fetched_at").isNull(), "dead")
        .when(col("first_listed").isNull(), "unlinked")
        .when(~col("status").eqNullSafe(HTTP_OK), "failing")
    )
    joined_df = listing_periods_df.join(
        archives_df.select("url", "status", "fetched_at"), "url", "full"
    )
    return (
        joined_df.withColumn("problem", problem)
        .dropna(subset="problem")
        .drop("fetched_at")
    )


def reconcile(
    archives_df: DataFrame, states_df: DataFrame, coverage_df: DataFrame
) -> DataFrame:
    """Return the grid cells that differ between a delivery's published archives and loaded rows.

    Archives of deliveries that were never loaded are filtered out by name without being opened.
    """
    published_df = add_delivery_columns(archives_df.select("url"), states_df)
    candidates_df = pin(_filter_to_deliveries(published_df, coverage_df))
    records_df = pin(read_records(make_replay_fetcher(archives_df)(candidates_df)))
    non_empty_df = archive_verdicts(records_df).filter(col("records") > 0)
    comparable_df = pin(candidates_df.join(non_empty_df, "url", "left_semi"))

    def select_with_source_flag(df: DataFrame, from_archive: bool) -> DataFrame:
        source_flag = lit(from_archive).alias("from_archive")
        return df.dropna(subset="id").select(
            *DELIVERY_KEY, "id", *level_columns(), source_flag
        )

    archive_count = col("archive_rows")
    table_count = col("table_rows")
    difference = when(table_count == 0, "only_archive").when(
        archive_count == 0, "only_table"
    )
    return (
        select_with_source_flag(select_archive_records(records_df, comparable_df), True)
        .union(
            select_with_source_flag(
                _filter_to_deliveries(coverage_df, comparable_df), False
            )
        )
        .groupBy(*DELIVERY_KEY, "id", *MEASURES)
        .agg(
            count_if("from_archive").alias("archive_rows"),
            count_if(~col("from_archive")).alias("table_rows"),
        )
        .groupBy(*DELIVERY_KEY, "id")
        .agg(
            F.min(least(archive_count, table_count)).alias("least_shared"),
            F.sum(archive_count).alias("archive_rows"),
            F.sum(table_count).alias("table_rows"),
        )
        .filter(col("least_shared") == 0)
        .withColumn("difference", difference.otherwise("values"))
        .select(*DELIVERY_KEY, "id", "difference", archive_count, table_count)
    )


def _filter_to_deliveries(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    return join_lookup(
        df, deliveries_df.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi"
    )
