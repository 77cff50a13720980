"""Streaming jobs for download portal pages, release archives and coverage records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    current_timestamp,
    lag,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.measures import is_served
from gridtally.functions.releases import is_valid_release, extract_release_from_link
from gridtally.operators.keyed import drop_repeats, last_per_key
from gridtally.operators.shapes import repartition_by_range, unpivot_columns
from gridtally.operators.snapshots import HistoryConfig
from gridtally.plans.history.job import HistoryStore, historize, list_deliveries
from gridtally.plans.ingest import portal
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, RELEASE, STATE
from gridtally.sources.archives import (
    RECORD_POSITION_COLUMNS,
    archive_verdicts,
    read_records,
    select_archive_records,
)
from gridtally.sources.scratch import pin, staging_area
from gridtally.streaming.sinks import StreamTarget

ALERT_MEASURES = ("gsm_out", "lte", "nr")

# Deduplicate by keeping the last record by archive, member and position, not by arrival order.
_RECORD_ORDER_RULE = HistoryConfig(order=("url", *RECORD_POSITION_COLUMNS))

_LINK_DDL = (
    "link string, first_seen timestamp_ntz, last_seen timestamp_ntz, first_fetch_id bigint, "
    "fetches bigint"
)
_ALERT_DDL = (
    "partitioned bigint, id string, change_from string, measure string, prev_release string, "
    "old_value double"
)


def watch_links(
    pages: DataFrame,
    target: StreamTarget,
    pattern: portal.LinkPattern = portal.LinkPattern(),
) -> StreamingQuery:
    """Upsert link statistics into `link_sightings` and append each link once to `download_list`.

    New links are detected from the streaming state, which avoids scanning `download_list`. That
    table is partitioned by the `batch` that first saw each link, until older batches are compacted.
    """
    sightings_table = target.keyed_table("link_sightings", _LINK_DDL, ["link"])
    download_list = target.batch_log("download_list")
    download_list.table.create("link string, batch bigint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = pin(batch_df)
        download_list.compact(batch_id, target.state_span)
        download_list.add(
            updates_df.filter("is_new").select("link").hint("rebalance"), batch_id
        )
        sightings_table.upsert(updates_df.drop("is_new"), batch_id)

    first_fetch = F.min(struct("fetched_at", "fetch_id"))
    links_df = portal.explode_links(portal.parse_fetches(pages, pattern))
    # In a streaming query this is the micro-batch timestamp, which Spark logs and reuses on replay.
    timestamped_df = links_df.withColumn("batch_time", current_timestamp())
    summary_df = timestamped_df.groupBy("link").agg(
        first_fetch["fetched_at"].alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        first_fetch["fetch_id"].alias("first_fetch_id"),
        count("*").alias("fetches"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return target.start("link_sightings", summary_df, process_batch, "update")


def historize_archive_stream(
    archives_df: DataFrame,
    states_df: DataFrame,
    target: StreamTarget,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Ingest archives as they land and incrementally update the `archive_history` table.

    Each micro-batch stores its records and reprocesses the affected deliveries, so a late-arriving
    sheet or release is inserted at the correct point in the history. Archives that cannot be loaded
    go to `rejected_archives`, and records without an id go to `records_without_id`.
    """
    store = HistoryStore.within(target.database, "archive_history")
    records_log = target.batch_log("archive_records", RELEASE)
    deliveries_log = target.batch_log("arrivals")
    rejected_log, missing_id_log = map(
        target.batch_log, ("rejected_archives", "records_without_id")
    )
    url = col("url")
    verdict = (
        when(col("verdict") != "ok", col("verdict"))
        .when(~is_valid_release(extract_release_from_link(url)), "release")
        .when(col(STATE).isNull(), "state")
        .otherwise("ok")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for log in (records_log, rejected_log, missing_id_log):
            log.compact(batch_id, target.state_span)
        with staging_area(batch_df.sparkSession) as staging:
            lines_df = staging.write(read_records(batch_df))
            verdicts_df = pin(archive_verdicts(lines_df))
            enriched_df = verdicts_df.join(
                portal.add_delivery_columns(verdicts_df.select("url"), states_df),
                "url",
                "left",
            )
            validated_df = pin(
                enriched_df.select("url", *DELIVERY_KEY, verdict.alias("verdict"))
            )
            rejected_df = validated_df.filter(col("verdict") != "ok").select(
                "url", "verdict"
            )
            rejected_log.add(rejected_df.distinct(), batch_id)
            records_df = select_archive_records(
                lines_df, validated_df.filter(col("verdict") == "ok").drop("verdict")
            )
            missing_id_log.add(
                records_df.filter(col("id").isNull()).hint("rebalance"), batch_id
            )
            valid_df = records_df.dropna(subset="id")
            order_cols = [RELEASE, STATE, *_RECORD_ORDER_RULE.order]
            written_df = records_log.add(
                repartition_by_range(valid_df, order_cols, lines_df.count()), batch_id
            )
        deliveries_df = list_deliveries(written_df)
        if batch_id:
            deliveries_df = deliveries_df.unionByName(
                deliveries_log.of_batch(batch_id - 1)
            )
        agg_exprs = F.sum("row_count").alias("row_count"), bit_xor("version").alias(
            "version"
        )
        # Each batch stores running totals, so replaying it only needs the previous batch's totals.
        running_totals_df = deliveries_log.add(
            deliveries_df.groupBy(*DELIVERY_KEY).agg(*agg_exprs),
            batch_id,
            [batch_id - 2],
        )
        historize(
            records_log.whole(), store, clock(), _RECORD_ORDER_RULE, running_totals_df
        )

    return target.start("archive_history", archives_df, process_batch)


def alert_on_losses(
    rows: DataFrame, target: StreamTarget, measures: Sequence[str] = ALERT_MEASURES
) -> StreamingQuery:
    """Maintain `coverage_losses`, the services each cell lost since its previous observation.

    Each micro-batch replaces all alerts for the cells it affects, which retracts any alerts
    invalidated by late-arriving or corrected rows.
    """
    alerts_table = target.keyed_table("coverage_losses", _ALERT_DDL, CELL_KEY)
    key_cols = [*CELL_KEY, RELEASE]
    order_cols = ["row_id"]
    deduplicate = partial(
        drop_repeats, keys=key_cols, order=order_cols, together=CELL_KEY
    )
    state = target.folded_state("coverage_losses_state", CELL_KEY, deduplicate)
    prev_observation = lag(struct(RELEASE, *measures)).over(
        Window.partitionBy(*CELL_KEY).orderBy(RELEASE)
    )
    is_loss = is_served("old_value") & ~is_served("now")
    # Keep one row per cell so that cells without losses still count as touched in the upsert.
    is_first_row = col("prev_release").isNull() & (col("measure") == measures[0])

    def build_comparison_columns(measure: str) -> dict[str, Column]:
        previous = col("before")
        current = col(measure)
        return {
            "prev_release": previous[RELEASE],
            "old_value": previous[measure],
            "now": current,
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations_df = state.update_by_key(batch_df, batch_id)
        lagged_df = last_per_key(observations_df, key_cols, order_cols).withColumn(
            "before", prev_observation
        )
        transitions_df = unpivot_columns(
            lagged_df, key_cols, "measure", measures, build_comparison_columns
        )
        candidates_df = pin(transitions_df.filter(is_loss | is_first_row))
        alerts_table.upsert(
            candidates_df.filter(is_loss).drop("now"), batch_id, touched=candidates_df
        )

    valid_df = rows.dropna(subset="id").select(*CELL_KEY, RELEASE, "row_id", *measures)
    return target.start("coverage_losses", valid_df, process_batch)
