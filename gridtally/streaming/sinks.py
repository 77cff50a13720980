"""Shared streaming utilities: query startup and idempotent table sinks.

Spark replays a micro-batch if it stopped before committing it. Applying a batch twice to these
tables gives the same content. No job uses a watermark, because late rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, desc_nulls_first, lit, rank, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridtally.functions.quoting import sql_name
from gridtally.operators.bounded import create_local_df
from gridtally.operators.joins import is_broadcastable, join_lookup
from gridtally.operators.shapes import repartition_by_hash
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Database, Table

# Maximum number of keys to push down as a filter, which lets the state scan skip most pages.
_KEYS_PUSHED_DOWN = 1_000


@dataclass(frozen=True)
class StreamTarget:
    """Output database, checkpoint location and trigger settings for a streaming job.

    Without an `interval` the job processes the available data and stops, to be restarted by a
    scheduler. `state_span` is the number of batches between compactions of state and logs, and
    must not change after the first run.
    """

    database: Database
    checkpoint: str
    interval: str | None = None
    state_span: int = 50

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the job `name`, calling `process_batch` with each batch and its ID."""
        # Micro-batches belong to a cloned session that may have adaptive execution disabled.
        # A union uses the session of its left side, which moves the batch back to ours.
        empty_df = create_local_df(self.database.spark, [], stream_df.schema)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda df, batch_id: process_batch(empty_df.union(df), batch_id)
            )
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )

    def batch_log(self, name: str, *partition_by: str) -> BatchLog:
        """Return the batch log backed by the table `name`."""
        return BatchLog(self.database.table(name, ("batch", *partition_by)))

    def folded_state(
        self, name: str, keys: Sequence[str], fold: Callable[[DataFrame], DataFrame]
    ) -> PartialAggregateState:
        """Return the partial aggregate state backed by the log table `name`."""
        return PartialAggregateState(
            self.batch_log(name), tuple(keys), fold, self.state_span
        )

    def keyed_table(self, name: str, columns: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table, creating the view `name` and its changelog table if missing."""
        changelog = self.batch_log(f"{name}_changes")
        changelog.table.create(f"{columns}, gone boolean, batch bigint")
        select_list = ", ".join(map(sql_name, StructType.fromDDL(columns).names))
        rank_sql = f"rank() OVER (PARTITION BY {', '.join(map(sql_name, keys))} ORDER BY batch DESC)"
        self.database.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.database.table(name).identifier} AS SELECT {select_list} "
            f"FROM (SELECT *, {rank_sql} AS age FROM {changelog.table.identifier}) "
            "WHERE age = 1 AND NOT gone"
        )
        return KeyedTable(changelog, tuple(keys))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as per-batch changes; readers take each key's latest batch.

    Earlier batches are compacted into a new one only while they are at most twice its size, so a
    small batch never rewrites large files and the number of stored batches stays logarithmic.
    """

    changes: BatchLog
    keys: tuple[str, ...]

    def upsert(
        self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in `rows`, and delete any other keys in `touched`."""
        changes_df = pin(rows.withColumn("gone", lit(False)))
        if touched is not None:
            deleted_keys_df = touched.select(*self.keys).subtract(
                changes_df.select(*self.keys)
            )
            changes_df = pin(
                changes_df.unionByName(
                    deleted_keys_df.withColumn("gone", lit(True)), True
                )
            )
        if not (row_count := changes_df.count()):
            return
        stored_df = self.changes.table.read()
        compacted_ids = []
        batch_sizes = sorted(stored_df.groupBy("batch").count().collect())
        # Always merge a previous attempt at this batch: it may contain batches that it compacted.
        while batch_sizes and (
            batch_sizes[-1]["batch"] == batch_id
            or batch_sizes[-1]["count"] <= 2 * row_count
        ):
            previous_id, previous_count = batch_sizes.pop()
            compacted_ids = [*compacted_ids, previous_id]
            row_count = row_count + previous_count
        if compacted_ids:
            merged_df = stored_df.filter(col("batch").isin(compacted_ids)).unionByName(
                changes_df, True
            )
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc_nulls_first("batch"))
            )
            latest_df = (
                merged_df.withColumn("age", recency_rank)
                .filter(col("age") == 1)
                .drop("age")
            )
            changes_df = latest_df if batch_sizes else latest_df.filter(~col("gone"))
        self.changes.add(changes_df, batch_id, retiring=compacted_ids)


@dataclass(frozen=True)
class BatchLog:
    """A log of the rows written by each micro-batch, partitioned by batch ID."""

    table: Table

    def add(
        self, rows: DataFrame, batch_id: int, retiring: Iterable[int] = ()
    ) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        batch_df = rows.withColumn("batch", lit(batch_id).cast("bigint"))
        stored_df = self.table.replace_partitions(
            batch_df, covering=zip(retiring), clustered=True
        )
        return stored_df.drop("batch")

    def compact(
        self,
        batch_id: int,
        span: int,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Run tiered compaction: merge every `span` batches, every `span` such merges, and so on.

        The number of partitions stays logarithmic. Merged rows are stored under `-batch_id`, so a
        replay can detect that only the source partitions are left to delete. Read a compacted log
        with `whole`. If `fold` is given, it is applied to the merged rows.
        """
        tier_size = 1
        while batch_id and span > 1 and batch_id % (tier_size * span) == 0:
            tier_size *= span
        if tier_size == 1:
            return
        batch_ids = {
            partition: int(partition[0]) for partition in self.table.partitions()
        }
        in_tier = {
            p: n
            for p, n in batch_ids.items()
            if batch_id - tier_size <= max(n, -n - 1) < batch_id
        }
        if source_partitions := {
            partition: n for partition, n in in_tier.items() if n != -batch_id
        }:
            unmerged_ids = (
                []
                if -batch_id in in_tier.values()
                else sorted({*source_partitions.values()})
            )
            source_df = (
                self.table.read().filter(col("batch").isin(unmerged_ids)).drop("batch")
            )
            merged_df = (fold(source_df) if fold else source_df).withColumn(
                "batch", lit(-batch_id)
            )
            self.table.replace_partitions(
                merged_df, covering=source_partitions, clustered=fold is not None
            )

    def whole(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch")

    def of_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single batch."""
        return self.table.read().filter(col("batch") == batch_id).drop("batch")


@dataclass(frozen=True)
class PartialAggregateState:
    """Partial aggregates of all rows seen so far, stored in a batch log.

    Results that late rows can change arbitrarily, such as exact distinct counts, are recomputed
    from this state for the keys in each batch. Unlike with Spark's keyed state, a hot key's rows
    are never collected in a single task.

    `fold` aggregates rows into fewer rows with the same columns. Batches are compacted in tiers
    of `span`, so a row is rewritten once per tier and reads scan only a few partitions.
    """

    log: BatchLog
    keys: tuple[str, ...]
    fold: Callable[[DataFrame], DataFrame]
    span: int

    def update(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the state and return all partial aggregates for its keys."""
        touched = self._take_in(rows, batch_id)
        return pin(self._with_keys_of(touched, self.log.whole()))

    def update_by_key(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Like `update`, for when `fold` yields few rows per key. Read the result only once.

        The result is shuffled once and not materialised; grouping it by key needs no further
        shuffle. If the batch has too many keys to broadcast, the key filter runs after the shuffle.
        """
        touched = self._take_in(rows, batch_id)
        state = self.log.table.read()
        if is_broadcastable(touched):
            state = self._with_keys_of(touched, state)
        flagged_df = state.withColumn("_touched", col("batch") == batch_id).drop(
            "batch", "key_hash"
        )
        partitioned_df = repartition_by_hash(flagged_df, self.keys, state.count())
        key_in_batch = bool_or("_touched").over(Window.partitionBy(*self.keys))
        return (
            partitioned_df.withColumn("_touched", key_in_batch)
            .filter("_touched")
            .drop("_touched")
        )

    def _take_in(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to the log and return its distinct key hashes."""
        self.log.compact(batch_id, self.span, self._folded)
        stored_df = self.log.add(self._folded(rows), batch_id)
        return pin(stored_df.select("key_hash").distinct())

    def _folded(self, rows: DataFrame) -> DataFrame:
        """Aggregate and sort by a hash of the full key, so each page covers a narrow hash range."""
        hashed_df = self.fold(rows.drop("key_hash")).withColumn(
            "key_hash", xxhash64(*self.keys)
        )
        return hashed_df.sortWithinPartitions("key_hash")

    def _with_keys_of(self, touched: DataFrame, state: DataFrame) -> DataFrame:
        """Filter `state` by key hash. A collision harmlessly includes all rows of another key."""
        key_hashes = [row.key_hash for row in touched.take(_KEYS_PUSHED_DOWN + 1)]
        if len(key_hashes) <= _KEYS_PUSHED_DOWN:
            return state.filter(col("key_hash").isin(key_hashes)).drop("key_hash")
        return join_lookup(state, touched, ["key_hash"], "left_semi").drop("key_hash")
