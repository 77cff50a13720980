"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed by key to a virtual slot, and a small versioned map assigns slots to shards.
Rebalancing updates the map, so only records in the reassigned slots move to another shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from gridtally.sources.scratch import list_paths

NUM_VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 8
IMBALANCE_TOLERANCE = 0.01


def record_size(text: Column | str) -> Column:
    """Return a record's size in bytes: its UTF-8 text (0 if null) plus a length field."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def virtual_slot(key: str, slots: int) -> Column:
    """Hash the `key` column to a virtual slot. Equal keys, including nulls, share a slot."""
    return pmod(xxhash64(key), lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Record counts and byte sizes per virtual slot for a table hashed by `key`."""

    key: str
    records: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, size: Column | str, slots: int = NUM_VIRTUAL_SLOTS
    ) -> SlotLoads:
        """Aggregate the whole table to one row per slot. A null size counts as 0."""
        totals_df = df.groupBy(virtual_slot(key, slots)).agg(F.count("*"), F.sum(size))
        record_counts, sizes = [0] * slots, [0] * slots
        for slot, count, total_bytes in totals_df.collect():
            record_counts[slot], sizes[slot] = count, total_bytes or 0
        return cls(key, record_counts, sizes)


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of virtual slots to `shards` shards."""

    version: int
    shards: int
    shard_of: Sequence[int]

    @classmethod
    def balanced(cls, loads: SlotLoads, num_shards: int) -> SlotMap:
        """Build the initial map by assigning slots, largest first, to the least-loaded shard.

        Ties go to the lowest shard id. Empty slots are assigned round-robin, so that future
        records are also distributed evenly.
        """
        slot_to_shard = [slot % num_shards for slot in range(len(loads.sizes))]
        _assign_slots_greedily(
            range(len(slot_to_shard)), loads.sizes, [0] * num_shards, slot_to_shard
        )
        return cls(1, num_shards, slot_to_shard)

    def rebalanced(
        self, loads: SlotLoads, num_shards: int, tolerance: float = IMBALANCE_TOLERANCE
    ) -> SlotMap:
        """Return the next version for new loads or a new shard count, or `self` if unchanged.

        Slots move to the least-loaded shard until the largest and smallest shards differ by at
        most `tolerance` times the mean size, or until no single move improves the balance.
        """
        slot_sizes = loads.sizes
        slot_to_shard = [shard % num_shards for shard in self.shard_of]
        shard_sizes = [0] * num_shards
        for shard, size in zip(self.shard_of, slot_sizes, strict=True):
            if shard < num_shards:
                shard_sizes[shard] += size
        orphaned_slots = (
            slot for slot, shard in enumerate(self.shard_of) if shard >= num_shards
        )
        _assign_slots_greedily(orphaned_slots, slot_sizes, shard_sizes, slot_to_shard)

        def move_gain(slot: int) -> int:
            """Return half the reduction in the sum of squared shard sizes from moving `slot`."""
            return slot_sizes[slot] * (
                shard_sizes[slot_to_shard[slot]] - min_size - slot_sizes[slot]
            )

        while (
            max(shard_sizes) - (min_size := min(shard_sizes))
            > tolerance * sum(shard_sizes) / num_shards
        ):
            slot, target_shard = max(
                range(len(slot_sizes)), key=move_gain
            ), shard_sizes.index(min_size)
            if move_gain(slot) <= 0:
                break
            shard_sizes[slot_to_shard[slot]] -= slot_sizes[slot]
            shard_sizes[target_shard] += slot_sizes[slot]
            slot_to_shard[slot] = target_shard
        unchanged = (num_shards, slot_to_shard) == (self.shards, self.shard_of)
        return (
            self if unchanged else SlotMap(self.version + 1, num_shards, slot_to_shard)
        )

    def shard(self, key: str) -> Column:
        """Look up each record's shard without a shuffle."""
        return _array_literal(self.shard_of, "int")[
            virtual_slot(key, len(self.shard_of))
        ]


@dataclass(frozen=True)
class SlotMapStore:
    """Stores each version of a slot map as an immutable Parquet table under `folder`."""

    spark: SparkSession
    folder: str

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version (the latest by default), or return None if it does not exist."""
        paths = list_paths(self.spark, f"{self.folder}/version={version or '*'}/part-*")
        if not paths:
            return None
        version, path = max(
            (int(path.split("/")[-2].split("=")[1]), path) for path in paths
        )
        rows = sorted(self.spark.read.parquet(path).collect())
        return SlotMap(version, rows[0].shards, [row.shard for row in rows])

    def balance(self, loads: SlotLoads, num_shards: int) -> SlotMap:
        """Create the map or rebalance the latest version, and write the result if it is new."""
        latest = self.read()
        updated = (
            latest.rebalanced(loads, num_shards)
            if latest
            else SlotMap.balanced(loads, num_shards)
        )
        if updated is not latest:
            slot = col("id").cast("int")
            self.spark.range(0, len(updated.shard_of), numPartitions=1).select(
                slot.alias("virtual_slot"),
                _array_literal(updated.shard_of, "int")[slot].alias("shard"),
                _array_literal(loads.sizes, "bigint")[slot].alias("bytes"),
                lit(num_shards).alias("shards"),
            ).write.mode("append").parquet(f"{self.folder}/version={updated.version}")
        return updated


def assign_shards(df: DataFrame, loads: SlotLoads, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` to the DataFrame that `loads` was measured on.

    Positions are contiguous from 0 within each shard, ordered by virtual slot and key; rows with
    equal keys get consecutive positions. The window is partitioned by slot, so no task sorts a
    whole shard. Existing columns with these names are replaced, and empty input stays empty.
    """
    shard_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, num_records in zip(slot_map.shard_of, loads.records, strict=True):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += num_records
    slot = virtual_slot(loads.key, len(slot_offsets))
    index_in_slot = row_number().over(Window.partitionBy(slot).orderBy(loads.key)) - 1
    position = _array_literal(slot_offsets, "bigint")[slot] + index_in_slot
    shard = slot_map.shard(loads.key)
    return df.withColumns({"virtual_slot": slot, "shard": shard, "position": position})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_slots_greedily(
    slots: Iterable[int],
    sizes: Sequence[int],
    shard_sizes: list[int],
    slot_to_shard: list[int],
) -> None:
    """Assign non-empty slots, largest first, to the least-loaded shard.

    Updates `shard_sizes` and `slot_to_shard` in place.
    """
    shard_heap = sorted((size, shard) for shard, size in enumerate(shard_sizes))
    for slot in sorted(
        (slot for slot in slots if sizes[slot]), key=lambda slot: -sizes[slot]
    ):
        slot_to_shard[slot] = shard = shard_heap[0][1]
        shard_sizes[shard] += sizes[slot]
        heapq.heapreplace(shard_heap, (shard_sizes[shard], shard))


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    return expr(f"array({','.join(map(str, values))})").cast(f"array<{element_type}>")
