"""Shuffle small per-token records in compressed batches ("parcels").

The overhead of a Spark row is several times the size of such a record. To avoid it, each task
serializes all its records for a target key into one binary value, and Spark shuffles those values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.llm.texts import find_run_offsets

PARCEL_SCHEMA = "target bigint, size bigint, data binary"
RECORDS_AT_ONCE = 1 << 19


def serialize_parcels(targets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Serialize 64-bit integer columns into one parcel per target, preserving record order."""
    sort_keys = targets - targets.min(initial=0)
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))), stable=True
    )
    targets = targets[order]
    records = np.stack([column[order] for column in columns], axis=1)
    offsets = find_run_offsets(targets)
    # Transpose into byte planes: bytes of equal significance are similar and compress better.
    payloads = (
        records[start:end].view(np.uint8).T.tobytes()
        for start, end in pairwise(offsets)
    )
    data = pa.array(
        [pa.compress(raw, "zstd", asbytes=True) for raw in payloads], pa.binary()
    )
    sizes = np.diff(offsets) * 8 * len(columns)
    return pa.record_batch(
        {"target": targets[offsets[:-1]], "size": sizes, "data": data}
    )


def delivered(parcels: DataFrame, *, whole: bool = True) -> DataFrame:
    """Partition and sort parcels by target. If `whole` is false, Spark may split skewed targets."""
    shuffled_df = (
        parcels.repartition("target") if whole else parcels.hint("rebalance", "target")
    )
    return shuffled_df.sortWithinPartitions("target")


def deserialize_parcels(
    batches: Iterable[pa.RecordBatch], columns: int
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each target with its columns in chunks of about `RECORDS_AT_ONCE` records.

    The input must be sorted by target, as returned by `delivered`.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for target, parcels in groupby(rows, itemgetter(0)):
        yield target, _iter_column_chunks(parcels, columns)


def _iter_column_chunks(parcels: Iterable[tuple], columns: int) -> Iterator[np.ndarray]:
    def merge_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(planes, axis=2).transpose(0, 2, 1)
        return np.ascontiguousarray(records).view(np.int64)[:, :, 0]

    buffered, num_records = [], 0
    for _, size, data in parcels:
        buffered.append(
            np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8).reshape(
                columns, 8, -1
            )
        )
        num_records += buffered[-1].shape[2]
        if num_records >= RECORDS_AT_ONCE:
            yield merge_byte_planes(buffered)
            buffered, num_records = [], 0
    if buffered:
        yield merge_byte_planes(buffered)
