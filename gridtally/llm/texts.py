"""Utilities for vectorized processing of texts stored as flat arrays.

A ragged array is a pair (values, offsets): row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 8 << 20

# Words are never empty, so the hash of the empty string can serve as the end-of-text marker.
END_TOKEN_HASH = xxh3_64_intdigest(b"")

# Keep batches small: each one sent to Python is buffered several times off-heap and again in Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(task: ArrowMapFunction) -> ArrowMapFunction:
    """Wrap a `mapInArrow` function to call `release_memory` when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying its values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `block_bytes` each, without splitting any text."""
    _, offsets = to_ragged_bytes(texts)
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(offsets[:-1] // block_bytes).tolist())
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their `text` column to bound a task's memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"], block_bytes)
    )


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a ragged array of 64-bit word hashes.

    Each text's row ends with `END_TOKEN_HASH`.
    """
    hashes, offsets = array("Q"), [0]
    for text in texts:
        hashes.fromlist([*map(xxh3_64_intdigest, text.split()), END_TOKEN_HASH])
        offsets.append(len(hashes))
    return np.frombuffer(hashes, np.int64), np.array(offsets)


def split_at_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a visible character.

    Returns a ragged array of dictionary-encoded chunks. The split pattern of byte-level tokenizers
    never matches across these boundaries, so each distinct chunk only needs to be tokenized once.
    """
    data, offsets = to_ragged_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(is_space, True)
    is_boundary[1:] &= ~is_space
    # Non-ASCII whitespace has the UTF-8 lead byte C2, or E1 to E3 for three-byte sequences.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).view(pa.large_string())
    return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, offsets)


def expand_indices(
    indices: np.ndarray, offsets: np.ndarray, table: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each index in a ragged array with the values at that index of the list array `table`."""
    lists = table.take(indices)
    return lists.values.to_numpy(), lists.offsets.to_numpy()[offsets].astype(np.int64)
