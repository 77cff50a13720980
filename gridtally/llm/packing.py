"""Pack documents into fixed-length training sequences with balanced attention cost.

With attention masked per piece, the cost of an n-token piece has a linear and a quadratic term.
Pieces are assigned longest first, each to the lowest-cost sequence with enough capacity, which
balances the cost and avoids straggler devices. Documents are hash-partitioned into pools of
bounded size, and each pool is packed by one task.
"""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from gridtally.llm.corpus import sanitize_text
from gridtally.llm.texts import (
    to_binary_array,
    iter_block_slices,
    to_ragged_bytes,
    split_into_blocks,
    lengths_to_offsets,
    release_memory,
    releasing_memory,
    split_at_whitespace,
    expand_indices,
)

POOL_BYTES = 8 << 20

_BLOCK_BYTES = 20 << 20
_PART_BYTES = 1 << 20
_CHUNKS_PER_CALL = 256
_REPEATS_PER_RUN = 4096
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, cost double, ids binary"
)


@dataclass(frozen=True)
class SequencePacker:
    """A cost-balancing bin packer for sequences of `capacity` tokens.

    A piece of n tokens costs `linear` * n + `quadratic` * n^2. The default ratio matches a
    transformer layer of width d = 1,024: 24 n d^2 versus 4 n^2 d.
    """

    capacity: int = 2048
    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def cost(self, tokens: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of pieces with the given token counts."""
        return self.linear * tokens + self.quadratic * tokens * tokens

    def plan(self, lengths: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
        """Return (document, start, length, sequence, offset) pieces using the fewest sequences.

        A document is split only when its remaining tokens fit in no sequence. It then fills the
        sequence with the most free space, and the remainder is requeued. Ties are broken by the
        lowest document and sequence index.
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        free_space = [self.capacity] * num_sequences
        costs = [0.0] * num_sequences
        queue = sorted(
            (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
        )
        # Lengths never increase, so a sequence that fits one piece also fits any later piece.
        cost_heap = []
        space_heap = [(-self.capacity, seq_idx) for seq_idx in range(num_sequences)]
        pieces = []
        while queue:
            neg_length, doc_idx, start = heapq.heappop(queue)
            while space_heap and space_heap[0][0] <= neg_length:
                _, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
            _, seq_idx = heapq.heappop(cost_heap or space_heap)
            length = min(-neg_length, free_space[seq_idx])
            pieces.append(
                (doc_idx, start, length, seq_idx, self.capacity - free_space[seq_idx])
            )
            free_space[seq_idx] -= length
            costs[seq_idx] += self.cost(length)
            if free_space[seq_idx]:
                heapq.heappush(space_heap, (-free_space[seq_idx], seq_idx))
            if length < -neg_length:
                heapq.heappush(queue, (neg_length + length, doc_idx, start + length))
        return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: SequencePacker = SequencePacker(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `eos_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (token offset in the sequence), `cost`, and `ids` as
    little-endian 32-bit integers. Each pool of about `pool_bytes` of text needs less than one
    sequence of padding in total.

    A null or empty text yields only the EOS token, and long texts are split into as many pieces as
    needed. Special-token strings are encoded as ordinary text. Duplicate rows and null ids are
    packed normally and spread across pools regardless of their number. Extra columns are ignored,
    and empty input yields no pieces.
    """
    texts_df = docs.select("doc_id", sanitize_text())
    total_bytes, is_skewed = _measure_documents(docs, pool_bytes)

    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    max_id = max(eos_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values())
    # Use the smallest dtype that holds every token id to reduce shuffle size.
    id_dtype = np.min_scalar_type(max_id)

    @releasing_memory
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json.value, id_dtype)
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                [block["doc_id"], to_binary_array(*with_eos)], ["doc_id", "ids"]
            )

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        pieces = _pack_pool(key[0].as_py(), rows, id_dtype, packer)
        release_memory()
        return pieces

    tokenized_df = texts_df.mapInArrow(tokenize, "doc_id bigint, ids binary")
    if is_skewed:
        tokenized_df = _number_duplicates(tokenized_df)
    # Hash all columns so that null or duplicate `doc_id` values do not skew one pool.
    pool_id = pmod(xxhash64(*tokenized_df.columns), lit(total_bytes // pool_bytes + 1))
    return (
        tokenized_df.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's `ids`, padded to `capacity`, and its attention-mask `lengths`."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
    )


def _measure_documents(docs: DataFrame, pool_bytes: int) -> tuple[int, bool]:
    """Return the total size in bytes and whether any duplicated `doc_id` exceeds `pool_bytes`."""
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 8)
    is_skewed = (count("*") > 1) & (size > pool_bytes)
    id_stats_df = docs.groupBy("doc_id").agg(
        size.alias("size"), is_skewed.alias("crowded")
    )
    total_bytes, any_skewed = id_stats_df.agg(F.sum("size"), bool_or("crowded")).first()
    return total_bytes or 0, bool(any_skewed)


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Salt duplicate rows with a `repeat` index by counting them and exploding runs in parallel."""
    run_start = col("first")
    max_index = col("count") - 1
    run_starts = explode(sequence(lit(0), max_index, lit(_REPEATS_PER_RUN)))
    runs_df = rows.groupBy(rows.columns).count().withColumn("first", run_starts)
    salt = explode(
        sequence(run_start, least(run_start + _REPEATS_PER_RUN - 1, max_index))
    )
    # Each run is one small row until it is exploded, so AQE must not coalesce these partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = runs_df.repartition(num_partitions, *rows.columns, "first")
    return repartitioned_df.select(*rows.columns, salt.alias("repeat"))


class _Encoder:
    """A `tokenizers` wrapper. Plain byte-level tokenizers encode each distinct chunk only once."""

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype) -> None:
        # Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = id_dtype
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        plain_byte_level = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.by_chunk = (
            plain_byte_level.items() <= (config["pre_tokenizer"] or {}).items()
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts and return the flattened token ids with per-text offsets."""
        if not self.by_chunk:
            ids = [np.array(self._ids(text.as_py()), self.id_type) for text in texts]
            return np.concatenate(ids), lengths_to_offsets(
                np.array([len(row) for row in ids])
            )
        # Splitting needs many times the input's memory, so work in parts that share a dictionary.
        parts, part_offsets = zip(
            *(
                split_at_whitespace(texts[span])
                for span in iter_block_slices(texts, _PART_BYTES)
            )
        )
        parts = pa.chunked_array(parts).unify_dictionaries().chunks
        release_memory()
        ids_by_chunk = self._ids_of_each(parts[0].dictionary)
        ids, offsets = zip(
            *(
                expand_indices(part.indices, bounds, ids_by_chunk)
                for part, bounds in zip(parts, part_offsets)
            )
        )
        return np.concatenate(ids), lengths_to_offsets(
            np.concatenate([*map(np.diff, offsets)])
        )

    def _ids_of_each(self, chunks: pa.Array) -> pa.Array:
        starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        batches = (
            tuple(chunks.slice(start, _CHUNKS_PER_CALL).to_numpy(False))
            for start in starts
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), self.id_type)
        offsets = lengths_to_offsets(self.token_bytes[ids]).searchsorted(
            to_ragged_bytes(chunks)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text: str | tuple[str, ...]) -> list[int]:
        is_pretokenized = isinstance(text, tuple)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )[0].ids


def _pack_pool(
    pool_id: int, rows: pa.Table, id_dtype: np.dtype, packer: SequencePacker
) -> pa.Table:
    # Sort so that packing is deterministic across task retries.
    rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    data, offsets = to_ragged_bytes(rows["ids"].combine_chunks())
    ids = data.view(id_dtype).astype("<u4")
    offsets = offsets // id_dtype.itemsize
    doc_tokens = np.diff(offsets)
    doc_idx, start, length, seq_idx, offset = np.array(
        sorted(packer.plan(doc_tokens.tolist()))
    ).T
    pieces = {
        "doc_id": rows["doc_id"].take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": (pool_id << 32) + seq_idx,
        "offset": offset,
        "cost": packer.cost(length.astype(float)),
        "ids": to_binary_array(ids, lengths_to_offsets(length)).cast(pa.binary()),
    }
    return pa.table(pieces)
