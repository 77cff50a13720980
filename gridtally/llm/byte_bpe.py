"""Byte-level BPE implemented as Spark expressions, producing the same token ids as tiktoken.

Merges run as a fold of higher-order functions over a word's bytes, with the ranks as a literal.
Frequent words are encoded once for the whole table and the rest once per document, in place, so
documents and their tokens are never shuffled. Python only pre-tokenizes and looks up cached ids.

Spark interprets higher-order functions and copies the accumulator at each step, so the accumulator
is a single integer array. Each element packs the rank of merging a token with the next one (high
bits) and the token's id (low bits).
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    length,
    lit,
    shiftleft,
    shiftright,
    split,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gridtally.llm.corpus import compute_frequency_cutoff, sanitize_text
from gridtally.llm.texts import (
    split_into_blocks,
    lengths_to_offsets,
    split_at_whitespace,
    expand_indices,
)
from gridtally.sources.scratch import releasing_shuffles, staging_area

# The pre-tokenization regex used to build the rank files.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_SHARED_WORDS = 1 << 20
MAX_SHARED_WORD_BYTES = 32
# The fold copies its arrays on every merge, so longer words use an equivalent heap-based encoder.
MAX_FOLD_WORD_BYTES = 256

_RANK_BUCKETS = 12_289
_ID_BITS = 24
_NO_MERGE = (1 << _ID_BITS) - 1
_BLOCK_BYTES = 12 << 20
_SPLIT_SCHEMA = (
    "doc_id bigint, known array<array<int>>, gaps array<int>, words array<binary>"
)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for a vocabulary where each token's id is also its merge rank."""

    ranks: Mapping[bytes, int]

    @classmethod
    def read(cls, rank_file: str) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, docs: DataFrame, max_shared_words: int = MAX_SHARED_WORDS
    ) -> DataFrame:
        """Tokenize each (`doc_id`, `text`) row and return its `doc_id` and token `ids`.

        The token ids of up to `max_shared_words` short words are precomputed and broadcast.
        Duplicate rows and null ids are preserved. Null or empty text yields no tokens, special
        tokens are not recognised, and ties between merges go to the leftmost. Other columns are
        ignored, and empty input gives an empty result.
        """
        texts_df = docs.select("doc_id", sanitize_text())
        word_cache = self._encode_recurring(texts_df, max_shared_words)
        lookups_bc = docs.sparkSession.sparkContext.broadcast(
            (word_cache, dict(self.ranks))
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _encode_known_words(block, *lookups_bc.value)
                for block in split_into_blocks(batches, _BLOCK_BYTES)
            )

        def fill_gaps(encoded_words: Column) -> Column:
            gap_ids = transform("gaps", lambda word_index: encoded_words[word_index])
            segments = zip_with(
                "known", gap_ids, lambda run, gap: array_compact(array(run, gap))
            )
            return flatten(flatten(segments))

        ids = _bind_once(
            transform("words", lambda word: self.encode_word(word)), fill_gaps
        )
        return texts_df.mapInArrow(encode_partition, _SPLIT_SCHEMA).select(
            "doc_id", ids.alias("ids")
        )

    def encode_word(self, word: Column) -> Column:
        """Encode a single non-empty binary word as an array of token ids."""
        # Only strings can be split, so decode as Latin-1 to get one character per byte.
        chars = F.decode(word, "ISO-8859-1")
        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        initial_ids = transform(split(chars, ""), lambda char: byte_ids[F.ascii(char)])
        # Binding the ranks to a variable keeps a single copy of the literal in the plan.
        merged_ids = _bind_once(
            self._rank_maps(), lambda maps: _apply_merges(initial_ids, maps)
        )
        unreachable_tokens = {
            token.decode("latin-1"): [self.ranks[token]]
            for token, parts in self._parts.items()
            if len(parts) > 2
        }
        if not unreachable_tokens:
            return merged_ids
        exact_match = try_element_at(
            _large_literal(unreachable_tokens, "map<string,array<int>>"), chars
        )
        return coalesce(exact_match, merged_ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. An id beyond the vocabulary raises an error."""
        token_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            token_bytes[rank] = token
        return _concat_token_bytes(ids, token_bytes)

    def as_uint32(self, ids: Column | str) -> Column:
        """Serialize token ids as little-endian 32-bit integers, as training data loaders expect."""
        vocab_ids = range(max(self.ranks.values()) + 1)
        return _concat_token_bytes(
            ids, [token_id.to_bytes(4, "little") for token_id in vocab_ids]
        )

    @cached_property
    def _parts(self) -> dict[bytes, list[int]]:
        """Map each token to the ids in its final merge (more than two if no merge produces it).

        Merges within a token apply in the same order in every word, so no other pair produces it.
        """
        return {token: _merge_parts(token, self.ranks) for token in self.ranks}

    def _rank_maps(self) -> Column:
        """Build the id-pair-to-rank lookup, bucketed because Spark scans maps linearly."""
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, parts in self._parts.items():
            if len(parts) == 2:
                pair_key = parts[0] << _ID_BITS | parts[1]
                buckets[pair_key % _RANK_BUCKETS][pair_key] = self.ranks[token]
        return _large_literal(buckets, "array<map<string,bigint>>").cast(
            "array<map<bigint,bigint>>"
        )

    def _encode_recurring(self, texts_df: DataFrame, max_words: int) -> pa.Table:
        spark = texts_df.sparkSession
        with releasing_shuffles(spark), staging_area(spark) as staging:
            counts_df = texts_df.select("text").mapInArrow(
                _count_words, "word binary, count bigint"
            )
            short_words_df = counts_df.filter(length("word") <= MAX_SHARED_WORD_BYTES)
            totals_df = short_words_df.groupBy("word").agg(
                F.sum("count").alias("count")
            )
            recurring_df = staging.write(totals_df.filter(col("count") > 1))
            frequent_df = recurring_df.filter(
                col("count") > compute_frequency_cutoff(recurring_df, max_words)
            )
            repartitioned_df = frequent_df.select("word").repartition(
                spark.sparkContext.defaultParallelism
            )
            encoded_df = repartitioned_df.select(
                "word", self.encode_word(col("word")).alias("ids")
            )
            return encoded_df.toArrow().combine_chunks()


def encode_word_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a single word as token ids in O(n log n) time."""
    return [ranks[word]] if word in ranks else _merge_parts(word, ranks)


def _merge_parts(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids after all merges except one that would span the entire word."""
    size = len(word)
    # Doubly linked list of tokens: `ends` maps a start offset to its end, `starts` the reverse.
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if end - start < size and (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, ends[start], end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            push_candidate(starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _apply_merges(byte_ids: Column, rank_maps: Column) -> Column:
    """Apply the lowest-ranked merge until none remain, breaking ties by leftmost position."""

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, _ID_BITS).bitwiseOR(low)

    def unpack_id(entry: Column) -> Column:
        return entry.bitwiseAND(_NO_MERGE)

    def make_entry(token_id: Column, next_id: Column) -> Column:
        pair_key = pack(token_id, next_id)
        rank = try_element_at(rank_maps[pair_key % _RANK_BUCKETS], pair_key)
        return pack(coalesce(rank, lit(_NO_MERGE)), token_id)

    def merge_at(entries: Column, left: Column) -> Column:
        merged_id = shiftright(entries[left], _ID_BITS)
        return transform(
            _adjacent_pair_slots(entries),
            lambda _, i: when(i > left, entries[i + 1])
            .when(i + 1 < left, entries[i])
            .when(i < left, make_entry(unpack_id(entries[i]), merged_id))
            .otherwise(make_entry(merged_id, unpack_id(get(entries, i + 2)))),
        )

    def merge_best(entries: Column, _: Column) -> Column:
        best = array_min(entries)
        best_index = array_position(entries, best).cast("int") - 1
        done = best >= _NO_MERGE << _ID_BITS
        return when(done, entries).otherwise(
            _bind_once(best_index, lambda left: merge_at(entries, left))
        )

    def merge_all(ids: Column) -> Column:
        initial_entries = transform(
            ids, lambda token_id, i: make_entry(token_id, get(ids, i + 1))
        )
        return aggregate(_adjacent_pair_slots(ids), initial_entries, merge_best)

    return transform(
        _bind_once(byte_ids, merge_all), lambda entry: unpack_id(entry).cast("int")
    )


def _adjacent_pair_slots(values: Column) -> Column:
    """Return a placeholder array with one element per adjacent pair in `values`."""
    return array_repeat(lit(0), F.size(values) - 1)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once via the finish step of an empty fold."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _large_literal(values: list | dict, schema: str) -> Column:
    """Build a large literal from JSON, so it reaches Spark in one call and is parsed once."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), schema)


def _concat_token_bytes(ids: Column | str, token_bytes: Sequence[bytes]) -> Column:
    base64_tokens = [base64.b64encode(token).decode() for token in token_bytes]
    # Only strings can be concatenated in one pass. The casts preserve the raw bytes.
    lookup = _large_literal(base64_tokens, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token_id: lookup[token_id]), "").cast(
        "binary"
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words; return the distinct words as binary, word indices and offsets."""
    chunks, offsets = split_at_whitespace(texts)
    find_words = regex.compile(WORD_PATTERN).findall
    distinct_chunks = chunks.dictionary
    # Fast path: most chunks are a single alphabetic word and can skip the full regex.
    is_plain_word = pc.match_substring_regex(distinct_chunks, r"\A ?\p{L}+\z").to_numpy(
        False
    )
    matches = [
        find_words(chunk)
        for chunk in distinct_chunks.filter(~is_plain_word).to_numpy(False)
    ]
    split_chunks = pa.array(matches, pa.large_list(distinct_chunks.type))
    unsplit_chunks = pa.LargeListArray.from_arrays(
        np.arange(len(distinct_chunks) + 1), distinct_chunks
    )
    chunk_words = _replace_lists(unsplit_chunks, ~is_plain_word, split_chunks)
    words = chunk_words.values.dictionary_encode()
    chunk_word_indices = pa.LargeListArray.from_arrays(
        chunk_words.offsets, words.indices
    )
    return words.dictionary.cast(pa.binary()), *expand_indices(
        chunks.indices, offsets, chunk_word_indices
    )


def _replace_lists(
    lists: pa.Array, mask: np.ndarray, replacements: pa.Array
) -> pa.Array:
    indices = np.arange(len(lists))
    indices[mask] = len(lists) + np.arange(len(replacements))
    return pa.concat_arrays([lists, replacements]).take(indices)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches, _BLOCK_BYTES):
        words, indices, _ = _pretokenize(block["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(indices)})


def _encode_known_words(
    block: pa.RecordBatch, word_cache: pa.Table, ranks: Mapping[bytes, int]
) -> pa.RecordBatch:
    """Encode cached and oversized words, leaving the rest for Spark to encode.

    Per document, `known` holds runs of token ids and `words` the distinct unencoded words. `gaps`
    holds the index into `words` of the word between each pair of consecutive runs.
    """
    words, indices, offsets = _pretokenize(block["text"])
    # Build the hash table on the block's words and probe with the cache to keep the table small.
    word_positions = (
        pc.index_in(word_cache["word"], words).fill_null(len(words)).to_numpy()
    )
    cache_rows = np.full(len(words) + 1, -1)
    cache_rows[word_positions] = np.arange(len(word_positions))
    ids = (
        word_cache["ids"]
        .take(pa.array(cache_rows[:-1], mask=cache_rows[:-1] < 0))
        .combine_chunks()
    )
    is_long = pc.binary_length(words).to_numpy() > MAX_FOLD_WORD_BYTES
    long_word_ids = [
        encode_word_with_heap(word.as_py(), ranks) for word in words.filter(is_long)
    ]
    ids = _replace_lists(ids, is_long, pa.array(long_word_ids, ids.type))

    gaps = np.flatnonzero(ids.is_null().to_numpy(False)[indices])
    gap_offsets = gaps.searchsorted(offsets)
    gap_docs = offsets.searchsorted(gaps, "right") - 1
    known_ids, run_offsets = expand_indices(
        indices, np.sort(np.append(offsets, gaps)), ids
    )
    runs = pa.ListArray.from_arrays(run_offsets, known_ids)
    doc_word_keys, key_indices = np.unique(
        gap_docs << 32 | indices[gaps], return_inverse=True
    )
    word_offsets = lengths_to_offsets(
        np.bincount(doc_word_keys >> 32, minlength=len(block))
    )
    columns = {
        "known": (gap_offsets + np.arange(len(offsets)), runs),
        "gaps": (gap_offsets, (key_indices - word_offsets[gap_docs]).astype(np.int32)),
        "words": (word_offsets, words.take(doc_word_keys & 0xFFFFFFFF)),
    }
    list_arrays = {
        name: pa.ListArray.from_arrays(*ragged) for name, ragged in columns.items()
    }
    return pa.record_batch({"doc_id": block["doc_id"], **list_arrays})
