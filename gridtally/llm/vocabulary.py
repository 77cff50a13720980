"""Assign an id to every word that occurs more than once in a corpus.

The most frequent words are broadcast. The rest are stored in sharded lexicon files and resolved
with a join. Ids are assigned in descending order of frequency, so the count of any id can be
derived from a histogram of the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, pmod

from gridtally.llm import parcels
from gridtally.llm.ngram_trie import WORD_IDS, serialize_batch
from gridtally.llm.texts import (
    split_into_blocks,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    hash_words,
)
from gridtally.sources.files import SharedFolder
from gridtally.sources.scratch import Staging

# Ids for singleton words, start of text, out-of-vocabulary words, and the most frequent word.
RARE, START, UNSEEN, FIRST_WORD = range(4)
FILES_SCHEMA = "name string, bytes bigint"

Batches = Iterator[pa.RecordBatch]

_BLOCK_COLUMNS = ("doc_ids", "offsets", "codes", "others")


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary built from the word counts stored in `folder`.

    Words that occur more than `cutoff` times are broadcast in `common`. Words with equal counts
    have consecutive ids, and `runs` holds the run-length encoded counts as (counts, run lengths).
    """

    folder: SharedFolder
    cutoff: int
    common: Broadcast
    runs: Broadcast
    tokens: int
    types: int
    singletons: int
    lexicons: int

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, cutoff: int, words_per_shard: int
    ) -> Vocabulary:
        """Load the output of `count_words`, with about `words_per_shard` words per lexicon shard."""
        words_df = _read_words(spark, folder)
        histogram = words_df.groupBy("count").agg(count("*")).toArrow()
        counts, num_words = (
            c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
        )
        singletons = int(num_words[counts == 1].sum())
        is_recurring = counts > 1
        if FIRST_WORD + num_words[is_recurring].sum() > WORD_IDS:
            raise ValueError(
                f"more recurring words than the {WORD_IDS:,} ids of a trie"
            )
        run_counts = np.append([singletons, 0, 0], counts[is_recurring])
        run_lengths = np.append([1] * FIRST_WORD, num_words[is_recurring])
        common_words = words_df.where(col("count") > cutoff).toArrow()
        common_words = common_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        return cls(
            folder=SharedFolder(folder),
            cutoff=cutoff,
            common=spark.sparkContext.broadcast(common_words["word"].to_numpy()),
            runs=spark.sparkContext.broadcast((run_counts, run_lengths)),
            tokens=int(counts @ num_words),
            types=int(num_words.sum()),
            singletons=singletons,
            lexicons=int(num_words[counts <= cutoff].sum()) // words_per_shard + 1,
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each id. `RARE` gets one extra count for unseen words."""
        return (self.counts(ids) + (ids == RARE)) / (self.tokens + 1)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id in the corpus."""
        return self.runs.value[0][self._run_of(ids)]

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each id, return the cumulative count of all smaller ids and its own count."""
        (run_counts, run_lengths), run_idx = self.runs.value, self._run_of(ids)
        base_offsets = (
            lengths_to_offsets(run_counts * run_lengths)[:-1]
            - self._first_ids[:-1] * run_counts
        )
        counts = run_counts[run_idx]
        return base_offsets[run_idx] + ids * counts, counts

    def store_lexicons(self, spark: SparkSession, staging: Staging) -> DataFrame:
        """Assign ids to the non-broadcast words, write the lexicon shards and return the file list."""

        def read_sharded_words() -> DataFrame:
            words_df = _read_words(spark, self.folder.location).where(
                col("count") <= self.cutoff
            )
            return words_df.withColumn("shard", pmod("word", lit(self.lexicons)))

        sizes_df = (
            read_sharded_words().groupBy("shard", "count").agg(count("*").alias("size"))
        )
        shard_offset = F.sum("size").over(
            Window.partitionBy("count").orderBy("shard")
        ) - col("size")
        offsets_by_shard = sizes_df.withColumn("earlier", shard_offset).groupBy("shard")
        cogrouped = read_sharded_words().groupBy("shard").cogroup(offsets_by_shard)
        return staging.write(
            cogrouped.applyInArrow(
                lambda words, offsets: self._write_lexicon(words, offsets), FILES_SCHEMA
            )
        )

    def map_ids(
        self,
        texts_df: DataFrame,
        process_block: Callable[..., pa.RecordBatch],
        staging: Staging,
    ) -> DataFrame:
        """Call `process_block` with each block's doc ids, word ids and offsets, and return its parcels.

        `texts_df` must have `doc_id` and binary `text` columns. Its encoded blocks are written to
        `staging`, which must not be shared. Only each block's distinct non-broadcast words are
        shuffled for the lexicon lookup.
        """
        encoded_df = texts_df.mapInArrow(
            self._encode, ", ".join(f"{c} binary" for c in _BLOCK_COLUMNS)
        )
        blocks_df = staging.write(
            encoded_df.withColumn("block", monotonically_increasing_id())
        )
        requests_df = blocks_df.select("block", "others").mapInArrow(
            self._ask, parcels.PARCEL_SCHEMA
        )
        responses_df = parcels.delivered(requests_df, whole=False).mapInArrow(
            self._look_up, parcels.PARCEL_SCHEMA
        )
        responses_folder = SharedFolder(staging.folder)

        def write_resolved_ids(batches: Batches) -> Batches:
            for block_id, chunks in parcels.deserialize_parcels(batches, 2):
                positions, ids = np.hstack([*chunks])
                entries = pa.record_batch(
                    {"id": ids[positions.argsort()].astype(np.uint32)}
                )
                yield write_file_atomically(
                    responses_folder, f"ids/{block_id}.arrow", serialize_batch(entries)
                )

        def decode_blocks(batches: Batches) -> Batches:
            for doc_ids, offsets, codes, other_hashes, block_id in _iter_rows(batches):
                offsets = np.frombuffer(offsets, np.int64)
                ids = _decompress_codes(codes, offsets[-1])
                if other_hashes:
                    (resolved_ids,) = _read_columns(
                        responses_folder.mapped(f"ids/{block_id}.arrow")
                    )
                    is_unresolved = ids >= self._first_other
                    ids[is_unresolved] = resolved_ids[
                        ids[is_unresolved] - self._first_other
                    ]
                yield process_block(np.frombuffer(doc_ids, np.int64), ids, offsets)

        staging.write(
            parcels.delivered(responses_df).mapInArrow(write_resolved_ids, FILES_SCHEMA)
        )
        return blocks_df.mapInArrow(decode_blocks, parcels.PARCEL_SCHEMA)

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return lengths_to_offsets(self.runs.value[1])

    @cached_property
    def _first_other(self) -> int:
        return int(self._first_id_up_to(self.cutoff))

    @cached_property
    def _common_runs(self) -> np.ndarray:
        return offsets_to_row_indices(np.minimum(self._first_ids, self._first_other))

    def _first_id_up_to(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the first id after those of all words that occur more than `counts` times."""
        descending_counts = self.runs.value[0][FIRST_WORD:]
        return self._first_ids[
            FIRST_WORD + np.searchsorted(-descending_counts, -counts)
        ]

    def _run_of(self, ids: np.ndarray) -> np.ndarray:
        run_idx = self._common_runs.take(ids, mode="clip")
        is_uncommon = ids >= self._first_other
        run_idx[is_uncommon] = (
            self._first_ids.searchsorted(ids[is_uncommon], "right") - 1
        )
        return run_idx

    def _write_lexicon(self, words: pa.Table, shard_offsets: pa.Table) -> pa.Table:
        """Write one lexicon shard. Words with equal counts get ids ordered by shard, then by hash."""
        words = words.sort_by([("count", "ascending"), ("word", "ascending")])
        counts = words["count"].to_numpy()
        start_ranks = shard_offsets.sort_by("count")["earlier"].to_numpy()
        run_offsets = find_run_offsets(counts)
        ranks = np.arange(len(counts)) + np.repeat(
            start_ranks - run_offsets[:-1], np.diff(run_offsets)
        )
        ids = np.where(counts > 1, self._first_id_up_to(counts) + ranks, RARE).astype(
            np.uint32
        )
        entries = pa.record_batch(
            {"word": words["word"].to_numpy(), "id": ids}
        ).sort_by("word")
        file_name = f"lexicons/{words['shard'][0].as_py()}.arrow"
        return pa.table(
            write_file_atomically(self.folder, file_name, serialize_batch(entries))
        )

    def _encode(self, batches: Batches) -> Batches:
        """Encode each block as one row. A code is a broadcast word's id or a reference into `others`."""
        common_index = pd.Index(self.common.value)
        for block in split_into_blocks(batches):
            hashes, offsets = _tokenize_block(block)
            codes = common_index.get_indexer(hashes)
            is_uncommon = codes < 0
            other_hashes, positions = np.unique(
                hashes[is_uncommon], return_inverse=True
            )
            codes[is_uncommon] = len(common_index) + positions
            doc_ids = block["doc_id"].to_numpy()
            compressed_codes = _compress_codes(codes + FIRST_WORD)
            row = (
                doc_ids.tobytes(),
                offsets.tobytes(),
                compressed_codes,
                other_hashes.tobytes(),
            )
            yield pa.record_batch([[value] for value in row], list(_BLOCK_COLUMNS))

    def _ask(self, batches: Batches) -> Batches:
        for block_id, other_hashes in _iter_rows(batches):
            hashes = np.frombuffer(other_hashes, np.int64)
            request_keys = np.full(len(hashes), block_id), np.arange(len(hashes))
            yield parcels.serialize_parcels(
                hashes % self.lexicons, *request_keys, hashes
            )

    def _look_up(self, batches: Batches) -> Batches:
        for shard, chunks in parcels.deserialize_parcels(batches, 3):
            file_name = f"lexicons/{shard}.arrow"
            content = (
                self.folder.mapped(file_name) if self.folder.holds(file_name) else None
            )
            for block_ids, positions, hashes in chunks:
                resolved_ids = np.full(len(hashes), UNSEEN)
                if content is not None:
                    words, ids = _read_columns(content)
                    entry_idx = np.minimum(words.searchsorted(hashes), len(words) - 1)
                    np.copyto(
                        resolved_ids, ids[entry_idx], where=words[entry_idx] == hashes
                    )
                yield parcels.serialize_parcels(block_ids, positions, resolved_ids)


def count_words(texts_df: DataFrame, folder: str) -> DataFrame:
    """Count the words in the binary `text` column, write (`word`, `count`) to `folder` and return it."""

    def count_per_block(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, 32 << 20):
            word_counts = np.unique(_tokenize_block(block)[0], return_counts=True)
            yield pa.record_batch(list(word_counts), ["word", "count"])

    partial_counts_df = texts_df.mapInArrow(
        count_per_block, "word bigint, count bigint"
    )
    partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(
        f"{folder}/words"
    )
    return _read_words(texts_df.sparkSession, folder)


def write_file_atomically(
    folder: SharedFolder, file_name: str, content: pa.Buffer
) -> pa.RecordBatch:
    """Write a file atomically and return its `FILES_SCHEMA` row. Task retries write identical bytes."""
    folder.save(file_name, pa.BufferReader(content))
    return pa.record_batch({"name": [file_name], "bytes": [content.size]})


def _read_words(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word bigint, count bigint").parquet(f"{folder}/words")


def _tokenize_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(text.as_py().lower() for text in block["text"])


def _iter_rows(batches: Batches) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _read_columns(content: pa.Buffer) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_file(content).get_batch(0)]


def _compress_codes(codes: np.ndarray) -> bytes:
    byte_planes = codes.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_codes(data: bytes, num_codes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, 4 * num_codes, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack([*byte_planes], axis=1).view(np.uint32).ravel().astype(np.int64)
