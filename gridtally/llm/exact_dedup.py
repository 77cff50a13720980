"""Incremental exact deduplication of documents, using Structured Streaming state as the index.

State is stored in RocksDB and never expires. For each digest it holds the id of the retained
document, that document's file and row, and an occurrence count. Texts are re-read only for digests
that occur more than once, and are then compared byte by byte to rule out hash collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from gridtally.operators.joins import broadcast_if_small, join_lookup, join_salted
from gridtally.session import ROCKSDB_STATE_STORE_CONF, settings_applied
from gridtally.sources.scratch import list_paths, pin, make_scratch_path, staging_area

WHITE_SPACE = " \t\n\v\f\r"
TEXTS_PER_SALT = 1000

_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_NEW_DOCUMENTS_SCHEMA = (
    "digest binary, doc_id bigint, length int, file string, row bigint"
)
_LOCATOR_COLUMNS = ["file", "row"]


def strip_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace and return the UTF-8 bytes, treating null as empty."""
    non_null_text = coalesce(text, lit(""))
    return reduce(replace, map(lit, WHITE_SPACE), non_null_text).cast("binary")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class DedupIndex:
    """Deduplication index over the Parquet file or directory `source`, stored in `folder`.

    The source has `doc_id` and `text` columns and must be append-only: files may be added at any
    time, but not modified or deleted. Results are exact with any `digest` function; a weak one
    only causes more text comparisons.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def update(self, files_per_batch: int | None = None) -> DedupIndex:
        """Index the files added since the last call. Safe to retry after an interruption."""
        reader = self.spark.readStream.schema(_DOCUMENTS_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        docs = reader.parquet(_to_literal_glob(self.source))
        digest_writer = self._describe(docs).writeStream.format("parquet")
        self._run(digest_writer.option("path", f"{self.folder}/arrivals"), "progress")

        digests_df = self.spark.readStream.schema(_NEW_DOCUMENTS_SCHEMA).parquet(
            f"{self.folder}/arrivals"
        )
        # Partial aggregation collapses hot digests in each task before the shuffle to state.
        entries_df = digests_df.groupBy("digest").agg(
            F.min(_dedup_sort_key()), count("*")
        )
        with settings_applied(self.spark, ROCKSDB_STATE_STORE_CONF):
            self._run(
                entries_df.writeStream.outputMode("update").format("noop"), "state"
            )
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each indexed row.

        Output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `file` and `row`.

        Texts are duplicates if they match after `strip_whitespace`, so null, empty and blank texts
        form one group. Each group keeps the row with the most code points, with ties broken by
        smallest id (nulls first). Among identical rows, exactly one is kept. Other columns are
        ignored, and an empty source gives an empty result.
        """
        if list_paths(self.spark, f"{self.folder}/state/commits/[0-9]*"):
            digests_df = self.spark.read.schema(_NEW_DOCUMENTS_SCHEMA).parquet(
                f"{self.folder}/arrivals"
            )
            verified_df = self._checked(
                join_lookup(digests_df, self._entries_hit(), ["digest"])
            )
            digests_df = digests_df.join(
                broadcast_if_small(verified_df), _LOCATOR_COLUMNS, "left"
            )
            canonical_key = coalesce("keeper", _dedup_sort_key())
            group_size = coalesce("size", lit(1))
        else:
            digests_df = self._describe(self._documents()).limit(0)
            canonical_key = _dedup_sort_key()
            group_size = lit(1).cast("bigint")
        return digests_df.select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            group_size.alias("group_size"),
            (canonical_key == _dedup_sort_key()).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding indexed duplicates."""
        docs = self.spark.read.parquet(self.source)
        duplicates_df = broadcast_if_small(
            self.decisions().filter(~col("kept")).select(_LOCATOR_COLUMNS)
        )
        file, row = _get_row_locator(docs)
        return docs.join(
            duplicates_df,
            (file == duplicates_df["file"]) & (row == duplicates_df["row"]),
            "left_anti",
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(self.source)

    def _describe(self, docs: DataFrame) -> DataFrame:
        length = coalesce(F.length("text"), lit(0))
        columns = (
            self.digest(strip_whitespace("text")),
            "doc_id",
            length,
            *_get_row_locator(docs),
        )
        return docs.select(*columns).toDF(
            "digest", "doc_id", "length", *_LOCATOR_COLUMNS
        )

    def _run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.folder}/{checkpoint}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def _entries_hit(self) -> DataFrame:
        with settings_applied(self.spark, ROCKSDB_STATE_STORE_CONF):
            state_df = self.spark.read.format("statestore").load(f"{self.folder}/state")
            entries_df = state_df.select("key.*", "value.*").toDF(
                "digest", "keeper", "size"
            )
            return pin(entries_df.filter(col("size") > 1))

    def _checked(self, candidates_df: DataFrame) -> DataFrame:
        """Verify candidate duplicates byte by byte; return each row's `keeper` and group `size`."""
        candidates_df = pin(candidates_df)
        docs = self._documents()
        texts_df = docs.select(*_get_row_locator(docs), "text").toDF(
            *_LOCATOR_COLUMNS, "text"
        )
        candidate_texts_df = texts_df.join(
            broadcast_if_small(candidates_df), _LOCATOR_COLUMNS
        )
        with staging_area(self.spark) as staging:
            contents_df = staging.write(
                candidate_texts_df.withColumn("content", strip_whitespace("text")).drop(
                    "text"
                )
            )
            canonical_df = contents_df.filter(col("keeper") == _dedup_sort_key())
            compared_df = _join_texts(
                contents_df, canonical_df.select("digest", col("content").alias("own"))
            )
            mismatched_df = compared_df.filter(col("content") != col("own"))
            collisions_df = pin(mismatched_df.select("digest").distinct())
            if not collisions_df.isEmpty():
                colliding_rows_df = join_lookup(
                    contents_df.drop("keeper", "size"), collisions_df, ["digest"]
                )
                groups_df = colliding_rows_df.groupBy("content").agg(
                    F.min(_dedup_sort_key()).alias("keeper"), count("*").alias("size")
                )
                confirmed_df = join_lookup(
                    candidates_df, collisions_df, ["digest"], "left_anti"
                )
                candidates_df = pin(
                    confirmed_df.unionByName(
                        _join_texts(colliding_rows_df, groups_df).drop("content")
                    )
                )
        return candidates_df.select(*_LOCATOR_COLUMNS, "keeper", "size")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame of documents with `DedupIndex`, preserving all columns.

    The input is first written to shared scratch storage so each row has a file and row index.
    """
    scratch_dir = make_scratch_path(docs.sparkSession, "dedup")
    docs.write.parquet(f"{scratch_dir}/landed")
    return (
        DedupIndex(docs.sparkSession, f"{scratch_dir}/landed", scratch_dir)
        .update()
        .survivors()
    )


def _dedup_sort_key() -> Column:
    """Return a struct that sorts the row to keep first and includes its file and row index."""
    return struct((-col("length")).alias("shortness"), "doc_id", *_LOCATOR_COLUMNS)


def _get_row_locator(docs: DataFrame) -> tuple[Column, Column]:
    metadata = docs.metadataColumn("_metadata")
    return metadata["file_path"], metadata["row_index"]


def _join_texts(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on the lookup's first column, salting to avoid skew from large duplicate groups."""
    join_keys = lookup_df.columns[:1]
    return join_salted(
        df,
        lookup_df,
        join_keys,
        spread_by=_LOCATOR_COLUMNS,
        rows_per_salt=TEXTS_PER_SALT,
    )


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only `path`; streaming sources accept a single file only as a glob."""
    return re.sub(r"([^/]+)/*\Z", r"{\1}", path)
