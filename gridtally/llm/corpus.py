"""Corpus table schemas, readers and DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
)

from gridtally.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

_SAMPLE_SALT_BUCKETS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, assigned deterministically by the CRC-32 of `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id`. Rows with a null id are kept."""
    ids_df = broadcast_if_small(excluded_df.select(col("doc_id").alias("dropped_id")))
    return docs.join(ids_df, docs["doc_id"] == ids_df["dropped_id"], "left_anti")


def compute_sample_thresholds(
    hashed_df: DataFrame, key: str, sample_size: int
) -> DataFrame:
    """Compute the bottom-k sampling threshold, `last_draw`, for each `key`.

    The threshold is the largest of the key's `sample_size` smallest distinct `draw` hashes. Rows
    are ranked within salted buckets first, which bounds the input to the final per-key ranking.
    """

    def bottom_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        return df.withColumn("rank", rank).filter(col("rank") <= sample_size)

    candidates_df = bottom_k(
        hashed_df.select(key, "draw").distinct(),
        key,
        col("draw") % _SAMPLE_SALT_BUCKETS,
    )
    return (
        bottom_k(candidates_df, key).groupBy(key).agg(F.max("draw").alias("last_draw"))
    )


def compute_frequency_cutoff(counts_df: DataFrame, max_rows: int) -> int:
    """Return the smallest cutoff >= 1 such that at most `max_rows` rows have a higher `count`.

    Only distinct counts are collected to the driver: at most sqrt(2n) for n total occurrences.
    """
    histogram = counts_df.groupBy("count").agg(count("*").alias("rows")).toArrow()
    counts, num_rows = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    return int(counts[num_rows.cumsum() > max_rows].max(initial=1))
