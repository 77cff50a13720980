"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return a subset of the rows of `docs`, preserving its schema including any extra columns,
and return an empty DataFrame for empty input. The first stage drops texts that are null, empty or
contain no letters.

    spark-submit corpus_pipeline.py /data/corpus /data/out/pieces
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from gridtally.llm.corpus import read_table, read_trusted_ids, exclude_documents
from gridtally.llm.exact_dedup import drop_exact_duplicates
from gridtally.llm.language import LanguageModel, filter_by_language_score
from gridtally.llm.quality import classify_quality
from gridtally.llm.queries import build_packed_pieces
from gridtally.llm.simhash import cluster_by_simhash
from gridtally.session import build_session
from gridtally.sources.scratch import Staging, make_scratch_path, staging_area


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no labelled language scores higher than the others."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality relative to trusted ones in the same language."""
    return exclude_documents(
        docs, classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter("NOT kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the first."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest `doc_id` in each SimHash cluster."""
    return exclude_documents(
        docs, cluster_by_simhash(docs).filter("doc_id != component_id")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in the training sequences."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", filter_language),
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared storage.

    Intermediate results are deleted on return; only the final stage's output is retained.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging_area(spark) as staging:
        for _, stage in filter_stages:
            docs = staging.write(stage(spark, docs, sf_dir))
        return Staging(make_scratch_path(spark, "packed")).write(
            final_stage(spark, docs, sf_dir)
        )


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session("corpus pipeline"), data_dir).write.parquet(out_dir)
