"""Queries that run each corpus operator on its full table, given a session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from gridtally.llm import sharding
from gridtally.llm.byte_bpe import BytePairCodec
from gridtally.llm.corpus import is_in_fold, read_table, read_trusted_ids
from gridtally.llm.embedding_dedup import cluster_embeddings
from gridtally.llm.exact_dedup import DedupIndex
from gridtally.llm.language import LanguageModel, identify_languages
from gridtally.llm.lm_scoring import TrieModel
from gridtally.llm.main_text import extract_main_text
from gridtally.llm.packing import pack_documents
from gridtally.llm.quality import classify_quality
from gridtally.llm.simhash import cluster_by_simhash
from gridtally.sources.scratch import pin, make_scratch_path

NUM_SHARDS = 24
EOS_TOKEN_ID = 1


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster, matching on label and cosine similarity >= 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    predictions_df = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag under a model of the trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, read_trusted_ids(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 7)
    model = TrieModel.train(
        docs.filter(~held_out), make_scratch_path(spark, "trigram-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    codec = BytePairCodec.read(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha2(codec.as_uint32("ids"), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position within that shard."""
    size = sharding.record_size("text").alias("size")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    records_df = pin(
        read_table(spark, data_dir, "documents").select("doc_id", size, checksum)
    )
    loads = sharding.SlotLoads.measure(records_df, "doc_id", "size")
    slot_map = sharding.SlotMapStore(
        spark, make_scratch_path(spark, "slot-map")
    ).balance(loads, NUM_SHARDS)
    return sharding.assign_shards(records_df, loads, slot_map).select(
        *records_df.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return the pieces with token ids and checksums."""
    pieces = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster (Hamming distance <= 3)."""
    clusters_df = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return clusters_df.withColumns({"fingerprint": fingerprint_hex, "kept": is_kept})


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication of whitespace-normalized text."""
    index = DedupIndex(
        spark, f"{data_dir}/documents.parquet", make_scratch_path(spark, "dedup")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        index.update()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )
