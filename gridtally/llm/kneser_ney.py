"""Per-language interpolated modified Kneser-Ney word models, estimated and applied with joins.

The smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). A token's log probability decomposes into one term for each of its contexts seen
in training (the log backoff weight) and one for each of its n-grams seen in training (the gain
over backing off). The model is therefore a single table of weights keyed by n-gram, and a
document's log probability is the sum of count times weight over an inner join with that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    expr,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from gridtally.llm.corpus import compute_frequency_cutoff
from gridtally.llm.texts import (
    split_into_blocks,
    releasing_memory,
    offsets_to_row_indices,
    find_run_offsets,
    hash_words,
)
from gridtally.operators.joins import broadcast_if_small, join_null_safe
from gridtally.sources.scratch import Staging, releasing_shuffles, staging_area

ORDER = 3
MAX_REPLICATED_NGRAMS = 1 << 18

_BLOCK_BYTES = 2 << 20
# 8 MiB Bloom filter. A key's low bits select a 64-bit word, and the six-bit fields at these shifts
# select the bits within that word.
_FILTER_WORDS = 1 << 20
_FILTER_SHIFTS = (32, 38, 44, 50)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_NGRAMS_SCHEMA = (
    "language bigint, order int, gram bigint, context bigint, suffix bigint"
)
_TERMS_SCHEMA = "doc_id bigint, gram bigint, times bigint, log_prob double"


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model stored as `gram` (64-bit hash), `weight` and `count` (training frequency).

    Text is tokenized on ASCII whitespace, preserving case and removing commas and periods, and an
    end token is appended. Consecutive repeats of a word are treated as distinct tokens; otherwise
    a text that only repeats a common word would be more probable than any real prose.
    """

    weights: DataFrame
    order: int = ORDER

    @classmethod
    def fit(cls, docs: DataFrame, path: str, order: int = ORDER) -> KneserNeyModel:
        """Fit one model per language on (`text`, `lang`) rows and write the weights to `path`."""
        spark = docs.sparkSession
        with releasing_shuffles(spark), staging_area(spark) as staging:
            extract_ngrams = releasing_memory(
                lambda batches: _extract_ngrams(batches, order)
            )
            ngrams = _prepare_documents(docs).mapInArrow(extract_ngrams, _NGRAMS_SCHEMA)
            counts = staging.write(ngrams.groupBy(ngrams.columns).count())
            _estimate_weights(counts, order, staging).write.parquet(path)
        return cls(spark.read.parquet(path), order)

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return `lang`, `n_tokens` and the full-text `perplexity` for each `doc_id`.

        Document n-gram counts are joined with the model, with both sides partitioned by n-gram.
        The `MAX_REPLICATED_NGRAMS` most frequent n-grams are broadcast to avoid hot keys, and a
        fixed-size Bloom filter drops most n-grams missing from the model before the shuffle.

        A null `lang` is treated as its own language, and a language without a model has perplexity
        1. Null text is treated as empty. Rows with the same id are scored as one document.
        """
        is_frequent = col("count") > compute_frequency_cutoff(
            self.weights, MAX_REPLICATED_NGRAMS
        )
        frequent_weights = (
            self.weights.where(is_frequent).select("gram", "weight").toArrow()
        )
        broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
            (frequent_weights, self._filter())
        )
        order = self.order

        @releasing_memory
        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, bloom_filter = broadcast_lookups.value
            weights = pd.Series(table["weight"].to_numpy(), table["gram"].to_numpy())
            for block in split_into_blocks(batches, _BLOCK_BYTES):
                yield from _count_terms(
                    block, order, weights, bloom_filter
                ).to_batches()

        terms = _prepare_documents(docs, "doc_id").mapInArrow(
            count_terms, _TERMS_SCHEMA
        )
        # Per-document summary rows match no n-gram; key them by hashed id only to avoid skew.
        is_summary = col("log_prob").isNotNull()
        join_key = coalesce("gram", xxhash64("doc_id"))
        infrequent_weights = (
            self.weights.where(~is_frequent)
            .select("gram", "weight")
            .hint("shuffle_hash")
        )
        joined = terms.withColumn("gram", join_key).join(
            infrequent_weights, "gram", "left"
        )
        n_tokens = F.sum(when(is_summary, col("times")))
        log_prob = F.sum(coalesce("log_prob", col("times") * col("weight")))
        # Aggregating a string would force a sort-based aggregate, so join the languages afterwards.
        totals = joined.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"), exp(-log_prob / n_tokens).alias("perplexity")
        )
        languages = docs.groupBy("doc_id").agg(F.max("lang").alias("lang"))
        return join_null_safe(languages, totals, ["doc_id"], "inner")

    def _filter(self) -> np.ndarray:
        bit_masks = (
            f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        word_index = col("gram").bitwiseAND(_FILTER_WORDS - 1)
        nonzero_words = (
            self.weights.groupBy(word_index)
            .agg(bit_or(expr(" | ".join(bit_masks))))
            .toArrow()
        )
        bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
        bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return bloom_filter


def _estimate_weights(counts: DataFrame, order: int, staging: Staging) -> DataFrame:
    """Compute the weights table from the n-gram counts of all orders."""
    # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    by_suffix = counts.where(col("order") > 1).groupBy(col("suffix").alias("gram"))
    adjusted_counts = staging.write(
        counts.join(
            by_suffix.agg(count("*").alias("adjusted")), "gram", "left"
        ).withColumn("adjusted", coalesce("adjusted", "count"))
    )
    discounted = adjusted_counts.join(
        broadcast_if_small(_estimate_discounts(adjusted_counts)), ["language", "order"]
    )
    discount = element_at("discounts", least("adjusted", lit(3)).cast("int"))
    discounted = discounted.withColumn("discount", discount).drop("discounts")
    contexts = staging.write(
        discounted.groupBy("order", "context").agg(
            F.sum("adjusted").alias("total"),
            (F.sum("discount") / F.sum("adjusted")).alias("left_over"),
            # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
            when(col("order") == 1, 1 / (count("*") + 1)).alias("uniform"),
            F.sum("count").alias("uses"),
        )
    )
    log_backoff = log(col("left_over") * coalesce("uniform", lit(1.0)))
    terms = [
        contexts.select("context", log_backoff, "uses").toDF("gram", "weight", "count")
    ]
    lower_order_probs = None
    for n in range(1, order + 1):
        is_current_order = col("order") == n
        ngrams = discounted.where(is_current_order)
        totals = contexts.where(is_current_order).drop("order")
        if lower_order_probs is None:
            ngrams = ngrams.join(broadcast_if_small(totals), "context")
            ngrams = ngrams.withColumn("lower", col("uniform"))
        else:
            ngrams = ngrams.join(totals, "context").join(lower_order_probs, "suffix")
        discounted_prob = (col("adjusted") - col("discount")) / col("total")
        backoff_prob = col("left_over") * col("lower")
        terms.append(
            ngrams.select("gram", log1p(discounted_prob / backoff_prob), "count")
        )
        lower_order_probs = ngrams.select("gram", discounted_prob + backoff_prob).toDF(
            "suffix", "lower"
        )
    by_ngram = reduce(DataFrame.union, terms).groupBy("gram")
    return by_ngram.agg(F.sum("weight").alias("weight"), F.max("count").alias("count"))


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+ per language and order.

    Falls back to half the count when sparse data leaves an estimate undefined or out of range.
    """
    count_of_counts = {k: count_if(col("adjusted") == k) for k in (1, 2, 3, 4)}
    base = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    estimates = {
        k: k - (k + 1) * base * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    discounts = (
        when((d > 0) & (d < k), d).otherwise(k / 2) for k, d in estimates.items()
    )
    return adjusted_counts.groupBy("language", "order").agg(
        array(*discounts).alias("discounts")
    )


def _prepare_documents(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    text = coalesce("text", lit("")).cast("binary")
    return docs.select(
        *passthrough_cols, xxhash64("lang").alias("language"), text.alias("text")
    )


def _extend_context_hashes(
    contexts: np.ndarray, tokens: np.ndarray | int
) -> np.ndarray:
    mixed = (contexts * _HASH_MULTIPLIER + tokens) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32 & 0xFFFFFFFF)


def _hash_ngrams(block: pa.RecordBatch, order: int) -> tuple[np.ndarray, list, list]:
    """Return document token offsets and, per order, each token's context and n-gram hashes."""
    tokens, offsets = hash_words(
        text.as_py().translate(None, b",.") for text in block["text"]
    )
    run_offsets = find_run_offsets(tokens)
    index_in_run = np.arange(len(tokens)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    index_in_run[offsets[1:] - 1] = 0
    tokens = tokens + index_in_run

    languages = block["language"].to_numpy()
    contexts = [np.repeat(languages, np.diff(offsets))]
    ngrams = [_extend_context_hashes(contexts[0], tokens)]
    for context_length in range(1, order):
        contexts.append(np.roll(ngrams[-1], 1))
        contexts[-1][offsets[:-1]] = _extend_context_hashes(languages, context_length)
        ngrams.append(_extend_context_hashes(contexts[-1], tokens))
    return offsets, contexts, ngrams


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches, _BLOCK_BYTES):
        _, contexts, ngrams = _hash_ngrams(block, order)
        languages = contexts[0]
        for n, columns in enumerate(zip(ngrams, contexts, [languages, *ngrams]), 1):
            values = [languages, np.full(len(languages), n, np.int32), *columns]
            yield pa.record_batch(
                values, ["language", "order", "gram", "context", "suffix"]
            )


def _count_terms(
    block: pa.RecordBatch,
    order: int,
    broadcast_weights: pd.Series,
    bloom_filter: np.ndarray,
) -> pa.Table:
    """Return one summary row per document, plus one row per n-gram to be joined with the model.

    A summary row holds the token count and the log probability from the broadcast weights.
    """
    offsets, contexts, ngrams = _hash_ngrams(block, order)
    token_counts = np.diff(offsets)
    doc_indices = np.arange(len(block))
    # Each context is the previous token's n-gram, except the empty and start-of-document contexts.
    keys = np.concatenate([*(context[offsets[:-1]] for context in contexts), *ngrams])
    key_doc_indices = np.concatenate(
        [doc_indices] * order + [offsets_to_row_indices(offsets)] * order
    )

    filter_words = bloom_filter[keys & _FILTER_WORDS - 1]
    bits = (filter_words >> (keys >> shift & 63) for shift in _FILTER_SHIFTS)
    candidates = np.flatnonzero(reduce(np.bitwise_and, bits) & 1)
    keys, key_doc_indices = keys[candidates], key_doc_indices[candidates]
    counts = np.where(candidates < len(block), token_counts[key_doc_indices], 1)

    weight_indices = broadcast_weights.index.get_indexer(keys)
    is_broadcast = weight_indices >= 0
    terms = (
        counts[is_broadcast]
        * broadcast_weights.to_numpy()[weight_indices[is_broadcast]]
    )
    log_prob = np.bincount(key_doc_indices[is_broadcast], terms, len(block)).astype(
        float
    )
    summary_rows = pa.table(
        {"owner": doc_indices, "times": token_counts, "log_prob": log_prob}
    )
    unmatched = pa.table(
        {"owner": key_doc_indices, "gram": keys, "times": counts}
    ).filter(~is_broadcast)
    ngram_rows = unmatched.group_by(["owner", "gram"], use_threads=False).aggregate(
        [("times", "sum")]
    )
    ngram_rows = ngram_rows.rename_columns({"times_sum": "times"})
    rows = pa.concat_tables([summary_rows, ngram_rows], promote_options="default")
    rows = rows.append_column(
        "doc_id", pa.chunked_array([block["doc_id"]]).take(rows["owner"])
    )
    return rows.select(["doc_id", "gram", "times", "log_prob"])
