"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    bool_or,
    coalesce,
    col,
    when,
    xxhash64,
)

from gridtally.llm.corpus import compute_sample_thresholds
from gridtally.llm.kneser_ney import ORDER, KneserNeyModel
from gridtally.llm.texts import SMALL_BATCH_CONF
from gridtally.operators.joins import broadcast_if_small, join_lookup
from gridtally.session import settings_applied
from gridtally.sources.scratch import pin, releasing_shuffles, make_scratch_path

_HOLDOUT_FOLDS = 3


@dataclass(frozen=True)
class QualityFilterConfig:
    """Training and threshold settings for the quality filter.

    Each language's model is trained on at most `sample_documents` distinct trusted texts, sampled
    by hash; a third of the trusted texts is always held out. The language's threshold is `slack`
    times the `quantile` of the perplexities of all trusted documents not used for training.
    """

    order: int = ORDER
    sample_documents: int = 500
    quantile: float = 0.99
    slack: float = 2.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = QualityFilterConfig(),
) -> DataFrame:
    """Classify (`doc_id`, `text`, `lang`) rows, given the `doc_id` of known-good documents.

    Returns per document: `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept`.

    A document is kept if its perplexity is less than or equal to the threshold. Null texts and
    texts without words are rejected. A null `lang` is treated as a separate language. A language
    with no held-out trusted documents falls back to the quantile over all its documents, and one
    with no training data keeps every text that contains a word. Rows with the same id are
    classified together, extra columns are ignored, and empty input yields an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "lang")
    trusted_df = _split_trusted(docs, trusted_ids, config.sample_documents)
    train_by_text = trusted_df.filter("learned").groupBy("language", "draw")
    train_ids = train_by_text.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    train_df = docs.join(broadcast_if_small(train_ids), "doc_id", "left_semi")
    model = KneserNeyModel.fit(
        train_df, make_scratch_path(spark, "quality-model"), config.order
    )

    with releasing_shuffles(spark), settings_applied(spark, SMALL_BATCH_CONF):
        holdout_flags_df = trusted_df.groupBy("doc_id").agg(
            (~bool_or("learned")).alias("spared")
        )
        scores_df = model.perplexities(docs).join(holdout_flags_df, "doc_id", "left")
        scores_df = pin(scores_df.withColumn("language", xxhash64("lang")))

    has_words = col("n_tokens") > 1
    holdout_quantile, overall_quantile = (
        approx_percentile(when(condition, col("perplexity")), config.quantile)
        for condition in (has_words & col("spared"), has_words)
    )
    threshold = (config.slack * coalesce(holdout_quantile, overall_quantile)).alias(
        "threshold"
    )
    joined_df = join_lookup(
        scores_df, scores_df.groupBy("language").agg(threshold), ["language"]
    )
    is_kept = has_words & (col("perplexity") <= col("threshold"))
    return joined_df.drop("language", "spared").withColumn("kept", is_kept)


def _split_trusted(
    docs: DataFrame, trusted_ids: DataFrame, sample_documents: int
) -> DataFrame:
    """Flag the trusted documents used for training as `learned`. Duplicate texts share a split."""
    hashed_df = docs.select("doc_id", xxhash64("lang"), xxhash64("text"))
    hashed_df = hashed_df.toDF("doc_id", "language", "draw")
    trusted_df = pin(
        hashed_df.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    )
    is_eligible = col("draw") % _HOLDOUT_FOLDS != 0
    thresholds_df = compute_sample_thresholds(
        trusted_df.filter(is_eligible), "language", sample_documents
    )
    joined_df = join_lookup(trusted_df, thresholds_df, ["language"], "left")
    return joined_df.withColumn(
        "learned", is_eligible & (col("draw") <= col("last_draw"))
    )
