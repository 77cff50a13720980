"""Predictive models for queue entries and projects."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from gridtally.functions.projects import (
    TAG_KEYWORDS,
    extract_state_key,
    normalize_funding_call,
    is_new_funding_scheme,
    mentions_technology,
    null_token_to_null,
)
from gridtally.functions.timestamps import timestamp_ntz_literal, parse_uploaded
from gridtally.plans.models.classifier import clamp, predict
from gridtally.plans.uploads.projects import latest_snapshots
from gridtally.sources.scratch import pin


def predict_import_risk(queue: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the import failure risk of queue entries outside the training set.

    The model trains on entries uploaded before `train_before` that have a known outcome. Features
    use only information available when an entry is queued.
    """
    failed = when(col("import_error").isNotNull(), True).when(
        col("imported_at").isNotNull(), False
    )
    before_cutoff = parse_uploaded(col("uploaded")) < timestamp_ntz_literal(
        train_before
    )
    entries = queue.withColumn("failed", failed)
    is_train = before_cutoff.eqNullSafe(True) & col("failed").isNotNull()
    layer_count = col("lyrcount")
    features = {
        **{
            c: null_token_to_null(col(c))
            for c in ("phase", "status", "foerdergegenstand")
        },
        **{
            tag: mentions_technology(col(tag), tag).eqNullSafe(True)
            for tag in TAG_KEYWORDS
        },
        "layers": clamp(layer_count, 0, 12) / 4,
        "has_layers": (layer_count > 0).cast("string"),
    }
    scored = predict(
        entries.filter(is_train), entries.filter(~is_train), "failed", features, "risk"
    )
    return scored.select("gid", "failed", "risk")


def impute_ftth(snapshots: DataFrame, folds: int = 4) -> DataFrame:
    """Estimate each project's probability of fibre to the home (FTTH) from its other attributes.

    Predictions are out-of-fold: projects are hashed by id into `folds` folds, and each fold is
    scored by a model trained on the others. A project's own label never leaks into its probability.
    """
    projects = pin(
        latest_snapshots(snapshots).withColumns(
            {
                "is_ftth": mentions_technology(col("technology"), "ftth"),
                "fold": pmod(xxhash64("fod_id"), lit(folds)),
            }
        )
    )
    features = {
        "call": normalize_funding_call(col("call")),
        "subject": col("foerdergegenstand"),
        "state": extract_state_key(col("rs_antragsteller")).cast("string"),
        "applicant_kind": lower(substring_index("antragsteller", " ", 1)),
        "newer_scheme": is_new_funding_scheme(col("fod_id")),
    }

    def score_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        train_df = projects.filter(~is_holdout)
        holdout_df = projects.filter(is_holdout)
        return predict(train_df, holdout_df, "is_ftth", features, "probability")

    imputed = coalesce("is_ftth", col("probability") >= 0.5).alias("filled_ftth")
    scored = reduce(DataFrame.union, map(score_fold, range(folds)))
    return scored.select("fod_id", "is_ftth", "probability", imputed)
