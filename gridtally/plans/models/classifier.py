"""Shared classifier for all predictions: logistic regression on hashed features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from gridtally.sources.scratch import pin

_NUM_HASH_BUCKETS = 1 << 12

# L2 regularization strength, expressed in training rows so that it weakens as the data grows.
_PRIOR_ROWS = 1.0


def predict(
    train_df: DataFrame,
    score_df: DataFrame,
    label: str,
    features: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Train on `train_df` and add the boolean `label`'s probability to `score_df` as `output_col`.

    String features are categorical, and numeric features should be roughly unit scale. Feature
    hashing needs no vocabulary, so null and unseen values contribute nothing. If the training data
    lacks either class, every row gets the smoothed base rate. Duplicate examples are aggregated
    into one weighted row, so the cost of each optimizer pass scales with the number of distinct
    examples rather than the total row count.
    """
    feature_columns = {f"_{name}": expr for name, expr in features.items()}
    labelled = train_df.dropna(subset=label).withColumns(feature_columns)
    examples = pin(
        labelled.groupBy(
            *feature_columns, col(label).cast("int").alias("_label")
        ).count()
    )
    class_counts = dict(examples.groupBy("_label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        return score_df.withColumn(
            output_col, lit((class_counts.get(1, 0) + 1) / (total + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="_features",
        numFeatures=_NUM_HASH_BUCKETS,
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        probabilityCol="_probability",
        regParam=_PRIOR_ROWS / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(score_df.withColumns(feature_columns)))
    return scored.select(
        *score_df.columns, vector_to_array(col("_probability"))[1].alias(output_col)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))
