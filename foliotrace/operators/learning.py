"""Shared ML utilities for the learned judges and the topic model: token features, training sets and metrics."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from foliotrace.sources.workspace import materialize

HOLDOUT_DAYS = 18
MILLIS_PER_DAY = 86_400_000
EXAMPLES_PER_PARTITION = 25_000
# Coarse enough to hide floating-point differences caused by partition aggregation order during training.
SCORE_DECIMALS = 4


def build_training_set(examples: DataFrame) -> DataFrame:
    """Deduplicate the examples, store their counts as ``weight``, and partition and sort them deterministically.

    Training makes many passes over the data, so duplicates are collapsed into a single weighted row.
    """
    example_counts = examples.groupBy(*examples.columns).agg(
        count("*").cast("double").alias("weight")
    )
    weighted_examples = materialize(example_counts, "examples")
    num_partitions = max(
        1, math.ceil(weighted_examples.count() / EXAMPLES_PER_PARTITION)
    )
    return weighted_examples.repartition(
        num_partitions, *examples.columns
    ).sortWithinPartitions(*examples.columns)


def token_features(slots: int, output_col: str = "features") -> HashingTF:
    """Return a transformer that hashes ``tokens`` into ``slots`` binary features, so no vocabulary is needed."""
    return HashingTF(
        inputCol="tokens", outputCol=output_col, numFeatures=slots, binary=True
    )


def fit_classifier(
    examples: DataFrame, classes: int, slots: int, penalty: float, iterations: int
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``label`` (0 to ``classes - 1``) from ``tokens``.

    One empty, low-weight example is added per class, so a model can be fitted even if some classes are absent.
    """
    priors = examples.sparkSession.range(classes, numPartitions=1).selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS tokens", "id AS label", "0.1D AS weight"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=iterations, predictionCol=""
    )
    return estimator.fit(
        token_features(slots).transform(
            build_training_set(examples).unionByName(priors)
        )
    )


def with_probabilities(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``tokens`` with ``probabilities``, an array of predicted class probabilities."""
    passthrough_cols = [name for name in df.columns if name != "tokens"]
    predictions = model.transform(token_features(model.numFeatures).transform(df))
    return predictions.select(
        *passthrough_cols, vector_to_array(col("probability")).alias("probabilities")
    )


def area_under_curve(df: DataFrame, score_col: str, is_positive: Column) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and the exact ROC ``auc`` (null if either class is absent).

    Scores must be rounded first, because an unpartitioned window runs over their distinct values.
    """
    histogram = df.groupBy(score_col).agg(
        count_if(is_positive).alias("yes"), count_if(~is_positive).alias("no")
    )
    cumulative_counts = histogram.withColumn(
        "beaten", F.sum("no").over(Window.orderBy(score_col)) - col("no") / 2
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(yes), 0) AS positives",
        "coalesce(sum(no), 0) AS negatives",
        "try_divide(sum(yes * beaten), CAST(sum(yes) AS DOUBLE) * sum(no)) AS auc",
    )
