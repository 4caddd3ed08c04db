"""Cluster questions into topics with k-means, so evaluation results can be broken down by request type."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from foliotrace.functions.columns import collect_in_order
from foliotrace.functions.text import lower_words
from foliotrace.operators.learning import token_features, build_training_set
from foliotrace.operators.skew import top_k

TERM_SLOTS = 2**12
# Spark's k-means fails unless initialization finds k distinct points, which takes many steps with few questions.
SEEDING_STEPS = 10


def terms(text: Column | str) -> Column:
    """Return the sorted, distinct lowercase words that contain no digits. Ids and years do not indicate a topic."""
    return sort_array(
        array_distinct(F.filter(lower_words(text), lambda word: ~word.rlike(r"\p{N}")))
    )


def _split_high_weight_rows(weighted: DataFrame) -> DataFrame:
    """Split each frequent question into several rows of about average weight, at most doubling the row count.

    Spark's k-means ignores weights during initialization, and would otherwise waste centroids on rare questions.
    """
    n_parts = ceil(col("weight") / weighted.agg(avg("weight")).scalar())
    exploded = weighted.withColumn("parts", n_parts).withColumn(
        "part", explode(sequence(lit(1), "parts"))
    )
    return exploded.selectExpr("tokens", "weight / parts AS weight")


def assign_topics(
    questions: DataFrame, text_col: str, k: int = 20, iterations: int = 8, seed: int = 0
) -> DataFrame:
    """Add ``terms`` and ``topic``, a cluster id below ``k`` that is null if the text has no terms."""
    tokenized = questions.withColumn("tokens", terms(text_col))
    has_terms = size("tokens") > 0
    vectorizer = PipelineModel(
        [
            token_features(TERM_SLOTS, "marks"),
            Normalizer(inputCol="marks", outputCol="features"),
        ]
    )
    train = vectorizer.transform(
        _split_high_weight_rows(
            build_training_set(tokenized.select("tokens")).filter(has_terms)
        )
    )
    n_topics = train.select("features").distinct().limit(k).count()
    if n_topics < 2:
        predictions = tokenized.withColumn("prediction", lit(0))
    else:
        kmeans = KMeans(
            k=n_topics,
            initSteps=SEEDING_STEPS,
            seed=seed,
            maxIter=iterations,
            weightCol="weight",
        )
        predictions = kmeans.fit(train).transform(vectorizer.transform(tokenized))
    topic = when(has_terms, col("prediction")).alias("topic")
    return predictions.select(*questions.columns, col("tokens").alias("terms"), topic)


def describe_topics(assignments: DataFrame, n_terms: int = 5) -> DataFrame:
    """Return each topic's number of ``questions`` and its most frequent terms."""
    members = assignments.filter(col("topic").isNotNull())
    term_counts = (
        members.select("topic", explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    top_terms = top_k(
        term_counts, ["topic"], [desc("count"), "term"], n_terms, "place"
    ).groupBy("topic")
    topic_sizes = members.groupBy("topic").agg(count("*").alias("questions"))
    return topic_sizes.join(
        top_terms.agg(collect_in_order("term", ["place"]).alias("leading_terms")),
        "topic",
    )
