"""Inter-rater agreement among experts and between experts and judges, used to tune the judges.

``labels`` is always the output of ``labels.current_labels``. An item is a (trace, review question) pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    length,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.operators.skew import lookup_join
from foliotrace.operators.verdicts import decided_verdicts

ITEM_KEY = ("trace_id", "criterion")


class JudgeMapping(NamedTuple):
    """Maps a judge to its equivalent review question and the ratings that count as a pass."""

    judge: str
    question: str
    passing: tuple[str, ...]


COMPLETENESS_MAPPING = JudgeMapping(
    "completeness", "completeness_check", ("Complete", "Mostly Complete")
)
JUDGE_MAPPINGS = (
    JudgeMapping("accuracy", "accuracy_check", ("Accurate",)),
    COMPLETENESS_MAPPING,
    JudgeMapping("tool_usage", "tool_usage", ("Correct Tools",)),
    JudgeMapping("regulatory_compliance", "compliance_check", ("Compliant",)),
    JudgeMapping(
        "professional_tone", "tone_check", ("Highly Professional", "Professional")
    ),
)
ABSTENTIONS = ("Cannot Verify", "Unsure")


def labels_to_verdicts(
    labels: DataFrame, mappings: Sequence[JudgeMapping] = JUDGE_MAPPINGS
) -> DataFrame:
    """Convert labels to expected judge verdicts, as ``(trace_id, judge, human_passed)``, excluding abstentions."""
    verdict_exprs = (
        when(
            col("criterion") == mapping.question,
            struct(
                lit(mapping.judge).alias("judge"),
                col("rating").isin(*mapping.passing).alias("human_passed"),
            ),
        )
        for mapping in mappings
    )
    questions = [mapping.question for mapping in mappings]
    decided_labels = labels.filter(
        col("criterion").isin(questions) & ~col("rating").isin(*ABSTENTIONS)
    )
    return decided_labels.select(
        "trace_id", inline(array_compact(array(*verdict_exprs)))
    )


def join_labels_to_verdicts(
    labels: DataFrame,
    assessments: DataFrame,
    mappings: Sequence[JudgeMapping] = JUDGE_MAPPINGS,
) -> DataFrame:
    """Join each label, excluding abstentions, to its judge's latest verdict.

    Returns ``(trace_id, judge, judge_passed, human_passed)``.
    """
    judge_verdicts = decided_verdicts(
        assessments, [mapping.judge for mapping in mappings]
    )
    return lookup_join(
        labels_to_verdicts(labels, mappings), judge_verdicts, ["trace_id", "judge"]
    )


def confusion_matrix(
    pairs: DataFrame, first_rater: str = "judge", second_rater: str = "human"
) -> DataFrame:
    """Compute confusion matrix counts, agreement rate and kappa (Cohen, 1960) per judge.

    Compares ``<first_rater>_passed`` with ``<second_rater>_passed``. Kappa is null if chance agreement is 1.
    """
    first_passed = col(f"{first_rater}_passed")
    second_passed = col(f"{second_rater}_passed")
    cells = {
        "both_pass": first_passed & second_passed,
        f"{first_rater}_only": first_passed & ~second_passed,
        f"{second_rater}_only": ~first_passed & second_passed,
        "both_fail": ~first_passed & ~second_passed,
    }
    counts = pairs.groupBy("judge").agg(
        *(count_if(condition).alias(name) for name, condition in cells.items())
    )
    a, b, c, d = (col(name).cast("double") for name in cells)
    kappa = try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))
    return counts.withColumns({"agreement": (a + d) / (a + b + c + d), "kappa": kappa})


def expert_agreement(labels: DataFrame) -> DataFrame:
    """Compute each expert's pairwise agreement with other experts on the same item, per question.

    Pair counts are derived from each item's rating counts, so the pairs are never materialized.
    """
    rating_counts = labels.groupBy(*ITEM_KEY, "rating").agg(count("*").alias("alike"))
    rating_counts = rating_counts.withColumn(
        "everyone", F.sum("alike").over(Window.partitionBy(*ITEM_KEY))
    )
    return (
        lookup_join(labels, rating_counts, [*ITEM_KEY, "rating"])
        .groupBy("reviewer", col("criterion").alias("schema_name"))
        .agg(
            count("*").alias("n_labels"),
            F.sum(col("everyone") - 1).alias("comparisons"),
            F.sum(col("alike") - 1).alias("agreements"),
        )
        .withColumn("agreement_rate", try_divide("agreements", "comparisons"))
    )


def tune_length_threshold(
    traces: DataFrame, labels: DataFrame, max_threshold: int = 500
) -> DataFrame:
    """Score every minimum response length up to ``max_threshold`` against the completeness labels and flag the best.

    Examples are aggregated into a length histogram, so the unpartitioned windows span ``max_threshold + 1`` rows.
    """
    is_complete = col("rating").isin(*COMPLETENESS_MAPPING.passing)
    lengths = traces.select(
        "trace_id",
        least(coalesce_zero(length("response")), lit(max_threshold)).alias("threshold"),
    )
    examples = lookup_join(
        labels.filter(col("criterion") == COMPLETENESS_MAPPING.question),
        lengths,
        ["trace_id"],
    )
    threshold_range = traces.sparkSession.range(max_threshold + 1, numPartitions=1)
    thresholds = threshold_range.selectExpr("CAST(id AS INT) AS threshold")
    histogram = (
        examples.select("threshold", "rating")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            count_if(is_complete).alias("complete"),
            count_if(~is_complete).alias("incomplete"),
        )
    )
    passing_window = Window.orderBy(desc("threshold"))
    failing_window = Window.orderBy("threshold").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scored = histogram.select(
        "threshold",
        F.sum("complete").over(passing_window).alias("both_pass"),
        F.sum("incomplete").over(passing_window).alias("judge_only"),
        coalesce_zero(F.sum("complete").over(failing_window)).alias("human_only"),
        coalesce_zero(F.sum("incomplete").over(failing_window)).alias("both_fail"),
    )
    ranking_window = Window.orderBy(
        (col("both_pass") + col("both_fail")).desc(), "threshold"
    )
    return scored.withColumn("best", row_number().over(ranking_window) == 1)
