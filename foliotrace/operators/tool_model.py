"""Predict which tools a question needs, to detect unusual tool use without keyword lists.

A single multiclass model predicts the full set of tools called, encoded as a bitmask with one bit per tool.
A tool's score is its marginal probability: the sum over all sets that contain it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    expr,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from foliotrace.functions.text import lower_words
from foliotrace.functions.times import millis_between
from foliotrace.operators.learning import (
    HOLDOUT_DAYS,
    MILLIS_PER_DAY,
    SCORE_DECIMALS,
    fit_classifier,
    with_probabilities,
)
from foliotrace.operators.tools import TOOL_NAMES

TOOL_BITS = {tool: 1 << position for position, tool in enumerate(TOOL_NAMES)}
TOOL_SETS = 1 << len(TOOL_NAMES)


def examples(cases: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Build each case's question ``tokens``, tool bitmask ``label`` and ``subset``; the latest cases are ``test``."""
    age_ms = millis_between("answered_at", cases.agg(F.max("answered_at")).scalar())
    subset = when(age_ms < holdout_days * MILLIS_PER_DAY, "test").otherwise("train")
    called_tools = col("tool_results.name")
    label = sum(
        when(array_contains(called_tools, tool), bit).otherwise(0)
        for tool, bit in TOOL_BITS.items()
    )
    # Normalize digits so that all client ids map to the same token.
    tokens = sort_array(
        array_distinct(lower_words(regexp_replace("inputs.query", "[0-9]+", "0")))
    )
    return cases.select(
        "case_id",
        subset.alias("subset"),
        label.cast("bigint").alias("label"),
        tokens.alias("tokens"),
    )


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on the ``train`` rows."""
    train = examples.filter("subset = 'train'").select("tokens", "label")
    return fit_classifier(
        train, classes=TOOL_SETS, slots=2**11, penalty=0.02, iterations=12
    )


def score(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return one row per case and tool: whether it was ``called``, its ``score`` and whether it was ``expected``."""

    def score_tool(tool: str, bit: int) -> Column:
        probability = sum(
            col("probabilities")[tool_set]
            for tool_set in range(TOOL_SETS)
            if tool_set & bit
        )
        was_called = col("label").bitwiseAND(bit) > 0
        rounded_score = F.round(probability, SCORE_DECIMALS)
        return struct(
            lit(tool).alias("tool_name"),
            was_called.alias("called"),
            rounded_score.alias("score"),
        )

    tool_scores = inline(
        array(*(score_tool(tool, bit) for tool, bit in TOOL_BITS.items()))
    )
    scored = with_probabilities(examples, model).select(
        "case_id", "subset", tool_scores
    )
    return scored.selectExpr(
        "case_id", "tool_name", "subset", "called", "score", "score >= 0.5 AS expected"
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 on the ``test`` rows, per tool and overall (null ``tool_name``)."""
    true_positives = "count_if(called AND expected)"
    return (
        scored.filter("subset = 'test'")
        .rollup("tool_name")
        .agg(
            count("*").alias("test_rows"),
            expr(f"try_divide({true_positives}, count_if(expected)) AS precision"),
            expr(f"try_divide({true_positives}, count_if(called)) AS recall"),
            expr(
                f"try_divide(2 * {true_positives}, count_if(expected) + count_if(called)) AS f1"
            ),
        )
    )
