"""A classifier trained on expert quality ratings to score unreviewed traces."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    floor,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from foliotrace.functions.payloads import extract_trace_question
from foliotrace.functions.text import lower_words, coalesce_text
from foliotrace.operators import judges
from foliotrace.operators.judging import with_verdicts
from foliotrace.operators.labels import STANDARD_QUESTIONS
from foliotrace.operators.learning import (
    HOLDOUT_DAYS,
    MILLIS_PER_DAY,
    SCORE_DECIMALS,
    area_under_curve,
    fit_classifier,
    with_probabilities,
)
from foliotrace.operators.skew import latest_per_key
from foliotrace.operators.verdicts import ASSESSMENT_ORDER
from foliotrace.sources.schemas import TOOL_RESULTS

QUESTION = "quality_rating"
POOR_RATINGS = ("Fair", "Poor")


def with_tokens(traces: DataFrame) -> DataFrame:
    """Return ``(trace_id, timestamp_ms, tokens)``, encoding each response's words, length, ending and failed rules."""
    inputs = struct(extract_trace_question()["text"].alias("query"))
    cases = traces.select(
        "trace_id", "timestamp_ms", "response", inputs.alias("inputs")
    )
    response = coalesce_text("response")
    failed_judges = F.filter("verdicts", lambda verdict: ~verdict["passed"])["judge"]
    tokens = concat(
        lower_words(regexp_replace(response, "[0-9]+", "0")),
        transform(failed_judges, lambda judge: concat(lit("fails:"), judge)),
        array(
            concat(lit("length:"), floor(log2(length(response) + 1))),
            concat(lit("ends:"), regexp_extract(response, r"([.!?)]?)\z", 1)),
        ),
    )
    judged = with_verdicts(
        cases.withColumn("tool_results", lit(None).cast(TOOL_RESULTS)),
        judges.text_rules(),
    )
    return judged.select(
        "trace_id", "timestamp_ms", sort_array(array_distinct(tokens)).alias("tokens")
    )


def examples(
    traces: DataFrame, assessments: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each trace's ``tokens``, ``subset`` and label: whether at least half of its reviewers rated it poor.

    The most recent rated traces are held out as ``test``, since the model will be applied to future traces.
    """
    expert_ratings = assessments.filter(
        (col("source_type") == "human")
        & (col("criterion") == QUESTION)
        & col("rating").isin(*STANDARD_QUESTIONS[QUESTION])
    )
    labels = (
        latest_per_key(expert_ratings, ["trace_id", "source_id"], ASSESSMENT_ORDER)
        .groupBy("trace_id")
        .agg(
            (count_if(col("rating").isin(*POOR_RATINGS)) * 2 >= count("*")).alias(
                "expert_poor"
            )
        )
    )
    latest_ms = (
        traces.join(expert_ratings.select("trace_id").distinct(), "trace_id")
        .agg(F.max("timestamp_ms"))
        .scalar()
    )
    subset = (
        when(col("expert_poor").isNull(), "unlabelled")
        .when(latest_ms - col("timestamp_ms") < holdout_days * MILLIS_PER_DAY, "test")
        .otherwise("train")
    )
    labelled = with_tokens(traces).join(labels, "trace_id", "left")
    return labelled.select("trace_id", subset.alias("subset"), "expert_poor", "tokens")


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on the ``train`` subset."""
    train = examples.filter("subset = 'train'").selectExpr(
        "tokens", "CAST(expert_poor AS BIGINT) AS label"
    )
    return fit_classifier(train, classes=2, slots=2**14, penalty=0.5, iterations=15)


def score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``tokens`` with ``poor_score``, the predicted probability that experts would rate the trace poor."""
    scored = with_probabilities(df, model)
    return scored.withColumn(
        "poor_score", F.round(col("probabilities")[1], SCORE_DECIMALS)
    ).drop("probabilities")


def quality(scored: DataFrame) -> DataFrame:
    """Compute the AUC of ``poor_score`` against the expert labels on the ``test`` subset."""
    return area_under_curve(
        scored.filter("subset = 'test'"), "poor_score", col("expert_poor")
    )
