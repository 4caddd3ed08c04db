"""Reports on the model judge verdicts recorded in the assessments log.

If a judge rates a trace more than once, the latest verdict takes precedence even if it is an error. Human
reviewers use some of the same criterion names, so assessments are always filtered by source type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from foliotrace.functions.columns import count_true
from foliotrace.operators.judges import HARD_JUDGE_NAMES, JUDGE_NAMES
from foliotrace.operators.running import with_running_values
from foliotrace.operators.skew import latest_per_key
from foliotrace.operators.spans import deduplicate_spans, tool_sequences, total_tokens

ASSESSMENT_ORDER = ("created_at", "assessment_id")
BY_MODEL, BY_RULE = "model", "rule"


def _has_rating(rating: str) -> Column:
    return col("rating").eqNullSafe(rating)


def latest_verdicts(
    assessments: DataFrame,
    key_cols: Sequence[str] = ("run_id", "trace_id"),
    sources: Sequence[str] = (BY_MODEL,),
) -> DataFrame:
    """Return the latest verdict per key and judge as ``(*key_cols, judge, rating)``."""
    filtered = assessments.filter(col("source_type").isin(*sources)).dropna(
        subset=list(key_cols)
    )
    verdicts = filtered.withColumnRenamed("criterion", "judge")
    return latest_per_key(verdicts, [*key_cols, "judge"], ASSESSMENT_ORDER).select(
        *key_cols, "judge", "rating"
    )


def decided_verdicts(assessments: DataFrame, judges: Sequence[str]) -> DataFrame:
    """Return each given judge's latest verdict per trace as ``(trace_id, judge, judge_passed)``.

    A trace and judge pair is omitted if its latest verdict is an error.
    """
    latest = latest_verdicts(
        assessments.filter(col("criterion").isin(*judges)), ["trace_id"]
    )
    return latest.filter("rating IN ('pass', 'fail')").selectExpr(
        "trace_id", "judge", "rating = 'pass' AS judge_passed"
    )


def pass_rates(assessments: DataFrame) -> DataFrame:
    """Compute case, pass, fail and error counts and the pass rate per run and judge."""
    return (
        latest_verdicts(assessments)
        .groupBy("run_id", "judge")
        .agg(
            count("*").alias("cases"),
            count_if(_has_rating("pass")).alias("passes"),
            count_if(_has_rating("fail")).alias("fails"),
        )
        .selectExpr(
            "*", "cases - passes - fails AS errors", "passes / cases AS pass_rate"
        )
    )


def verdict_grid(
    assessments: DataFrame, judges: Sequence[str] = JUDGE_NAMES
) -> DataFrame:
    """Pivot to one row per run and trace with a boolean column per judge, null if there is no pass or fail verdict."""
    passed = when(_has_rating("pass"), True).when(_has_rating("fail"), False)
    pivoted = (
        latest_verdicts(assessments)
        .groupBy("run_id", "trace_id")
        .agg(
            *(
                F.max(when(col("judge") == judge, passed)).alias(judge)
                for judge in judges
            )
        )
    )
    return pivoted.withColumn("judges_passed", count_true(map(col, judges)))


def deployment_gate(
    assessments: DataFrame,
    hard_judges: Sequence[str] = HARD_JUDGE_NAMES,
    sources: Sequence[str] = (BY_MODEL,),
) -> DataFrame:
    """Flag a run as deployable if every case passes every hard judge. A missing verdict blocks deployment."""
    is_hard_judge = col("judge").isin(*hard_judges)
    required_passes = len(set(hard_judges))
    case_counts = (
        latest_verdicts(assessments, sources=sources)
        .groupBy("run_id", "trace_id")
        .agg(
            count_if(is_hard_judge & _has_rating("pass")).alias("passes"),
            count_if(is_hard_judge & _has_rating("fail")).alias("fails"),
        )
    )
    run_counts = case_counts.groupBy("run_id").agg(
        count("*").alias("cases"),
        count_if(col("passes") < required_passes).alias("blocked_cases"),
        F.sum("fails").alias("failed_checks"),
        F.sum(required_passes - col("passes") - col("fails")).alias("missing_checks"),
    )
    return run_counts.withColumn("deployable", col("blocked_cases") == 0)


def regressions(assessments: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's pass rate with the previous run for the same experiment and judge, and flag regressions."""
    run_metadata = runs.select("run_id", "experiment", "start_time")
    with_previous = with_running_values(
        pass_rates(assessments).join(run_metadata, "run_id"),
        ["experiment", "judge"],
        ["start_time", "run_id"],
        previous={"before": struct("run_id", "passes", "cases", "pass_rate")},
        sample_from=run_metadata,
    )
    regressed_expr = "CAST(passes AS DECIMAL(18)) * before.cases < CAST(before.passes AS DECIMAL(18)) * cases"
    return with_previous.selectExpr(
        "run_id",
        "judge",
        "experiment",
        "pass_rate",
        "before.run_id AS previous_run_id",
        "before.pass_rate AS previous_rate",
        f"({regressed_expr}) IS TRUE AS regressed",
    )


def quality_by_tool_sequence(assessments: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute pass rate and mean token usage per tool sequence and judge to identify low-quality sequences."""
    token_usage = (
        deduplicate_spans(spans.filter(col("tokens").isNotNull()), "tokens")
        .groupBy("trace_id")
        .agg(total_tokens())
    )
    sequences = (
        tool_sequences(spans)
        .join(token_usage, "trace_id", "left")
        .fillna({"tokens": 0})
    )
    # Pre-aggregate so that a trace judged in many runs joins to its tool sequence only once per judge.
    verdict_counts = latest_verdicts(assessments).groupBy("trace_id", "judge")
    verdict_counts = verdict_counts.agg(
        count("*").alias("n"), count_if(_has_rating("pass")).alias("passes")
    )
    return (
        verdict_counts.join(sequences, "trace_id")
        .groupBy("tool_sequence", "judge")
        .agg(
            F.sum("n").alias("verdicts"),
            expr("sum(passes) / sum(n) AS pass_rate"),
            expr("sum(tokens * n) / sum(n) AS mean_tokens"),
        )
    )
