"""Backfill missing or errored verdicts on logged traces using rule-based judges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    current_timestamp,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from foliotrace.functions.columns import collect_in_order, let, coalesce_array, strings
from foliotrace.functions.payloads import extract_trace_question
from foliotrace.operators.judging import Rule, with_verdicts
from foliotrace.operators.spans import TOOL, deduplicate_spans, is_type
from foliotrace.operators.verdicts import BY_RULE, latest_verdicts
from foliotrace.sources.commits import CommitTable
from foliotrace.sources.workspace import materialize

VERDICT_SCHEMA = (
    "trace_id STRING, judge STRING, experiment STRING, gap STRING, passed BOOLEAN, rationale STRING, "
    "source_type STRING, created_at TIMESTAMP"
)


def rebuild_cases(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert traces to evaluation cases with ``case_id``, the question (if a string) and ordered tool results."""
    tool_spans = deduplicate_spans(
        spans.filter(is_type(TOOL)), "start_time", "span_name", "outputs"
    )
    result = struct(col("span_name").alias("name"), col("outputs").alias("output"))
    results = tool_spans.groupBy("trace_id").agg(
        collect_in_order(result, ["start_time", "span_id"]).alias("tool_results")
    )
    question = let(
        extract_trace_question(),
        lambda parsed: when(parsed["is_string"], parsed["text"]),
    )
    cases = traces.withColumns(
        {"case_id": col("trace_id"), "inputs": struct(question.alias("query"))}
    )
    return cases.drop("request", "request_metadata").join(results, "trace_id", "left")


def backfill_verdicts(
    traces: DataFrame,
    spans: DataFrame,
    assessments: DataFrame,
    rules: Sequence[Rule],
    store_dir: str,
    market: DataFrame | None = None,
) -> DataFrame:
    """Store a rule's verdict wherever the verdict of the same-named model judge is ``missing`` or ``errored``.

    The assessments are not modified. A rerun evaluates only the remaining gaps. Returns all stored verdicts.
    """
    rule_names = [rule.name for rule in rules]
    logged_verdicts = latest_verdicts(
        assessments.filter(col("criterion").isin(rule_names)), ["trace_id"]
    )
    backfill_table = CommitTable(
        traces.sparkSession, f"{store_dir}/verdicts", VERDICT_SCHEMA
    )

    def find_traces_with_gaps() -> DataFrame:
        has_verdict = col("rating").isin("pass", "fail")
        verdicts = logged_verdicts.select(
            "trace_id", "judge", has_verdict.alias("decided")
        ).unionByName(
            backfill_table.read().selectExpr("trace_id", "judge", "true AS decided")
        )
        coverage = verdicts.groupBy("trace_id").agg(
            collect_set("judge").alias("tried"),
            collect_set(when(col("decided"), col("judge"))).alias("done"),
        )
        gaps = array_except(strings(rule_names), coalesce_array("done"))
        return (
            traces.join(coverage, "trace_id", "left")
            .withColumn("gaps", gaps)
            .filter(size("gaps") > 0)
        )

    cases = materialize(rebuild_cases(find_traces_with_gaps(), spans), "cases")
    judged = with_verdicts(cases, rules, market)
    judged = judged.select(
        "trace_id", "experiment", "tried", "gaps", inline_outer("verdicts")
    )
    metadata_cols = {
        "gap": when(array_contains("tried", col("judge")), "errored").otherwise(
            "missing"
        ),
        "source_type": lit(BY_RULE),
        "created_at": current_timestamp(),
    }
    backfill_table.append(
        judged.filter(array_contains("gaps", col("judge"))).withColumns(metadata_cols)
    )
    if incomplete_trace := find_traces_with_gaps().select("trace_id", "gaps").first():
        raise RuntimeError(f"A trace still lacks verdicts: {incomplete_trace}")
    return backfill_table.read()
