"""Compare rule-based judges with model judges to find where a rule can replace a paid model call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline_outer, lit, struct

from foliotrace.functions.payloads import extract_trace_question
from foliotrace.operators.agreement import confusion_matrix
from foliotrace.operators.judging import Rule, with_verdicts
from foliotrace.operators.skew import semi_join
from foliotrace.operators.spans import TOOL, is_type
from foliotrace.operators.tools import TOOL_NAMES
from foliotrace.operators.verdicts import decided_verdicts


def traces_as_cases(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert logged traces to evaluation cases. ``tool_results`` lists the tools called, with null output."""
    tool_spans = spans.filter(is_type(TOOL) & col("span_name").isin(*TOOL_NAMES))
    tool_result = struct(
        col("span_name").alias("name"), lit(None).cast("string").alias("output")
    )
    tools_by_trace = tool_spans.groupBy("trace_id").agg(
        collect_set(tool_result).alias("tool_results")
    )
    inputs = struct(extract_trace_question()["text"].alias("query")).alias("inputs")
    cases = traces.join(tools_by_trace, "trace_id", "left")
    return cases.select(
        col("trace_id").alias("case_id"), inputs, "response", "tool_results"
    )


def compare_rules_to_models(
    traces: DataFrame, spans: DataFrame, assessments: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute each rule's confusion matrix against the latest verdicts of the model judge with the same name.

    The rules must not read tool output.
    """
    model_verdicts = decided_verdicts(assessments, [rule.name for rule in rules])
    judged_traces = semi_join(traces, model_verdicts.select("trace_id"))
    rule_verdicts = with_verdicts(traces_as_cases(judged_traces, spans), rules)
    rule_verdicts = rule_verdicts.select(
        col("case_id").alias("trace_id"), inline_outer("verdicts")
    )
    pairs = rule_verdicts.join(model_verdicts, ["trace_id", "judge"])
    pairs = pairs.selectExpr(
        "judge", "passed AS rule_passed", "judge_passed AS model_passed"
    )
    return confusion_matrix(pairs, "rule", "model")
