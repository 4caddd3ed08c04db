"""Expert review sessions: trace queues, task assignment and progress tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from foliotrace.functions.columns import entries, coalesce_array, coalesce_zero
from foliotrace.functions.text import coalesce_text
from foliotrace.operators.running import with_running_values
from foliotrace.operators.runs import label_traces
from foliotrace.operators.skew import semi_join, lookup_join
from foliotrace.operators.spans import TOOL, is_type, tool_sequences
from foliotrace.operators.verdicts import ASSESSMENT_ORDER

QUEUE_LENGTH = 5


def sessions(runs: DataFrame) -> DataFrame:
    """Return review session runs with their three review arrays as columns, without null or duplicate elements."""
    array_cols = (
        entries(f"review.{name}").alias(name)
        for name in ("assigned_users", "label_schemas", "trace_ids")
    )
    return runs.filter(col("review").isNotNull()).select(
        "run_id", "experiment", "run_name", "start_time", *array_cols
    )


def explode_session_traces(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per session and queued trace, including the session columns in ``extra_cols``."""
    return sessions.select(
        "run_id", explode("trace_ids").alias("trace_id"), *extra_cols
    )


def latest_traces_at_session_start(
    sessions: DataFrame, traces: DataFrame, k: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the experiment's ``k`` latest traces as of each session's start; ``added`` flags those not yet queued.

    Sessions and traces are unioned and ordered newest first per experiment. The running trace count gives each
    session's offset, so an equi-join finds the next ``k`` traces without joining the session to every trace.
    """
    trace_events = traces.selectExpr(
        "experiment", "-timestamp_ms AS age", "1 AS is_trace", "trace_id AS id"
    )
    start_events = sessions.selectExpr(
        "experiment", "-unix_millis(start_time) AS age", "0 AS is_trace", "run_id AS id"
    )
    timeline = with_running_values(
        trace_events.unionByName(start_events),
        ["experiment"],
        ["age", "is_trace", "id"],
        sums={"place": col("is_trace")},
    )
    queue_slots = timeline.filter("is_trace = 0").withColumn(
        "queue_no", explode(sequence(lit(1), lit(k)))
    )
    latest_traces = lookup_join(
        queue_slots.selectExpr(
            "id AS run_id", "queue_no", "experiment", "place + queue_no AS place"
        ),
        timeline.filter("is_trace = 1").selectExpr(
            "id AS trace_id", "experiment", "place"
        ),
        ["experiment", "place"],
    )
    queued_traces = explode_session_traces(sessions).withColumn("queued", lit(True))
    return latest_traces.join(queued_traces, ["run_id", "trace_id"], "left").selectExpr(
        "run_id", "queue_no", "trace_id", "queued IS NULL AS added"
    )


def tasks(sessions: DataFrame, label_schemas: DataFrame) -> DataFrame:
    """Return one task per queued trace, question and reviewer. A null ``reviewer`` means anyone may take the task."""
    assignments = (
        explode_session_traces(sessions, "label_schemas", "assigned_users")
        .withColumn("schema_name", explode("label_schemas"))
        .withColumn("reviewer", explode_outer("assigned_users"))
    )
    questions = label_schemas.select("schema_name", "title", lit(True).alias("known"))
    return assignments.join(questions, "schema_name", "left").selectExpr(
        "run_id",
        "trace_id",
        "schema_name",
        "reviewer",
        "known IS NOT NULL AS known_schema",
        "title",
    )


def session_progress(sessions: DataFrame, valid_labels: DataFrame) -> DataFrame:
    """Count answered questions, finished traces and active reviewers per session."""
    queued_traces = explode_session_traces(sessions, "label_schemas").withColumn(
        "per_trace", size("label_schemas")
    )
    answers = lookup_join(valid_labels, queued_traces, ["run_id", "trace_id"]).filter(
        "array_contains(label_schemas, criterion)"
    )
    coverage = (
        answers.groupBy("run_id", "trace_id", "per_trace")
        .agg(size(collect_set("criterion")).alias("n"))
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("answered"),
            count_if(col("n") == col("per_trace")).alias("finished_traces"),
        )
    )
    activity = answers.groupBy("run_id").agg(
        count_distinct("reviewer").alias("reviewers"),
        F.max("created_at").alias("last_answer_at"),
    )
    n_traces = size("trace_ids").cast("bigint")
    return (
        sessions.join(coverage, "run_id", "left")
        .join(activity, "run_id", "left")
        .select(
            "run_id",
            n_traces.alias("traces"),
            (n_traces * size("label_schemas")).alias("questions"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("answered", "finished_traces", "reviewers")
            ),
            "last_answer_at",
        )
    )


def _filter_to_queued_traces(df: DataFrame, queued_traces: DataFrame) -> DataFrame:
    return semi_join(df, queued_traces.select("trace_id"))


def build_review_sheet(
    sessions: DataFrame, traces: DataFrame, spans: DataFrame
) -> DataFrame:
    """Build the review sheet: the question, response and tools used for each queued trace that still exists."""
    queued_traces = explode_session_traces(sessions, "run_name")
    tools = tool_sequences(
        _filter_to_queued_traces(spans.filter(is_type(TOOL)), queued_traces)
    )
    details = label_traces(_filter_to_queued_traces(traces, queued_traces)).join(
        tools, "trace_id", "left"
    )
    details = details.select(
        "trace_id",
        "label",
        "response",
        coalesce_text("tool_sequence").alias("tools_used"),
    )
    return lookup_join(queued_traces, details, ["trace_id"]).select(
        "run_id",
        "trace_id",
        col("run_name").alias("session_name"),
        "label",
        "response",
        "tools_used",
    )


def session_traces(
    sessions: DataFrame, traces: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Return each session's traces with their full history of judge and human assessments, oldest first."""
    queued_traces = explode_session_traces(sessions)
    assessment = struct(
        "assessment_id", "source_type", "source_id", "criterion", "rating", "rationale"
    )
    history = sort_array(
        collect_set(struct(*ASSESSMENT_ORDER, assessment.alias("said")))
    )["said"]
    histories = (
        _filter_to_queued_traces(assessments, queued_traces)
        .groupBy("trace_id")
        .agg(history.alias("history"))
    )
    assessment_list = coalesce_array("history")

    def count_by(source_type: str) -> Column:
        return size(
            F.filter(assessment_list, lambda entry: entry["source_type"] == source_type)
        ).alias(f"n_{source_type}")

    details = traces.join(histories, "trace_id", "left").select(
        "trace_id",
        "timestamp_ms",
        count_by("human"),
        count_by("model"),
        assessment_list.alias("assessment_list"),
    )
    return lookup_join(queued_traces, details, ["trace_id"]).select(
        "run_id", *details.columns
    )
