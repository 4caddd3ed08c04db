"""Queries for filtering an experiment's runs and traces and listing the most recent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    lit,
    map_from_entries,
    try_element_at,
)

from foliotrace.functions.columns import coalesce_array
from foliotrace.functions.payloads import question_label, extract_trace_question
from foliotrace.operators.skew import top_k


def with_param_map(logged_runs: DataFrame) -> DataFrame:
    """Convert ``params`` from an array of entries to a map, keeping the first value for duplicate keys."""
    entries = coalesce_array("params")
    first_entries = F.filter(
        entries, lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1
    )
    return logged_runs.withColumn("params", map_from_entries(first_entries))


def param(key: str) -> Column:
    """Return the value of a run parameter, or null if it was not logged."""
    return try_element_at("params", lit(key))


def scenario_runs(runs: DataFrame) -> DataFrame:
    """Return runs with a non-empty ``scenario`` parameter, adding it as a column."""
    return runs.withColumn("scenario", param("scenario")).filter(col("scenario") != "")


def _filter_by_experiment(df: DataFrame, experiment: str | None) -> DataFrame:
    return df if experiment is None else df.filter(col("experiment") == experiment)


def search_runs(
    runs: DataFrame,
    condition: Column | str = "true",
    k: int = 10,
    experiment: str | None = None,
) -> DataFrame:
    """The ``k`` newest runs that meet ``where``, such as ``"params.scenario != ''"``, in one or each experiment."""
    matching_runs = _filter_by_experiment(runs, experiment).filter(condition)
    return top_k(
        matching_runs, ["experiment"], [desc("start_time"), "run_id"], k, "run_rank"
    )


def recent_scenarios(runs: DataFrame, k: int = 10, summary_size: int = 4) -> DataFrame:
    """Return each experiment's ``k`` latest scenario runs, flagging the first ``summary_size`` as ``in_summary``."""
    return search_runs(scenario_runs(runs), k=k).select(
        "experiment",
        "run_rank",
        "run_id",
        "run_name",
        "start_time",
        "scenario",
        (col("run_rank") <= summary_size).alias("in_summary"),
    )


def scenario_summary(runs: DataFrame, k: int = 4) -> DataFrame:
    """Return the name and scenario of each experiment's latest scenario runs, for display after a tracing session."""
    return recent_scenarios(runs, k).select(
        "experiment", "run_rank", "run_name", "scenario"
    )


def label_traces(traces: DataFrame) -> DataFrame:
    """Add ``label`` (the shortened question) and ``found_in`` (its source column, or ``none``)."""
    question = col("_question")
    label_cols = {
        "label": question_label(question, col("trace_id")),
        "found_in": coalesce(question["found_in"], lit("none")),
    }
    return (
        traces.withColumn("_question", extract_trace_question())
        .withColumns(label_cols)
        .drop("_question")
    )


def recent_traces(
    traces: DataFrame, k: int = 10, experiment: str | None = None
) -> DataFrame:
    """Return the ``k`` latest traces of one or each experiment, with labels. Only their payloads are parsed."""
    latest_traces = top_k(
        _filter_by_experiment(traces, experiment),
        ["experiment"],
        [desc("timestamp_ms"), "trace_id"],
        k,
        "trace_rank",
    )
    return label_traces(latest_traces).select(
        "experiment", "trace_rank", "trace_id", "run_id", "timestamp_ms", "label"
    )
