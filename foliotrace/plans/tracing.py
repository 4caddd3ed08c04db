"""Queries over the assistant's runs, traces and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from foliotrace.jobs.tracking import RunStore
from foliotrace.operators import runs, span_metrics, spans
from foliotrace.operators import span_tree as tree
from foliotrace.operators.skew import repartition_across_cores
from foliotrace.sources.commits import replace_table
from foliotrace.sources.tables import read_table
from foliotrace.sources.workspace import create_scratch_dir


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.with_param_map(read_table(spark, data_dir, "agent_runs"))


def _traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_traces")


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_spans")


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all runs with their parameters in a run store, and read them back."""
    store = RunStore(spark, create_scratch_dir(spark, "runs"))
    store.record(_runs(spark, data_dir))
    derived_columns = {
        "query_text": runs.param("query"),
        "scenario": runs.param("scenario"),
        "n_params": size("params"),
    }
    return store.read().withColumns(derived_columns).drop("params")


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's ten latest scenario runs, flagging the four included in the summary."""
    return runs.recent_scenarios(_runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and scenario of each experiment's four latest scenario runs."""
    return runs.scenario_summary(_runs(spark, data_dir))


def recent_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's ten latest traces with a display label, as candidates for review."""
    return runs.recent_traces(_traces(spark, data_dir))


def trace_query_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trace with the user's question from whichever field holds it, falling back to an ID-based label."""
    return runs.label_traces(repartition_across_cores(_traces(spark, data_dir))).select(
        "trace_id", "label", "found_in"
    )


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spans into one row per trace, then write and return the table."""
    return replace_table(
        spans.assemble_traces(_spans(spark, data_dir)),
        create_scratch_dir(spark, "traces"),
    )


def span_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calls, errors, exact latency percentiles and tokens for each tool, model and wrapper."""
    return span_metrics.span_stats(_spans(spark, data_dir))


def trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's spans in chronological order, with offsets and the preceding step."""
    return spans.timeline(_spans(spark, data_dir))


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's position in its call tree and flag orphaned branches."""
    return tree.span_tree(_spans(spark, data_dir))


def tool_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's tool call sequence and the number of traces with that sequence."""
    return spans.with_sequence_counts(spans.tool_sequences(_spans(spark, data_dir)))


def trace_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each trace's latency into model time, tool time and overhead."""
    return spans.time_breakdown(_spans(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scenarios by runs, traces, tool calls, tokens and latency."""
    return span_metrics.compare_runs(_runs(spark, data_dir), _spans(spark, data_dir))


def run_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, calls, errors, tokens and typical model latency per run."""
    return span_metrics.run_usage(_runs(spark, data_dir), _spans(spark, data_dir))


def slowest_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's ten slowest traces and the longest call in each."""
    return span_metrics.slowest_traces(
        _traces(spark, data_dir), _spans(spark, data_dir)
    )


def span_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles for each tool and model."""
    return span_metrics.daily_latency(_spans(spark, data_dir))


def distinct_lookups_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of requests and lookups for each tool, by week and overall."""
    return span_metrics.distinct_lookups(_spans(spark, data_dir))


def frequent_tool_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's most frequent argument values (clients, tickers and search queries)."""
    return span_metrics.frequent_arguments(_spans(spark, data_dir))
