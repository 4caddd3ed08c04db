"""Backfills: each query replays a stored table through a streaming job and returns the job's final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.sources.tables import read_table
from foliotrace.sources.workspace import create_scratch_dir
from foliotrace.streaming.feedback import LabelIntake, ThumbsMatcher
from foliotrace.streaming.feeds import replay_table
from foliotrace.streaming.gate import DeploymentGate
from foliotrace.streaming.index import IndexSync
from foliotrace.streaming.messages import MessageChunks
from foliotrace.streaming.spans import HourlyFigures, SpanIngest, TraceSummaries


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each generated message in full as soon as its step arrives."""
    job = MessageChunks(spark, create_scratch_dir(spark, "messages"))
    job.catch_up(replay_table(spark, data_dir, "agent_steps"))
    return job.chunks()


def index_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report index, apply the change feed in micro-batches and return the index entries."""
    job = IndexSync(spark, create_scratch_dir(spark, "index"))
    job.index.build(read_table(spark, data_dir, "earnings_reports"))
    job.catch_up(replay_table(spark, data_dir, "report_changes"))
    return job.index.entries().drop("needs_embedding")


def span_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each span exactly once and return daily data quality metrics for the span store."""
    job = SpanIngest(spark, create_scratch_dir(spark, "spans"))
    job.catch_up(replay_table(spark, data_dir, "trace_spans"))
    return job.daily_check()


def span_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly calls, errors, latency and tokens for each tool and model."""
    job = HourlyFigures(spark, create_scratch_dir(spark, "hours"))
    job.catch_up(replay_table(spark, data_dir, "trace_spans"))
    return job.figures()


def assemble_traces_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary per trace, updated incrementally from out-of-order spans."""
    job = TraceSummaries(spark, create_scratch_dir(spark, "traces"))
    job.catch_up(replay_table(spark, data_dir, "trace_spans"))
    return job.summaries()


def hard_checks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate responses as they arrive and return each run's deployment gate status."""
    job = DeploymentGate(spark, create_scratch_dir(spark, "gate"))
    job.catch_up(replay_table(spark, data_dir, "eval_cases"))
    return job.gates()


def label_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert labels as they arrive and return each reviewer's latest valid label per trace and question."""
    job = LabelIntake(
        spark,
        create_scratch_dir(spark, "labels"),
        read_table(spark, data_dir, "label_schemas"),
    )
    job.catch_up(replay_table(spark, data_dir, "assessments"))
    return job.labels.current.read().drop("comment_text")


def trace_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each thumbs-up/down vote to its trace, regardless of arrival order."""
    job = ThumbsMatcher(spark, create_scratch_dir(spark, "feedback"))
    traces, assessments = (
        replay_table(spark, data_dir, table)
        for table in ("agent_traces", "assessments")
    )
    job.catch_up(traces, assessments)
    return job.feedback()
