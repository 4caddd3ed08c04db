"""Review session and human feedback queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.jobs import review as review_jobs
from foliotrace.operators import agreement, consensus, labels, review
from foliotrace.sources.cases import write_cases
from foliotrace.sources.commits import replace_table
from foliotrace.sources.tables import read_table, read_tables
from foliotrace.sources.workspace import create_scratch_dir


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.sessions(read_table(spark, data_dir, "agent_runs"))


def _read_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.current_labels(
        *read_tables(spark, data_dir, "assessments", "label_schemas")
    )


def open_review_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a review session for each experiment, with the six standard questions and its five latest traces."""
    traces, label_schemas = read_tables(
        spark, data_dir, "agent_traces", "label_schemas"
    )
    return review_jobs.open_sessions(
        traces, label_schemas, create_scratch_dir(spark, "review")
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate each session's queue with its experiment's five latest traces as of the session start time."""
    traces = read_table(spark, data_dir, "agent_traces")
    return review_jobs.fill_queues(
        _read_sessions(spark, data_dir), traces, create_scratch_dir(spark, "review")
    )


def review_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the task table: one row per session, queued trace, question and assigned reviewer."""
    tasks = review.tasks(
        _read_sessions(spark, data_dir), read_table(spark, data_dir, "label_schemas")
    )
    return replace_table(tasks, create_scratch_dir(spark, "tasks"))


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress metrics for each review session."""
    valid_labels = labels.valid_labels(
        *read_tables(spark, data_dir, "assessments", "label_schemas")
    )
    return review.session_progress(_read_sessions(spark, data_dir), valid_labels)


def review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question, response and tool calls shown to reviewers for each queued trace."""
    return review.build_review_sheet(
        _read_sessions(spark, data_dir),
        *read_tables(spark, data_dir, "agent_traces", "trace_spans"),
    )


def session_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's traces with all of their assessments."""
    traces, assessments = read_tables(spark, data_dir, "agent_traces", "assessments")
    return review.session_traces(_read_sessions(spark, data_dir), traces, assessments)


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store reviewer labels, and return the status of each."""
    assessments, label_schemas = read_tables(
        spark, data_dir, "assessments", "label_schemas"
    )
    return review_jobs.record_labels(
        assessments, label_schemas, create_scratch_dir(spark, "labels")
    )


def trace_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thumbs-up/down counts and user comments for each trace."""
    return labels.trace_feedback(
        *read_tables(spark, data_dir, "agent_traces", "assessments")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reviewer labels across each question's choices."""
    return labels.distribution(
        _read_current_labels(spark, data_dir),
        read_table(spark, data_dir, "label_schemas"),
    )


def flag_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag labelled traces for hallucination, missing data and non-compliance."""
    return labels.flag_issues(_read_current_labels(spark, data_dir))


def cases_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an evaluation set built from labelled traces, with the majority label for each question."""
    labelled_cases = labels.labelled_cases(
        read_table(spark, data_dir, "agent_traces"),
        _read_current_labels(spark, data_dir),
    )
    stored_cases = write_cases(
        labelled_cases, create_scratch_dir(spark, "cases"), run_id="expert-labels"
    )
    return stored_cases.withColumn("query_text", stored_cases["inputs.query"]).select(
        *labelled_cases.columns
    )


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each LLM judge and the human reviewers."""
    label_verdict_pairs = agreement.join_labels_to_verdicts(
        _read_current_labels(spark, data_dir),
        read_table(spark, data_dir, "assessments"),
    )
    return agreement.confusion_matrix(label_verdict_pairs)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's agreement rate with other reviewers on the same trace and question."""
    return agreement.expert_agreement(_read_current_labels(spark, data_dir))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one consensus label per trace and question, weighting reviewers by their agreement."""
    return consensus.compute_consensus(_read_current_labels(spark, data_dir))


def tune_length_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate minimum-length threshold against the reviewers' completeness labels."""
    return agreement.tune_length_threshold(
        read_table(spark, data_dir, "agent_traces"),
        _read_current_labels(spark, data_dir),
    )
