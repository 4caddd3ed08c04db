"""Streaming ingestion of human feedback on traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.jobs.review import LabelStore
from foliotrace.operators.labels import validate_labels, is_vote
from foliotrace.operators.skew import lookup_join
from foliotrace.sources.commits import HashBucketing, CommitTable, KeyedLog
from foliotrace.streaming.feeds import StreamingJob

TRACE_SCHEMA = "trace_id STRING, experiment STRING, timestamp_ms BIGINT"
VOTE_SCHEMA = "assessment_id BIGINT, trace_id STRING, rating STRING, comment_text STRING, created_at TIMESTAMP"
MATCH_SCHEMA = f"{VOTE_SCHEMA}, experiment STRING, timestamp_ms BIGINT, matched BOOLEAN"


class LabelIntake(StreamingJob):
    """Validates expert labels and keeps each expert's latest answer, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str, label_schemas: DataFrame):
        super().__init__(path)
        self.label_schemas = label_schemas
        self.labels = LabelStore(spark, path)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_labels(stream_df, self.label_schemas)

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.labels.save(batch_df, token)


class ThumbsMatcher(StreamingJob):
    """Joins the trace and assessment streams, emitting each thumbs vote once when both sides have arrived.

    New votes read only their own buckets of the stored traces and votes. New traces are joined only to the
    pending votes, which each batch commits together with its matches.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        super().__init__(path)
        trace_bucketing = HashBucketing("trace_id", buckets)
        self._traces = CommitTable(
            spark, f"{path}/traces", TRACE_SCHEMA, buckets=trace_bucketing
        )
        self._votes = KeyedLog(
            spark,
            f"{path}/votes",
            VOTE_SCHEMA,
            ["assessment_id"],
            buckets=trace_bucketing,
        )
        self._matches = CommitTable(spark, f"{path}/matches", MATCH_SCHEMA, ["matched"])

    def prepare(self, traces: DataFrame, assessments: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint covers them. Only votes have an ``assessment_id``."""
        votes = assessments.filter(is_vote()).selectExpr(
            "assessment_id",
            "trace_id",
            "rating",
            "rationale AS comment_text",
            "created_at",
        )
        return traces.select("trace_id", "experiment", "timestamp_ms").unionByName(
            votes, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        is_trace = col("assessment_id").isNull()
        new_traces, new_votes = run_concurrently(
            batch_df.sparkSession,
            lambda: self._traces.append(batch_df.filter(is_trace), token),
            lambda: self._votes.append_new(batch_df.filter(~is_trace), token),
        )
        commits = self._matches.commits()
        last_batch_df = (
            self._matches.rows_of(commits[-1].token)
            if commits
            else self._matches.read()
        )
        pending_votes = last_batch_df.filter(~col("matched")).select(*new_votes.columns)

        def join_traces(votes: DataFrame, traces: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                votes, traces.withColumn("matched", lit(True)), ["trace_id"], "left"
            )
            return joined_df.fillna({"matched": False})

        result_df = join_traces(new_votes, self._traces.near(new_votes)).unionByName(
            join_traces(pending_votes, new_traces)
        )
        self._matches.append(result_df.distinct(), token)

    def feedback(self) -> DataFrame:
        """Return all matched votes, with the trace's experiment and the delay between request and vote."""
        delay = (unix_millis("created_at") - col("timestamp_ms")).alias("delay_ms")
        matched_votes = self._matches.read().filter("matched")
        return matched_votes.select(
            "assessment_id", "trace_id", "experiment", "rating", "comment_text", delay
        )
