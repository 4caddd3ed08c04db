"""Streaming validation of responses against the hard requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, size, when

from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.operators.judges import hard_rules
from foliotrace.operators.judging import with_verdicts
from foliotrace.sources.commits import CommitTable, UpsertTable
from foliotrace.streaming.feeds import StreamingJob

# Maps each failure count column to its hard-requirement judge.
CHECKS_BY_FAIL_COLUMN = {
    "empty_fails": "non_empty_response",
    "length_fails": "minimum_length",
    "placeholder_fails": "no_placeholders",
}
COUNT_COLUMNS = ("cases", *CHECKS_BY_FAIL_COLUMN, "blocked_cases")
BLOCKED_SCHEMA = (
    "case_id BIGINT, run_id STRING, answered_at TIMESTAMP, failed_checks ARRAY<STRING>"
)
GATE_SCHEMA = f"run_id STRING, {', '.join(f'{name} BIGINT' for name in COUNT_COLUMNS)}, first_blocked_at TIMESTAMP"


class DeploymentGate(StreamingJob):
    """Records the cases that fail a hard requirement and tracks whether each run is deployable."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.blocked = CommitTable(spark, f"{path}/blocked", BLOCKED_SCHEMA)
        self._runs = UpsertTable(spark, f"{path}/runs", GATE_SCHEMA, self._add_up)

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
        return partial_aggregates.groupBy("run_id").agg(
            *sums, F.min("first_blocked_at").alias("first_blocked_at")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failed_checks = F.filter("verdicts", lambda verdict: ~verdict["passed"])[
            "judge"
        ].alias("failed_checks")
        return with_verdicts(stream_df, hard_rules()).select(
            "case_id", "run_id", "answered_at", failed_checks
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        is_blocked = size("failed_checks") > 0
        metric_columns = {
            "cases": lit(1),
            **{
                name: array_contains("failed_checks", judge).cast("int")
                for name, judge in CHECKS_BY_FAIL_COLUMN.items()
            },
            "blocked_cases": is_blocked.cast("int"),
            "first_blocked_at": when(is_blocked, col("answered_at")),
        }
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.blocked.append(batch_df.filter(is_blocked), token),
                lambda: self._runs.upsert(batch_df.withColumns(metric_columns), token),
            )
        finally:
            batch_df.unpersist()

    def gates(self) -> DataFrame:
        """Return the current counts per run. A run is ``deployable`` only while it has no blocked cases."""
        return self._runs.read().selectExpr(
            "run_id",
            *COUNT_COLUMNS,
            "blocked_cases = 0 AS deployable",
            "first_blocked_at",
        )
