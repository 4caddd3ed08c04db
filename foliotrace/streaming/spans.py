"""Streaming jobs for spans: date-partitioned ingestion, hourly metrics and running trace summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit
from pyspark.sql.types import StructType

from foliotrace.functions.times import millis_between, utc_date, utc_hour
from foliotrace.operators.spans import (
    LLM,
    TOOL,
    has_failed,
    is_type,
    span_end,
    total_tokens,
)
from foliotrace.sources import schemas
from foliotrace.sources.commits import DatePartitionedLog, UpsertTable
from foliotrace.streaming.feeds import StreamingJob

SPAN_KEY = ("trace_id", "span_id")
HOURLY_SCHEMA = (
    "hour_start TIMESTAMP, span_type STRING, span_name STRING, calls BIGINT, errors BIGINT, timed BIGINT, "
    "total_ms BIGINT, max_ms BIGINT, tokens BIGINT"
)
SUMMARY_SCHEMA = (
    "trace_id STRING, start_time TIMESTAMP, end_time TIMESTAMP, spans BIGINT, tool_calls BIGINT, tokens BIGINT, "
    "finished BOOLEAN"
)


def _dated_schema(*columns: str) -> StructType:
    """Build a schema with the span key, the given columns (all by default) and ``span_date``."""
    fields = [
        f
        for f in StructType.fromDDL(schemas.SPANS)
        if not columns or f.name in (*SPAN_KEY, *columns)
    ]
    return StructType(fields).add("span_date", "date")


def _to_log_rows(spans: DataFrame, log: DatePartitionedLog) -> DataFrame:
    return spans.withColumn("span_date", utc_date("start_time")).select(
        *log.schema.names
    )


class SpanIngest(StreamingJob):
    """Writes every span exactly once, partitioned by its UTC start date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.spans = DatePartitionedLog(
            spark, f"{path}/spans", _dated_schema(), SPAN_KEY, "span_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _to_log_rows(stream_df, self.spans)

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.spans.append_new(batch_df, token)

    def daily_check(self) -> DataFrame:
        """Return totals per date and span type, with counts of spans unclosed or exported over an hour late."""
        grouped = self.spans.read().groupBy("span_date", "span_type")
        return grouped.agg(
            count("*").alias("spans"),
            count_distinct("trace_id").alias("traces"),
            expr("count_if(duration_ms IS NULL) AS unclosed"),
            expr("count_if(exported_at > start_time + INTERVAL 1 HOUR) AS late"),
            total_tokens(),
        )


class HourlyFigures(StreamingJob):
    """Aggregates hourly calls, errors, latency and tokens per tool or model. Late spans update their start hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        seen_schema = _dated_schema(
            "span_type", "span_name", "start_time", "duration_ms", "tokens", "status"
        )
        self._seen = DatePartitionedLog(
            spark, f"{path}/seen", seen_schema, SPAN_KEY, "span_date"
        )
        self._hours = UpsertTable(spark, f"{path}/hours", HOURLY_SCHEMA, self._add_up)

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("calls", "errors", "timed", "total_ms")
        )
        grouped = partial_aggregates.groupBy("hour_start", "span_type", "span_name")
        return grouped.agg(*sums, F.max("max_ms").alias("max_ms"), total_tokens())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _to_log_rows(stream_df.filter(is_type(LLM, TOOL)), self._seen)

    def process(self, batch_df: DataFrame, token: str) -> None:
        metric_columns = {
            "hour_start": utc_hour("start_time"),
            "calls": lit(1),
            "errors": has_failed().cast("int"),
            "timed": col("duration_ms").isNotNull().cast("int"),
            "total_ms": col("duration_ms"),
            "max_ms": col("duration_ms"),
        }
        self._hours.upsert(
            self._seen.append_new(batch_df, token).withColumns(metric_columns), token
        )

    def figures(self) -> DataFrame:
        """Return the current hourly metrics."""
        return self._hours.read().selectExpr(
            "hour_start",
            "span_type",
            "span_name",
            "calls",
            "errors",
            "try_divide(total_ms, timed) AS mean_ms",
            "max_ms",
            "tokens",
        )


class TraceSummaries(StreamingJob):
    """Maintains a summary per trace. A trace is ``finished`` once its root span closes; later spans still count."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        seen_schema = _dated_schema(
            "parent_span_id", "span_type", "start_time", "duration_ms", "tokens"
        )
        self._seen = DatePartitionedLog(
            spark, f"{path}/seen", seen_schema, SPAN_KEY, "span_date"
        )
        self._traces = UpsertTable(
            spark, f"{path}/traces", SUMMARY_SCHEMA, self._combine
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("trace_id").agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("spans").alias("spans"),
            F.sum("tool_calls").alias("tool_calls"),
            total_tokens(),
            bool_or("finished").alias("finished"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _to_log_rows(stream_df, self._seen)

    def process(self, batch_df: DataFrame, token: str) -> None:
        metric_columns = {
            "end_time": span_end(),
            "spans": lit(1),
            "tool_calls": is_type(TOOL).cast("int"),
            "finished": expr("parent_span_id IS NULL AND duration_ms IS NOT NULL"),
        }
        self._traces.upsert(
            self._seen.append_new(batch_df, token).withColumns(metric_columns), token
        )

    def summaries(self) -> DataFrame:
        """Return the current summary of each trace."""
        duration = millis_between("start_time", "end_time").alias("duration_ms")
        summaries_df = self._traces.read()
        return summaries_df.select(
            "trace_id",
            "start_time",
            duration,
            "spans",
            "tool_calls",
            "tokens",
            "finished",
        )
