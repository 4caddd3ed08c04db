"""Stream readers and the base class for streaming jobs.

Records can arrive weeks late or be duplicated, and none may be lost. A watermark would drop late records, and
without one Spark's state store would grow unbounded. The jobs therefore keep their state in Parquet
tables and commit each batch under a token that makes replays idempotent.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliotrace.sources import schemas
from foliotrace.sources.tables import read_table, table_path
from foliotrace.sources.workspace import create_scratch_dir

MAX_ROWS_PER_COPIED_FILE = 40_000


def read_feed(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the named table's schema."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``n_batches`` micro-batches, for a backfill.

    File streams advance by whole files, so a table with too few is first copied into smaller files, preserving order.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        source_dir = create_scratch_dir(spark, "feed")
        rows_per_batch = df.count() // n_batches + 1
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / MAX_ROWS_PER_COPIED_FILE)
        )
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            source_dir
        )
        n_files = len(spark.read.schema(df.schema).parquet(source_dir).inputFiles())
    return read_feed(spark, source_dir, table, math.ceil(n_files / n_batches))


class StreamingJob(ABC):
    """Base class for jobs that store tables and a checkpoint under ``path``, and resume from there on restart."""

    def __init__(self, path: str):
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that ``process`` needs. Predicate pushdown and column pruning only apply here."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, token: str) -> None:
        """Apply a micro-batch to the tables. After a failure it is retried with the same batch and commit token."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job. It triggers every ``interval``, such as ``"1 minute"``, or stops once caught up if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so include the query id to keep tokens unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, f"{query_id}-{batch_id}")

        writer = self.prepare(*streams).writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all new data available in the streams, blocking until done."""
        self.start(*streams).awaitTermination()
