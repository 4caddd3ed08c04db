"""Incremental updates to the report index from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.jobs.report_index import ReportIndex
from foliotrace.operators.embedding import DEFAULT_EMBEDDER, Embedder
from foliotrace.streaming.feeds import StreamingJob


class IndexSync(StreamingJob):
    """Merges each batch of changes into the index at ``path``, which must already be built."""

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = DEFAULT_EMBEDDER
    ):
        super().__init__(path)
        self.index = ReportIndex(spark, path, embedder)

    def process(self, batch_df: DataFrame, token: str) -> None:
        self.index.sync(batch_df, token)
