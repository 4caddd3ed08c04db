"""Streaming ingestion of generated messages from agent steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.functions.times import utc_date
from foliotrace.operators.conversations import is_generated, explode_messages
from foliotrace.sources.commits import DatePartitionedLog
from foliotrace.streaming.feeds import StreamingJob

CHUNK_KEY = ("conv_id", "step_no", "message_no")
CHUNK_SCHEMA = (
    "conv_id BIGINT, step_no INT, message_no INT, node STRING, emitted_at TIMESTAMP, role STRING, content STRING, "
    "tool_call_id STRING, n_tool_calls INT, emitted_on DATE"
)


class MessageChunks(StreamingJob):
    """Appends each generated message in full, exactly once, without waiting for its conversation to end."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._chunks = DatePartitionedLog(
            spark, f"{path}/chunks", CHUNK_SCHEMA, CHUNK_KEY, "emitted_on"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_messages(stream_df.filter(is_generated())).withColumn(
            "emitted_on", utc_date("emitted_at")
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        self._chunks.append_new(batch_df, token)

    def chunks(self) -> DataFrame:
        """Return all message chunks emitted so far."""
        return self._chunks.read().drop("emitted_on")
