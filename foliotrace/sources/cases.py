"""Evaluation sets: questions in nested ``inputs.query`` records, as an evaluation reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from foliotrace.sources import schemas
from foliotrace.sources.commits import replace_table


def read_json_cases(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Cases from JSON lines such as ``{"inputs": {"query": "..."}}``; the other fields are optional.

    A case without an id gets one from its content, so equal lines become one case.
    """
    cases = (
        spark.read.schema(schemas.CASES)
        .json(path, mode="FAILFAST")
        .fillna({"run_id": run_id})
    )
    content_hash = xxhash64(to_json(struct("*")))
    return cases.withColumn("case_id", coalesce("case_id", content_hash)).distinct()


def write_cases(labelled_traces: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write rows of ``(trace_id, query_text, response, ...)`` as an evaluation set, and read it back.

    Additional columns, such as expert labels, are preserved.
    """
    cases = labelled_traces.withColumns(
        {
            "case_id": xxhash64("trace_id"),
            "run_id": lit(run_id),
            "inputs": struct(col("query_text").alias("query")),
            "tool_results": lit(None).cast(schemas.TOOL_RESULTS),
        }
    )
    return replace_table(cases.drop("query_text"), path)
