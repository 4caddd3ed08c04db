"""Answer earnings questions from the stored report index so that answers reflect the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    from_json,
    get,
    min_by,
    sort_array,
    struct,
)

from foliotrace.functions.columns import size_or_zero
from foliotrace.jobs.agent import Agent, join_cases_to_conversations, run_questions
from foliotrace.jobs.report_index import ReportIndex
from foliotrace.models.calls import ChatModel
from foliotrace.operators.embedding import Embedder
from foliotrace.operators.tools import SEARCH_TOOL, Tool

HITS_TYPE = "ARRAY<STRUCT<hit_rank: INT, doc_id: STRING, commit_version: BIGINT>>"


def index_search_tool(index: ReportIndex, k: int = 2) -> Tool:
    """Create a tool that searches the index's state at call time, using the embedder that built the index."""

    def search(arguments: DataFrame) -> DataFrame:
        return index.search(arguments.toDF("query_text"), k).withColumnRenamed(
            "query_text", "argument"
        )

    return Tool(
        SEARCH_TOOL,
        "query",
        "Finds the earnings reports that are closest in meaning to a query.",
        search,
    )


def answer_from_index(
    reports: DataFrame,
    changes: DataFrame,
    cases: DataFrame,
    embedder: Embedder,
    model: ChatModel,
    store_dir: str,
) -> DataFrame:
    """Build the index if needed, apply the changes, and have the model answer each case by searching it.

    Returns the ``answer``, the top two hits of the case's first successful search, and how many came from the feed.
    A rerun reuses earlier answers only if the index is unchanged.
    """
    index = ReportIndex(cases.sparkSession, f"{store_dir}/index", embedder)
    index.build(reports)
    index.sync(changes)
    agent = Agent(model, [index_search_tool(index)])
    transcript = run_questions(
        cases, "inputs.query", agent, f"{store_dir}/answers/index-{index.version()}"
    )

    searches = transcript.tool_exchanges().filter(col("status") == "ok")
    searches = searches.withColumn(
        "hits", sort_array(from_json("content", HITS_TYPE))
    ).groupBy("conv_id")
    first_hits = searches.agg(min_by("hits", struct("turn", "call_no")).alias("hits"))
    answers = transcript.answers().join(first_hits, "conv_id", "left")
    return join_cases_to_conversations(cases, answers).select(
        "case_id",
        "answer",
        get("hits.doc_id", 0).alias("first_doc_id"),
        get("hits.doc_id", 1).alias("second_doc_id"),
        size_or_zero(array_compact("hits.commit_version")).alias("synced_hits"),
    )
