"""The assistant's tools, executed in batch as joins over a table of calls."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from foliotrace.functions.columns import collect_in_order, coalesce_zero, strings
from foliotrace.functions.payloads import get_json_string
from foliotrace.operators import portfolio
from foliotrace.operators.lexical_search import search_reports
from foliotrace.operators.reports import REPORT_COLUMNS
from foliotrace.operators.skew import lookup_join
from foliotrace.operators.sql_functions import (
    MARKET_DATA,
    PORTFOLIO_RISK,
    PORTFOLIO_SUMMARY,
    TableFunction,
)

SUMMARY_TOOL = PORTFOLIO_SUMMARY.name
MARKET_TOOL = MARKET_DATA.name
RISK_TOOL = PORTFOLIO_RISK.name
SEARCH_TOOL = "search_earnings_reports"
TOOL_NAMES = (SUMMARY_TOOL, MARKET_TOOL, RISK_TOOL, SEARCH_TOOL)
# A reply cannot exceed 2 GB, so this many chunks limits each one to about 32 MB.
HOLDINGS_CHUNKS = 64

ERROR_MESSAGES = {
    "unknown_tool": "Error: there is no tool of that name.",
    "bad_arguments": "Error: the arguments must be a JSON object that gives the tool's argument as a string.",
}


@dataclass(frozen=True)
class Tool:
    """A lookup with one string argument.

    ``run`` takes the distinct arguments, in a column named ``argument``, and returns the result rows along
    with that column. A reply is split into at most ``pieces`` chunks, each built by a separate task.
    """

    name: str
    argument: str
    description: str
    run: Callable[[DataFrame], DataFrame]
    pieces: int = 1


def _from_function(
    function: TableFunction, run: Callable[[DataFrame], DataFrame], n_chunks: int = 1
) -> Tool:
    return Tool(
        function.name, function.argument.name, function.description, run, n_chunks
    )


def portfolio_tools(holdings: DataFrame, market: DataFrame) -> list[Tool]:
    """Build the holdings, quote and risk tools. They return the same rows as the SQL functions."""

    def get_summary(arguments: DataFrame) -> DataFrame:
        return portfolio.summary(
            holdings, arguments.toDF("client_id")
        ).withColumnRenamed("client_id", "argument")

    def get_quotes(arguments: DataFrame) -> DataFrame:
        return portfolio.quotes(market, arguments.toDF("ticker")).withColumn(
            "argument", col("ticker")
        )

    def calculate_risk(arguments: DataFrame) -> DataFrame:
        return portfolio.risk(
            holdings, market, arguments.toDF("client_id")
        ).withColumnRenamed("client_id", "argument")

    return [
        _from_function(PORTFOLIO_SUMMARY, get_summary, HOLDINGS_CHUNKS),
        _from_function(MARKET_DATA, get_quotes),
        _from_function(PORTFOLIO_RISK, calculate_risk),
    ]


def search_tool(reports: DataFrame, k: int = 2) -> Tool:
    """Build the tool that finds the top ``k`` earnings reports for a query."""

    def search(arguments: DataFrame) -> DataFrame:
        hits = search_reports(arguments.toDF("query_text"), reports, k)
        return hits.selectExpr(
            "query_text AS argument", "hit_rank", *REPORT_COLUMNS, "score"
        )

    return Tool(
        SEARCH_TOOL,
        "query",
        "Finds the earnings reports whose text best matches a query.",
        search,
    )


def standard_tools(
    holdings: DataFrame, market: DataFrame, reports: DataFrame
) -> list[Tool]:
    """Build the three portfolio tools and the search tool."""
    return [*portfolio_tools(holdings, market), search_tool(reports)]


def validate_calls(calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Validate each call's ``tool_name`` and ``arguments``, adding ``status`` and, if ``ok``, the ``argument``."""
    argument_keys = map_from_arrays(
        strings(tool.name for tool in tools), strings(tool.argument for tool in tools)
    )
    key = try_element_at(argument_keys, "tool_name")
    status = (
        when(key.isNull(), "unknown_tool")
        .when(col("argument").isNull(), "bad_arguments")
        .otherwise("ok")
    )
    return calls.withColumn(
        "argument", get_json_string(col("arguments"), key)
    ).withColumn("status", status)


def audit_calls(validated_calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Count total and invalid calls for every tool, and for every unknown tool name that was called."""
    known_tools = pa.Table.from_pylist(
        [{"tool_name": tool.name, "description": tool.description} for tool in tools]
    )
    usage = validated_calls.groupBy("tool_name").agg(
        count("*").alias("calls"), count("argument").alias("usable")
    )
    return usage.join(
        validated_calls.sparkSession.createDataFrame(known_tools), "tool_name", "full"
    ).select(
        "tool_name",
        col("description").isNotNull().alias("callable"),
        "description",
        coalesce_zero("calls").alias("calls"),
        coalesce_zero(col("calls") - col("usable")).alias("bad_calls"),
    )


def execute_calls(validated_calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Add each validated call's reply: ``content`` (a JSON array of rows or an error message) and ``result_rows``.

    Each distinct argument is looked up once, regardless of how many calls use it. ``validated_calls`` is
    scanned once per tool, so it should come from a materialized table.
    """
    grouped_chunks = build_result_chunks(validated_calls, tools).groupBy(
        "tool_name", "argument"
    )
    replies = grouped_chunks.agg(
        F.sum("n_rows").alias("n_rows"), _concat_chunks().alias("rows")
    )
    return lookup_join(
        validated_calls, replies, ["tool_name", "argument"], "left"
    ).select(
        *validated_calls.columns,
        when(col("status") == "ok", coalesce_zero("n_rows")).alias("result_rows"),
        _format_reply_content(col("rows")).alias("content"),
    )


def reply_pieces(validated_calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Return the replies of ``execute_calls`` as one row per chunk; ``piece`` is null for a call with no chunks."""
    return lookup_join(
        validated_calls,
        build_result_chunks(validated_calls, tools),
        ["tool_name", "argument"],
        "left",
    )


def assemble_reply() -> Column:
    """Return an aggregate expression that builds a call's reply from its chunks. ``status`` must be a grouping key."""
    return _format_reply_content(_concat_chunks())


def _concat_chunks() -> Column:
    return array_join(collect_in_order("piece", ["piece_no"]), ",")


def _format_reply_content(rows: Column) -> Column:
    errors = (
        when(col("status") == status, message)
        for status, message in ERROR_MESSAGES.items()
    )
    return coalesce(*errors, concat_ws("", lit("["), rows, lit("]")))


def build_result_chunks(validated_calls: DataFrame, tools: Sequence[Tool]) -> DataFrame:
    """Serialize results per tool and argument as JSON, hash-partitioned into chunks so replies are deterministic."""

    def run_tool(tool: Tool) -> DataFrame:
        result = tool.run(
            validated_calls.filter(col("tool_name") == tool.name)
            .select("argument")
            .dropna()
            .distinct()
        )
        row_json = to_json(
            struct(*result.drop("argument").columns), {"ignoreNullFields": "false"}
        )
        chunk_id = pmod(F.hash("row"), lit(tool.pieces)).alias("piece_no")
        return result.withColumn("row", row_json).select(
            lit(tool.name).alias("tool_name"), "argument", chunk_id, "row"
        )

    empty_df = validated_calls.selectExpr(
        "tool_name", "argument", "0 AS piece_no", "'' AS row"
    ).limit(0)
    rows_by_chunk = reduce(
        DataFrame.unionByName, map(run_tool, tools), empty_df
    ).groupBy("tool_name", "argument", "piece_no")
    chunk = array_join(sort_array(collect_list("row")), ",")
    return rows_by_chunk.agg(count("*").alias("n_rows"), chunk.alias("piece"))
