"""Queries that analyze logged conversations or run the agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    get_json_object,
    row_number,
    size,
    when,
)

from foliotrace.functions.payloads import get_json_string
from foliotrace.jobs import agent, tracking
from foliotrace.jobs.portfolio_store import DATASETS
from foliotrace.models.calls import ChatModel
from foliotrace.models.offline import HoldingsCounter, rate_named_clients
from foliotrace.operators import conversations, runs, tools
from foliotrace.sources.tables import read_table, read_tables
from foliotrace.sources.workspace import materialize, create_scratch_dir


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_steps")


def _portfolio_agent(
    spark: SparkSession, data_dir: str, model: ChatModel
) -> agent.Agent:
    holdings, market = read_tables(spark, data_dir, "portfolio_holdings", "market_data")
    return agent.Agent(model, tools.portfolio_tools(holdings, market))


def flatten_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each conversation's generated messages into one ordered sequence."""
    return conversations.flatten_updates(_read_steps(spark, data_dir))


def prepare_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each conversation's model input from the system prompt and the input history."""
    return conversations.prepare_prompts(_read_steps(spark, data_dir))


def conversation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each conversation continues to tool execution or ends."""
    return conversations.conversation_status(_read_steps(spark, data_dir))


def execute_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the pending tool calls across all conversations and tools, returning one reply per call."""
    available_tools = tools.standard_tools(*read_tables(spark, data_dir, *DATASETS))
    calls = materialize(
        tools.validate_calls(
            conversations.pending_calls(_read_steps(spark, data_dir)), available_tools
        ),
        "calls",
    )
    return tools.execute_calls(calls, available_tools).drop("arguments", "argument")


def tool_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the model's tool calls against the available tools, reporting unknown tools and invalid arguments."""
    available_tools = tools.standard_tools(*read_tables(spark, data_dir, *DATASETS))
    calls = conversations.extract_tool_calls(_read_steps(spark, data_dir))
    return tools.audit_calls(
        tools.validate_calls(calls, available_tools), available_tools
    )


def final_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's final answer with a short preview."""
    return conversations.final_answers(_read_steps(spark, data_dir))


def tool_call_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tool call with its reply and latency, including unanswered calls."""
    return conversations.match_tool_call_replies(_read_steps(spark, data_dir))


def answer_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent on every evaluation question using the offline ``HoldingsCounter`` model.

    A failed model call fails the query, so the result contains no error rows.
    """
    holdings_agent = _portfolio_agent(spark, data_dir, HoldingsCounter())
    cases = read_table(spark, data_dir, "eval_cases")
    return agent.answer_cases(
        cases, holdings_agent, create_scratch_dir(spark, "agent")
    ).drop("error")


def answer_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent to rate the risk of the clients named in each input history, and return the new messages."""
    histories = conversations.prepare_prompts(
        _read_steps(spark, data_dir), ""
    ).selectExpr("conv_id", "prompt AS messages")
    risk_agent = _portfolio_agent(spark, data_dir, rate_named_clients)
    messages = agent.run_conversations(
        histories, risk_agent, create_scratch_dir(spark, "agent")
    ).messages()
    return messages.select(
        col("conv_id").cast("bigint"),
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "call_no"))
        .alias("seq"),
        "role",
        get_json_string(
            coalesce("arguments", get("tool_calls.arguments", 0)), "client_id"
        ).alias("client_id"),
        when(
            col("role") == "tool", get_json_object("content", "$[0].risk_level")
        ).alias("risk_level"),
        when(size("tool_calls") == 0, col("content")).alias("answer"),
    )


def trace_scenario_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every scenario through the same agent under a new run, recording its trace and spans."""
    holdings_agent = _portfolio_agent(spark, data_dir, HoldingsCounter())
    scenarios = runs.with_param_map(read_table(spark, data_dir, "agent_runs"))
    return tracking.run_scenarios(
        scenarios, holdings_agent, create_scratch_dir(spark, "scenarios")
    )
