"""Transformations for conversations, which are logged as numbered steps that each contain a list of messages.

The ``input`` step holds the history sent by the caller; all other steps hold messages generated by the assistant
and its tools. Steps may be duplicated, late or missing, so ``step_no`` is the only reliable ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from foliotrace.functions.columns import size_or_zero, coalesce_array, coalesce_zero
from foliotrace.functions.text import preview, coalesce_text
from foliotrace.functions.times import millis_between
from foliotrace.operators.running import with_running_values

INPUT_NODE = "input"
SYSTEM_PROMPT = "You are a careful portfolio analyst."


def is_generated() -> Column:
    """Return whether the step was generated during the conversation rather than sent by the caller."""
    return col("node") != INPUT_NODE


def _last_message() -> Column:
    return try_element_at("messages", lit(-1))


def _step_if_not_empty() -> Column:
    return when(size_or_zero("messages") > 0, col("step_no"))


def explode_messages(steps: DataFrame) -> DataFrame:
    """Return one row per message, with a 1-based ``message_no`` and the step's other columns. Supports streaming."""
    step_cols = [name for name in steps.columns if name != "messages"]
    return steps.select(
        *step_cols, posexplode("messages").alias("position", "message")
    ).select(
        *step_cols,
        (col("position") + 1).alias("message_no"),
        "message.role",
        "message.content",
        "message.tool_call_id",
        size_or_zero("message.tool_calls").alias("n_tool_calls"),
    )


def flatten_updates(steps: DataFrame) -> DataFrame:
    """Return one row per generated message, numbered consecutively by ``seq`` within each conversation."""
    steps_with_counts = with_running_values(
        steps.filter(is_generated()).select(
            "conv_id",
            "step_no",
            "node",
            "messages",
            size_or_zero("messages").alias("n"),
        ),
        ["conv_id"],
        ["step_no"],
        sums={"so_far": col("n")},
        distinct=True,
    )
    return explode_messages(steps_with_counts).selectExpr(
        "conv_id",
        "CAST(so_far - n + message_no AS INT) AS seq",
        "step_no",
        "node",
        "role",
        "content",
        "tool_call_id",
        "n_tool_calls",
    )


def prepare_prompts(steps: DataFrame, system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """Build each conversation's model input: the system prompt, if non-empty, then the history as role and content."""

    def build_message(role: Column, content: Column) -> Column:
        return struct(role.alias("role"), content.alias("content"))

    messages = transform(
        coalesce_array("messages"),
        lambda message: build_message(message["role"], message["content"]),
    )
    history = flatten(
        sort_array(collect_set(struct("step_no", messages.alias("entries"))))["entries"]
    )
    prompt = (
        concat(array(build_message(lit("system"), lit(system_prompt))), history)
        if system_prompt
        else history
    )
    prompts = (
        steps.filter(~is_generated()).groupBy("conv_id").agg(prompt.alias("prompt"))
    )
    return prompts.select("conv_id", size("prompt").alias("n_messages"), "prompt")


def conversation_status(steps: DataFrame) -> DataFrame:
    """Summarize each conversation. ``route`` is ``continue`` if its last message calls tools, otherwise ``end``."""
    last_message = _last_message()
    step_summaries = steps.select(
        "conv_id",
        _step_if_not_empty().alias("step_no"),
        size_or_zero("messages").alias("n"),
        last_message["role"].alias("role"),
        size_or_zero(last_message["tool_calls"]).alias("calls"),
    )
    status = (
        step_summaries.distinct()
        .groupBy("conv_id")
        .agg(
            F.sum("n").cast("int").alias("n_messages"),
            max_by("role", "step_no").alias("last_role"),
            coalesce_zero(max_by("calls", "step_no")).alias("pending_calls"),
        )
    )
    return status.withColumn(
        "route", when(col("pending_calls") > 0, "continue").otherwise("end")
    )


def pending_calls(steps: DataFrame) -> DataFrame:
    """Return the tool calls in each conversation's last message, which are still awaiting a reply."""
    last_calls = steps.groupBy("conv_id").agg(
        max_by(_last_message()["tool_calls"], _step_if_not_empty()).alias("calls")
    )
    return last_calls.select(
        "conv_id", posexplode("calls").alias("position", "call")
    ).selectExpr(
        "conv_id",
        "position + 1 AS call_no",
        "call.id AS tool_call_id",
        "call.name AS tool_name",
        "call.arguments",
    )


def extract_tool_calls(steps: DataFrame) -> DataFrame:
    """Return ``(tool_name, arguments)`` for every tool call the model made, with or without a reply."""
    tool_calls = steps.filter(is_generated()).select(
        "conv_id",
        "step_no",
        posexplode(flatten(array_compact("messages.tool_calls"))).alias(
            "position", "call"
        ),
    )
    return tool_calls.distinct().selectExpr("call.name AS tool_name", "call.arguments")


def final_answers(steps: DataFrame, preview_length: int = 200) -> DataFrame:
    """Return the content of each conversation's last generated message, or an empty string, with a preview."""
    content = max_by(
        _last_message()["content"], when(is_generated(), _step_if_not_empty())
    )
    answers = steps.groupBy("conv_id").agg(coalesce_text(content).alias("answer"))
    return answers.withColumn("preview", preview(col("answer"), preview_length))


def match_tool_call_replies(steps: DataFrame) -> DataFrame:
    """Match each tool call to the first reply with the same id in a later step, and compute the wait time.

    The reply columns and ``wait_ms`` are null for unmatched calls. Ids can be reused, so joining on them would be
    many-to-many. Instead, calls and replies are scanned together in reverse order, and each call takes the most
    recently seen reply.
    """
    generated_steps = steps.filter(is_generated()).withColumn(
        "step_order", -col("step_no")
    )
    messages = generated_steps.select(
        "*", posexplode("messages").alias("position", "message")
    )
    message = col("message")

    def build_event(
        call_id: Column, call_no: Column, tool_name: Column, reply: Column
    ) -> Column:
        return struct(
            call_id.alias("tool_call_id"),
            call_no.alias("call_no"),
            tool_name.alias("tool_name"),
            reply.alias("reply"),
        )

    null = lit(None)
    tool_calls = coalesce_array(message["tool_calls"])
    call_events = transform(
        tool_calls, lambda call, i: build_event(call["id"], i + 1, call["name"], null)
    )
    reply_event = build_event(
        message["tool_call_id"],
        null,
        null,
        struct("step_no", "emitted_at", "message.content"),
    )
    is_reply = (message["role"] == "tool") & message["tool_call_id"].isNotNull()
    events = messages.select(
        "conv_id",
        "step_no",
        "step_order",
        "emitted_at",
        (-col("position")).alias("message_order"),
        inline(
            when(is_reply, concat(call_events, array(reply_event))).otherwise(
                call_events
            )
        ),
    )
    events_with_replies = with_running_values(
        events.withColumn("is_reply", col("reply").isNotNull()),
        ["conv_id", "tool_call_id"],
        ["step_order", "is_reply", "message_order", "call_no"],
        previous={"answer": col("reply")},
        distinct=True,
        sample_from=generated_steps,
    )
    return events_with_replies.filter(~col("is_reply")).select(
        "conv_id",
        "step_no",
        (1 - col("message_order")).alias("message_no"),
        "call_no",
        "tool_call_id",
        "tool_name",
        col("answer.step_no").alias("reply_step_no"),
        col("answer.content").alias("reply_content"),
        millis_between("emitted_at", "answer.emitted_at").alias("wait_ms"),
    )
