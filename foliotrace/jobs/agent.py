"""Batch execution of a tool-calling agent over a table of conversations.

All active conversations advance in lockstep. In each step the model generates one message per conversation,
and the new tool calls are then executed as joins. Both results are committed before the next step, so an
executor failure or a restart never repeats a committed model call.

A tool reply can be large and shared by thousands of conversations, such as the holdings of a house account. Replies
are therefore built and stored in chunks, once per step and distinct call, and reassembled only for the model.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    java_method,
    lit,
    max_by,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliotrace.functions.columns import collect_in_order, fingerprint, coalesce_array
from foliotrace.functions.text import coalesce_text
from foliotrace.functions.times import add_millis
from foliotrace.models.calls import ChatModel, Message, map_with_error_capture
from foliotrace.operators.conversations import SYSTEM_PROMPT
from foliotrace.operators.skew import (
    lookup_exploded,
    lookup_join,
    num_partitions_for_calls,
)
from foliotrace.operators.tools import (
    ERROR_MESSAGES,
    Tool,
    validate_calls,
    reply_pieces,
    assemble_reply,
)
from foliotrace.sources.commits import CommitTable
from foliotrace.sources.schemas import TOOL_CALLS
from foliotrace.sources.workspace import estimate_size_bytes

HISTORY_TYPE = "ARRAY<STRUCT<role: STRING, content: STRING>>"
TURN_SCHEMA = (
    f"conv_id STRING, turn INT, step STRING, history {HISTORY_TYPE}, content STRING, tool_calls {TOOL_CALLS}, "
    "error STRING, tokens BIGINT, started_at TIMESTAMP, duration_ms BIGINT"
)
PIECE_SCHEMA = "reply_id STRING, status STRING, piece_no INT, piece STRING, started_at TIMESTAMP, duration_ms BIGINT"


class ModelCallsFailed(RuntimeError):
    """Raised when model calls fail. All other conversations are committed, and a rerun retries only the failed ones."""


@dataclass(frozen=True)
class Agent:
    """A chat model and its tools. A non-empty system prompt is prepended to every model call and is never stored.

    Each task processes about ``batch_size`` conversations or ``batch_bytes`` of stored messages, whichever is less,
    with up to ``threads`` concurrent model calls. With ``keep_failures``, failed calls are returned instead of raised.
    """

    model: ChatModel
    tools: Sequence[Tool]
    system_prompt: str = SYSTEM_PROMPT
    max_turns: int = 10
    batch_size: int = 2_000
    batch_bytes: int = 16 << 20
    threads: int = 1
    keep_failures: bool = False


class Transcript:
    """Persisted messages for a set of conversations.

    ``turns`` has one row per model call, with the input ``history`` on the first turn only. ``pieces`` holds the
    tool reply chunks. Both tables have one commit per step, named ``<run>-<number>``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.turns = CommitTable(spark, f"{path}/turns", TURN_SCHEMA)
        self.pieces = CommitTable(spark, f"{path}/pieces", PIECE_SCHEMA)

    def written(self) -> DataFrame:
        """Return all successful model turns plus failures from the latest run, which retried all earlier failures."""
        latest_run_ids = [
            commit.token.partition("-")[0] for commit in self.turns.commits()[-1:]
        ]
        return self.turns.read().where(
            col("error").isNull() | substring_index("step", "-", 1).isin(latest_run_ids)
        )

    def answers(self) -> DataFrame:
        """Return each conversation's last model message and usage counts.

        ``finished`` is false if the turn limit or an error stopped the conversation.
        """
        n_calls = F.sum(size("tool_calls"))
        return (
            self.written()
            .groupBy("conv_id")
            .agg(
                coalesce_text(max_by("content", "turn")).alias("answer"),
                F.max("turn").alias("model_turns"),
                n_calls.cast("int").alias("tool_calls"),
                (F.max("turn") + n_calls).cast("int").alias("new_messages"),
                ((F.min(size("tool_calls")) == 0) & F.max("error").isNull()).alias(
                    "finished"
                ),
                F.max("error").alias("error"),
            )
        )

    def tool_exchanges(self) -> DataFrame:
        """Return every tool call, keyed by ``conv_id``, ``turn`` and ``call_no``, with its full reply as ``content``.

        Calls are executed in batches, so ``started_at`` and ``duration_ms`` describe the step's entire batch.
        """
        replies = self.pieces.read().groupBy("reply_id", "status", "started_at")
        replies = replies.agg(
            F.max("duration_ms").alias("duration_ms"), assemble_reply().alias("content")
        )
        return lookup_exploded(
            _explode_tool_calls(self.written()), replies, ["reply_id"]
        )

    def messages(self) -> DataFrame:
        """Return all new messages in full. Each turn has the model message at ``call_no`` 0, then the tool replies."""
        common_cols = ("conv_id", "turn", "started_at", "duration_ms", "content")
        assistant_df = self.written().selectExpr(
            *common_cols, "0 AS call_no", "'assistant' AS role", "tool_calls"
        )
        tool_df = self.tool_exchanges().selectExpr(
            *common_cols, "call_no", "'tool' AS role", "tool_call_id", "arguments"
        )
        return assistant_df.unionByName(tool_df, allowMissingColumns=True)

    def steps(self) -> DataFrame:
        """Return the new messages in the step log format used by the conversation operators."""
        is_reply = col("call_no") > 0
        step_no = (2 * col("turn") - 1 + is_reply.cast("int")).alias("step_no")
        node = when(is_reply, "tools").otherwise("agent").alias("node")
        message = struct("role", "content", "tool_calls", "tool_call_id")
        steps = self.messages().groupBy("conv_id", step_no, node)
        return steps.agg(
            F.max(add_millis("started_at", col("duration_ms"))).alias("emitted_at"),
            collect_in_order(message, ["call_no"]).alias("messages"),
        )


def run_conversations(
    conversations: DataFrame, agent: Agent, work_dir: str
) -> Transcript:
    """Run the agent loop on ``(conv_id, messages)`` until no tool calls are pending or ``max_turns`` is reached.

    Only the role and content of input messages are used. An exception in a model call stops only that
    conversation. If any calls fail, ``ModelCallsFailed`` is raised after the other conversations complete.
    Rerunning the same conversations in the same ``work_dir`` resumes each from where it stopped or failed, so
    use a separate directory for each agent.
    """
    history = transform(
        coalesce_array("messages"),
        lambda message: struct(message["role"], message["content"]),
    )
    initial_df = conversations.select(
        col("conv_id").cast("string"), history.cast(HISTORY_TYPE).alias("history")
    )
    n_active, checksum = initial_df.agg(
        count("*"), F.hex(bit_xor(xxhash64("conv_id", "history")))
    ).first()
    transcript = Transcript(
        conversations.sparkSession, f"{work_dir}/conversations-{n_active}-{checksum}"
    )
    is_active = (size("tool_calls") > 0) & (col("turn") < agent.max_turns)

    # The context holds all turns of the active conversations. Those with no turns yet use their history as turn 0.
    context = initial_df.withColumn("turn", lit(0)).to(transcript.turns.schema)
    if transcript.turns.commits():
        _execute_tool_calls(
            transcript, transcript.turns.commits()[-1].token, agent, is_active
        )
        stored_turns = transcript.turns.read().where(col("error").isNull())
        context = context.join(stored_turns, "conv_id", "left_anti")
        context = context.unionByName(
            stored_turns.join(stored_turns.where(~is_active), "conv_id", "left_anti")
        )
        n_active = context.where(col("turn") <= 1).count()

    run_id, n_failed = uuid.uuid4().hex, 0
    while n_active:
        step = f"{run_id}-{len(transcript.turns.commits()) + 1}"
        is_first_step = not transcript.turns.commits()
        step_turns = transcript.turns.append(
            _run_model_step(context, n_active, transcript, agent, step), step
        )
        n_active, n_step_failures = _execute_tool_calls(
            transcript, step, agent, is_active
        )
        n_failed += n_step_failures
        context = step_turns.where(is_active)
        if not is_first_step:
            context = transcript.written().join(
                context.select("conv_id"), "conv_id", "left_semi"
            )
    if n_failed and not agent.keep_failures:
        (error,) = transcript.written().agg(F.min("error")).first()
        raise ModelCallsFailed(
            f"{n_failed} model calls failed, one with: {error}. Run the job again to retry them."
        )
    return transcript


def question_id(question: Column | str) -> Column:
    """Hash the question text to derive its ``conv_id``."""
    return sha2(coalesce_text(question), 256)


def run_questions(
    df: DataFrame, question_col: str, agent: Agent, work_dir: str
) -> Transcript:
    """Run the agent once per distinct question in ``question_col``. Null questions are treated as empty."""
    messages = array(struct(lit("user").alias("role"), col("text").alias("content")))
    questions = df.select(coalesce_text(question_col).alias("text")).distinct()
    conversations = questions.select(
        question_id("text").alias("conv_id"), messages.alias("messages")
    )
    return run_conversations(conversations, agent, work_dir)


def join_cases_to_conversations(
    cases: DataFrame, conversation_results: DataFrame
) -> DataFrame:
    """``case_id`` beside the row of the conversation in which ``run_questions`` answered its ``inputs.query``."""
    case_keys = cases.select("case_id", question_id("inputs.query").alias("conv_id"))
    return lookup_join(case_keys, conversation_results, ["conv_id"]).drop("conv_id")


def answer_cases(cases: DataFrame, agent: Agent, work_dir: str) -> DataFrame:
    """``case_id`` with the columns of ``Transcript.answers`` for each case's ``inputs.query``."""
    return join_cases_to_conversations(
        cases, run_questions(cases, "inputs.query", agent, work_dir).answers()
    )


def reply_id(call: Column) -> Column:
    """Compute the reply's join key for a tool call in a ``turns`` row. Identical calls within a step share a key."""
    return fingerprint(
        "step", call["name"].alias("name"), call["arguments"].alias("arguments")
    )


def _explode_tool_calls(turns: DataFrame) -> DataFrame:
    call = col("call")
    return turns.select(
        "conv_id", "turn", "step", posexplode("tool_calls").alias("position", "call")
    ).select(
        "conv_id",
        "turn",
        (col("position") + 1).alias("call_no"),
        call["id"].alias("tool_call_id"),
        call["name"].alias("tool_name"),
        call["arguments"].alias("arguments"),
        reply_id(call).alias("reply_id"),
    )


def _execute_tool_calls(
    transcript: Transcript, step: str, agent: Agent, is_active: Column
) -> tuple[int, int]:
    """Execute a step's tool calls and commit the replies, unless they are already committed.

    Return the number of active conversations and the number of failed model calls.
    """
    turns = transcript.turns.rows_of(step)
    usage_exprs = (
        bool_or(array_contains("tool_calls.name", tool.name)) for tool in agent.tools
    )
    count_exprs = (count_if(is_active), count("error"), F.sum(size("tool_calls")))
    n_active, n_failed, n_calls, *usage_flags = turns.agg(
        *count_exprs, *usage_exprs
    ).first()
    if n_calls and transcript.pieces.rows_of(step) is None:
        started_at = lit(datetime.now(timezone.utc))
        calls = validate_calls(
            _explode_tool_calls(turns)
            .select("reply_id", "tool_name", "arguments")
            .distinct(),
            agent.tools,
        )
        chunks = reply_pieces(
            calls, [tool for tool, is_used in zip(agent.tools, usage_flags) if is_used]
        )
        now_ms = java_method(lit("java.lang.System"), lit("currentTimeMillis")).cast(
            "bigint"
        )
        elapsed_ms = greatest(now_ms - unix_millis(started_at), lit(0))
        transcript.pieces.append(
            chunks.withColumns({"started_at": started_at, "duration_ms": elapsed_ms}),
            step,
        )
    return n_active, n_failed


def _reassemble_replies(chunks: list[dict]) -> dict[str, str]:
    """Reassemble chunks into replies keyed by ``reply_id``. This is the Python equivalent of ``assemble_reply``."""
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["reply_id"], chunk["piece_no"] or 0)
    )
    return {
        reply_key: ERROR_MESSAGES.get(status)
        or f"[{','.join(chunk['piece'] or '' for chunk in reply_chunks)}]"
        for (reply_key, status), reply_chunks in groupby(
            sorted_chunks, itemgetter("reply_id", "status")
        )
    }


def _build_prompt(
    system_prompt: str, turns: list[dict], replies: dict[str, str]
) -> list[Message]:
    """Build the model input: the system prompt, the history, then each assistant message and its tool replies."""
    messages = [{"role": "system", "content": system_prompt}] if system_prompt else []
    messages += turns[0]["history"]
    for turn in filter(itemgetter("tool_calls"), turns):
        messages.append(
            {
                "role": "assistant",
                "content": turn["content"],
                "tool_calls": turn["tool_calls"],
            }
        )
        for call, reply_key in zip(turn["tool_calls"], turn["reply_ids"]):
            messages.append(
                {
                    "role": "tool",
                    "content": replies[reply_key],
                    "tool_call_id": call["id"],
                }
            )
    return messages


def _validate_message(message: Message) -> Message:
    """Validate a model message and keep only the stored fields. A malformed message fails its call, not the batch."""
    calls = [
        {name: call.get(name) for name in ("id", "name", "arguments")}
        for call in message.get("tool_calls") or ()
    ]
    texts = [
        message.get("content"),
        *(value for call in calls for value in call.values()),
    ]
    if not all(text is None or isinstance(text, str) for text in texts):
        raise TypeError(
            "a message's content and its calls' ids, names and arguments must be text"
        )
    tokens = message.get("tokens")
    return {
        "content": message.get("content"),
        "tool_calls": calls,
        "tokens": None if tokens is None else int(tokens),
    }


def _run_model_step(
    context: DataFrame, n_active: int, transcript: Transcript, agent: Agent, step: str
) -> DataFrame:
    """Generate the next model message for each conversation in ``context``."""
    model = agent.model
    system_prompt = agent.system_prompt
    threads = agent.threads
    tool_specs = [
        {"name": t.name, "argument": t.argument, "description": t.description}
        for t in agent.tools
    ]
    schema = StructType.fromDDL(TURN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def generate_messages(batch: pa.Table, chunks: list[dict]) -> pa.Table:
        replies = _reassemble_replies(chunks)
        rows = sorted(batch.to_pylist(), key=itemgetter("conv_id", "turn"))
        conversations = [
            list(turns) for _, turns in groupby(rows, itemgetter("conv_id"))
        ]
        prompts = (
            _build_prompt(system_prompt, turns, replies) for turns in conversations
        )
        outcomes = map_with_error_capture(
            lambda prompt: _validate_message(model(prompt, tool_specs)),
            prompts,
            threads,
        )
        messages = [
            {
                "conv_id": last_turn["conv_id"],
                "turn": last_turn["turn"] + 1,
                "step": step,
            }
            | {"history": None if last_turn["turn"] else last_turn["history"]}
            | outcome._asdict()
            | (outcome.result or {"tool_calls": []})
            for (*_, last_turn), outcome in zip(conversations, outcomes)
        ]
        return pa.Table.from_pylist(messages, arrow_schema)

    chunks = transcript.pieces.read()
    n_by_size = math.ceil(
        (estimate_size_bytes(chunks) + estimate_size_bytes(transcript.turns.read()))
        / agent.batch_bytes
    )
    n_batches = max(
        num_partitions_for_calls(context, n_active, agent.batch_size),
        min(n_by_size, n_active),
    )
    batched = context.select(
        *("conv_id", "turn", "history", "content", "tool_calls"),
        transform("tool_calls", reply_id).alias("reply_ids"),
        pmod(F.hash("conv_id"), lit(n_batches)).alias("batch"),
    )
    # Use one partition per batch: the rows are small, but model call latency far exceeds the cost of reading them.
    batches = batched.repartitionById(n_batches, "batch").groupBy("batch")
    if not transcript.pieces.commits():
        return batches.applyInArrow(lambda batch: generate_messages(batch, []), schema)

    reply_keys = batched.select(
        col("batch").alias("reply_batch"), explode("reply_ids").alias("reply_id")
    ).distinct()
    batch_chunks = lookup_exploded(
        reply_keys, chunks.drop("started_at", "duration_ms"), ["reply_id"]
    )
    cogrouped = batches.cogroup(
        batch_chunks.repartitionById(n_batches, "reply_batch").groupBy("reply_batch")
    )
    return cogrouped.applyInArrow(
        lambda batch, chunk_table: generate_messages(batch, chunk_table.to_pylist()),
        schema,
    )
