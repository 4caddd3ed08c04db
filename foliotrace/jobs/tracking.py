"""Run questions through the agent and persist the resulting runs, traces and spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    current_timestamp,
    expr,
    first,
    flatten,
    format_string,
    get_json_object,
    lit,
    max_by,
    md5,
    posexplode,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from foliotrace.functions.columns import collect_in_order
from foliotrace.functions.text import safe_folder_name, coalesce_text
from foliotrace.jobs.agent import (
    PIECE_SCHEMA,
    Agent,
    Transcript,
    question_id,
    reply_id,
    run_questions,
)
from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.models.calls import model_name
from foliotrace.operators.runs import param, scenario_runs, scenario_summary
from foliotrace.operators.skew import lookup_join
from foliotrace.operators.spans import LLM, TOOL, is_type
from foliotrace.operators.tools import assemble_reply
from foliotrace.sources import schemas
from foliotrace.sources.commits import KeyedLog, replace_table

RUN_SCHEMA = "run_id STRING, experiment STRING, run_name STRING, start_time TIMESTAMP, params MAP<STRING, STRING>"
# Tool messages reference their reply by id instead of storing its content.
PROMPT_TYPE = (
    f"ARRAY<STRUCT<role: STRING, content: STRING, tool_calls: {schemas.TOOL_CALLS}, tool_call_id: STRING, "
    "reply_id: STRING>>"
)
SPAN_SCHEMA = f"{schemas.SPANS}, timing STRING, copy_of STRING, prompt {PROMPT_TYPE}, reply_id STRING"


class RunStore:
    """Storage for named runs and their parameters, partitioned by experiment."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = KeyedLog(
            spark,
            path,
            f"{RUN_SCHEMA}, folder STRING",
            ["run_id"],
            partition_by=["folder"],
        )

    def record(self, runs: DataFrame) -> None:
        """Append the runs that are not stored yet. ``params`` must be a map column."""
        self._log.append_new(
            runs.withColumn("folder", safe_folder_name(col("experiment")))
        )

    def unrecorded(self, runs: DataFrame) -> DataFrame:
        """Return the rows whose ``run_id`` is not stored yet."""
        return self._log.unseen(runs)

    def read(self, experiment: str | None = None) -> DataFrame:
        """Read all runs, or only those of ``experiment`` using partition pruning."""
        runs = self._log.read()
        if experiment is not None:
            runs = runs.filter(col("folder") == safe_folder_name(lit(experiment)))
        return runs.drop("folder")


class SpanStore:
    """Storage for spans. Tool replies of any size are stored once and joined back on read.

    In addition to the standard columns, ``timing`` is ``call`` if the span was timed individually, or ``batch`` if
    it carries the timing of the Spark job that processed its batch. ``copy_of`` identifies the original trace when
    an answer to the same question is reused; only the original has token counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Keyed by trace and by reply, because all rows of a trace or reply are committed together.
        self._spans = KeyedLog(spark, f"{path}/spans", SPAN_SCHEMA, ["trace_id"])
        self.reply_pieces = KeyedLog(
            spark, f"{path}/replies", PIECE_SCHEMA, ["reply_id"]
        )

    def record(self, requests: DataFrame, transcript: Transcript, model: str) -> None:
        """Append spans for the requests that have none stored yet."""
        self.reply_pieces.append(self.reply_pieces.unseen(transcript.pieces.read()))
        self._spans.append(_spans(self._spans.unseen(requests), transcript, model))

    def outline(self) -> DataFrame:
        """Read spans without ``inputs`` and ``outputs``, which is cheaper for counts and timings."""
        return self._spans.read().drop("inputs", "outputs", "prompt", "reply_id")

    def read(self) -> DataFrame:
        """Read spans with their full tool outputs and model inputs, excluding the system prompt."""
        spans = self._spans.read()
        join_keys = ["trace_id", "span_id"]
        replies = (
            self.reply_pieces.read()
            .groupBy("reply_id", "status")
            .agg(assemble_reply().alias("reply"))
        )
        replies = replies.select("reply_id", "reply")
        messages = spans.select(*join_keys, posexplode("prompt")).select(
            *join_keys, "pos", "col.*"
        )
        message = struct(
            "role",
            coalesce("reply", "content").alias("content"),
            "tool_calls",
            "tool_call_id",
        )
        prompts = lookup_join(messages, replies, ["reply_id"], "left").groupBy(
            *join_keys
        )
        prompts = prompts.agg(to_json(collect_in_order(message, ["pos"])).alias("read"))
        io_cols = {
            "inputs": coalesce("read", to_json("prompt"), "inputs"),
            "outputs": coalesce("reply", "outputs"),
        }
        joined = lookup_join(
            spans.join(prompts, join_keys, "left"), replies, ["reply_id"], "left"
        ).withColumns(io_cols)
        return joined.select(*spans.drop("prompt", "reply_id").columns)


class TraceStore:
    """Storage for runs, traces and spans under one directory, in the schemas that the trace operators expect."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.runs = RunStore(spark, f"{path}/runs")
        self.traces = KeyedLog(spark, f"{path}/traces", schemas.TRACES, ["trace_id"])
        self.spans = SpanStore(spark, path)

    def trace(self, requests: DataFrame, agent: Agent) -> Transcript:
        """Run the agent on ``(trace_id, experiment, run_id, query, request_metadata)`` rows and record their traces.

        A trace has one span per model turn and per tool call. Existing traces are left unchanged. Rerunning the
        same requests resumes the previous attempt, while new trace ids get new answers even to repeated questions.
        """
        (checksum,) = requests.agg(F.hex(bit_xor(xxhash64("trace_id")))).first()
        transcript = run_questions(
            requests, "query", agent, f"{self.path}/transcripts/requests-{checksum}"
        )
        keyed_requests = requests.withColumn("conv_id", question_id("query"))
        run_concurrently(
            requests.sparkSession,
            lambda: self.spans.record(
                keyed_requests, transcript, model_name(agent.model)
            ),
            lambda: self.traces.append(
                _traces(self.traces.unseen(keyed_requests), transcript)
            ),
        )
        return transcript


def _traces(requests: DataFrame, transcript: Transcript) -> DataFrame:
    responses = transcript.written().groupBy("conv_id")
    responses = responses.agg(
        unix_millis(F.min("started_at")).alias("timestamp_ms"),
        coalesce_text(max_by("content", "turn")).alias("response"),
    )
    payloads = {"inputs": to_json(struct("query")), "request": lit(None).cast("string")}
    return lookup_join(requests, responses, ["conv_id"]).withColumns(payloads)


def _build_turn_prompt() -> Column:
    """Build the array of input messages for each model turn."""

    def to_message(
        role: Column,
        content: Column | None = None,
        calls: Column | None = None,
        *ids: Column,
    ) -> Column:
        return struct(role, *map(lit, (content, calls, *(ids or (None, None)))))

    history = transform(
        "history", lambda msg: to_message(msg["role"], msg["content"])
    ).cast(PROMPT_TYPE)
    assistant_msg = array(
        to_message(lit("assistant"), col("content"), col("tool_calls"))
    ).cast(PROMPT_TYPE)
    replies = transform(
        "tool_calls",
        lambda call: to_message(lit("tool"), None, None, call["id"], reply_id(call)),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("turn")
    prior_turns = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    exchanges = collect_list(concat(assistant_msg, replies.cast(PROMPT_TYPE))).over(
        prior_turns
    )
    return concat(first(history).over(conv_window), flatten(exchanges))


def _spans(requests: DataFrame, transcript: Transcript, model: str) -> DataFrame:
    common_cols = (
        "conv_id",
        "turn",
        col("started_at").alias("start_time"),
        "duration_ms",
    )
    model_calls = transcript.written().select(
        *common_cols,
        *map(
            expr,
            (
                "0 AS call_no",
                f"'{LLM}' AS span_type",
                "'call' AS timing",
                "error IS NULL AS ok",
                "tokens",
            ),
        ),
        lit(model).alias("span_name"),
        _build_turn_prompt().alias("prompt"),
        to_json(struct("content", "tool_calls", "error")).alias("outputs"),
    )
    tool_calls = transcript.tool_exchanges().select(
        *common_cols,
        *map(
            expr,
            (
                "call_no",
                f"'{TOOL}' AS span_type",
                "'batch' AS timing",
                "status = 'ok' AS ok",
                "reply_id",
            ),
        ),
        coalesce_text("tool_name").alias("span_name"),
        col("arguments").alias("inputs"),
    )

    def format_span_id(call_no: Column) -> Column:
        return format_string("%04d.%06d", "turn", call_no)

    originals = requests.groupBy("conv_id").agg(F.min("trace_id").alias("original"))
    calls = model_calls.unionByName(tool_calls, allowMissingColumns=True).join(
        originals, "conv_id"
    )
    spans = lookup_join(
        requests.select("conv_id", "trace_id", "run_id"), calls, ["conv_id"]
    )
    is_copy = col("trace_id") != col("original")
    return spans.withColumns(
        {
            "copy_of": when(is_copy, col("original")),
            "tokens": when(~is_copy, col("tokens")),
            "span_id": format_span_id(col("call_no")),
            "parent_span_id": when(is_type(TOOL), format_span_id(lit(0))),
            "status": when(col("ok"), "OK").otherwise("ERROR"),
            "exported_at": current_timestamp(),
        }
    )


def run_scenarios(scenarios: DataFrame, agent: Agent, store_dir: str) -> DataFrame:
    """Replay each scenario's query in a new run and return a report of all stored replays.

    ``scenarios`` are runs with a ``params`` map; those with both a ``query`` and a ``scenario`` are replayed.
    New ids are derived from the source run ids and runs are written last, so a restart finishes incomplete work
    without creating duplicates. Each experiment's four latest runs are written to ``<store_dir>/summary``.
    """
    store = TraceStore(scenarios.sparkSession, store_dir)
    replays = (
        scenario_runs(scenarios)
        .filter(param("query") != "")
        .select(
            md5(concat(lit("replay of "), "run_id")).alias("run_id"),
            md5(concat(lit("trace of "), "run_id")).alias("trace_id"),
            "experiment",
            "run_name",
            "scenario",
            param("query").alias("query"),
            to_json(struct(col("run_id").alias("source_run_id"))).alias(
                "request_metadata"
            ),
        )
    )
    pending = store.runs.unrecorded(replays)
    store.trace(pending, agent)
    start_times = store.traces.read().select(
        "trace_id", timestamp_millis("timestamp_ms").alias("start_time")
    )
    params = create_map(lit("query"), "query", lit("scenario"), "scenario")
    store.runs.record(
        pending.join(start_times, "trace_id").withColumn("params", params)
    )
    runs = store.runs.read()
    replace_table(scenario_summary(runs), f"{store_dir}/summary")

    span_counts = (
        count_if(is_type(kind)).cast("int").alias(f"{kind.lower()}_spans")
        for kind in (LLM, TOOL)
    )
    traces = store.traces.read().join(
        store.spans.outline().groupBy("trace_id").agg(*span_counts), "trace_id"
    )
    return runs.join(traces, "run_id").select(
        get_json_object("request_metadata", "$.source_run_id").alias("source_run_id"),
        col("run_id").alias("new_run_id"),
        "trace_id",
        "run_name",
        param("scenario").alias("scenario"),
        col("response").alias("answer"),
        "llm_spans",
        "tool_spans",
    )
