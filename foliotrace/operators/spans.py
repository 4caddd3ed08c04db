"""Per-trace views built from spans: summary, timeline, tool sequence and latency breakdown.

The exporter may send a span more than once, so counts and sums deduplicate first, using only the columns
they need. Min and max aggregations skip that step, as duplicates cannot affect them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    unix_millis,
    when,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.functions.payloads import get_json_string
from foliotrace.functions.times import add_millis, millis_between
from foliotrace.operators.running import with_running_values
from foliotrace.operators.skew import lookup_join

LLM, TOOL = "LLM", "TOOL"
STEP_SEPARATOR = " > "


def is_type(*span_types: str) -> Column:
    """Return whether the span has one of the given types."""
    return col("span_type").isin(*span_types)


def has_failed() -> Column:
    """Return whether the span ended in an error. Never null."""
    return col("status").eqNullSafe("ERROR")


def is_tool_or_has_tokens() -> Column:
    """Return whether the span is a tool call or has a token count.

    Most spans are wrappers that match neither condition and can be filtered out before a shuffle.
    """
    return is_type(TOOL) | col("tokens").isNotNull()


def span_duration() -> Column:
    """Return the span's duration in milliseconds, or 0 if the span is unclosed or the duration is negative."""
    return greatest("duration_ms", lit(0))


def span_end() -> Column:
    """Return the span's end timestamp."""
    return add_millis("start_time", span_duration())


def latency() -> Column:
    """Return an aggregate expression for the milliseconds from the earliest start to the latest end."""
    return millis_between(F.min("start_time"), F.max(span_end()))


def total_tokens() -> Column:
    """Return an aggregate expression for the total tokens used, or 0 if none were logged."""
    return coalesce_zero(F.sum("tokens")).alias("tokens")


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the trace id, span id and given columns, and drop duplicate rows."""
    return spans.select("trace_id", "span_id", *columns).distinct()


def tool_requests(spans: DataFrame, tool: str, argument: str) -> DataFrame:
    """Return a tool's logged calls, including duplicates, with the named argument (null if it is not a string)."""
    calls = spans.filter(col("span_name") == tool)
    return calls.select(
        "trace_id", "span_id", get_json_string(col("inputs"), argument).alias(argument)
    )


def assemble_traces(spans: DataFrame) -> DataFrame:
    """Summarize each trace's run, timing, calls, tokens, error state, first input and last output.

    No root span is required. Payloads are selected during partial aggregation, so only two per trace and
    input partition are shuffled.
    """
    is_call = is_type(LLM, TOOL)
    summaries = spans.groupBy("trace_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("start_time").alias("start_time"),
        latency().alias("duration_ms"),
        bool_or(has_failed()).alias("has_error"),
        min_by("inputs", when(is_call, struct("start_time", "span_id"))).alias(
            "first_input"
        ),
        max_by("outputs", when(is_call, struct(span_end(), "span_id"))).alias(
            "last_output"
        ),
    )
    counts = deduplicate_spans(spans, "span_type", "tokens").groupBy("trace_id")
    counts = counts.agg(
        count("*").alias("spans"),
        count_if(is_type(LLM)).alias("llm_calls"),
        count_if(is_type(TOOL)).alias("tool_calls"),
        total_tokens(),
    )
    return summaries.join(counts, "trace_id").select(
        *summaries.columns[:4], *counts.columns[1:], *summaries.columns[4:]
    )


def timeline(spans: DataFrame) -> DataFrame:
    """Number each trace's spans in time order, with offsets from the trace start and the previous span."""
    ordered = with_running_values(
        spans.select(
            "trace_id", "span_id", "span_type", "span_name", "start_time", "duration_ms"
        ),
        ["trace_id"],
        ["start_time", "span_id"],
        sums={"seq": lit(1)},
        least={"trace_start": col("start_time")},
        previous={
            "previous_name": col("span_name"),
            "previous_start": col("start_time"),
        },
        distinct=True,
    )
    return ordered.select(
        "trace_id",
        "span_id",
        col("seq").cast("int"),
        "span_type",
        "span_name",
        "duration_ms",
        millis_between("trace_start", "start_time").alias("offset_ms"),
        "previous_name",
        millis_between("previous_start", "start_time").alias("since_previous_ms"),
    )


def tool_sequences(spans: DataFrame) -> DataFrame:
    """Return each trace's ordered tool sequence, which is an empty string if it called no tools."""
    call = when(is_type(TOOL), struct("start_time", "span_id", "span_name"))
    tools = spans.groupBy("trace_id").agg(
        sort_array(collect_set(call))["span_name"].alias("tools")
    )
    return tools.select(
        "trace_id",
        array_join("tools", STEP_SEPARATOR).alias("tool_sequence"),
        size("tools").alias("tool_calls"),
        size(array_distinct("tools")).alias("distinct_tools"),
    )


def with_sequence_counts(sequences: DataFrame) -> DataFrame:
    """Add the number of traces that share each trace's tool sequence, to help identify rare sequences."""
    counts = sequences.groupBy("tool_sequence").agg(
        count("*").alias("same_sequence_traces")
    )
    return lookup_join(sequences, counts, ["tool_sequence"]).select(
        *sequences.columns, "same_sequence_traces"
    )


def time_breakdown(spans: DataFrame) -> DataFrame:
    """Split each trace's latency into model time, tool time and overhead. Overlapping calls count once.

    A sweep line over start and end events tracks the number of active calls, which avoids a self-join.
    """
    start_ms = unix_millis("start_time")
    duration_ms = span_duration()
    start_delta = when(duration_ms > 0, 1).otherwise(0)
    events = array(
        struct(start_ms.alias("instant"), start_delta.alias("change")),
        struct(
            (start_ms + duration_ms).alias("instant"), (-start_delta).alias("change")
        ),
    )
    llm_delta, tool_delta = (
        when(is_type(span_type), col("change")).otherwise(0)
        for span_type in (LLM, TOOL)
    )
    running_counts = with_running_values(
        spans.select("trace_id", "span_id", "span_type", inline(events)),
        ["trace_id"],
        ["instant", "change", "span_id"],
        sums={"open_llms": llm_delta, "open_tools": tool_delta},
        previous={"since": col("instant")},
        distinct=True,
    )
    llm_active = col("open_llms") > llm_delta
    tool_active = col("open_tools") > tool_delta

    def sum_duration_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("instant") - col("since"))))

    return running_counts.groupBy("trace_id").agg(
        (F.max("instant") - F.min("instant")).alias("wall_ms"),
        sum_duration_if(llm_active).alias("llm_ms"),
        sum_duration_if(tool_active).alias("tool_ms"),
        sum_duration_if(~llm_active & ~tool_active).alias("overhead_ms"),
        F.max("open_tools").cast("int").alias("max_parallel_tools"),
    )
