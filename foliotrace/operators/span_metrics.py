"""Aggregate metrics across traces: latency, errors, tokens and lookups per tool, model, run and scenario.

Exact percentiles are computed from a histogram of durations, so the final aggregation for a group reads
one row per distinct millisecond value, regardless of how many spans the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.functions.money import percent
from foliotrace.functions.times import utc_date, utc_monday
from foliotrace.operators.runs import scenario_runs
from foliotrace.operators.skew import lookup_join, top_k
from foliotrace.operators.spans import (
    LLM,
    TOOL,
    deduplicate_spans,
    has_failed,
    is_tool_or_has_tokens,
    is_type,
    latency,
    total_tokens,
)
from foliotrace.sources.workspace import materialize

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def span_stats(spans: DataFrame) -> DataFrame:
    """Compute calls, errors, exact latency percentiles and tokens per tool, model and wrapper."""
    histogram = (
        deduplicate_spans(
            spans, "span_type", "span_name", "duration_ms", "tokens", "status"
        )
        .groupBy("span_type", "span_name", "duration_ms")
        .agg(
            count("*").alias("n"),
            count_if(has_failed()).alias("errors"),
            total_tokens(),
        )
    )
    timed_count = F.sum(when(col("duration_ms").isNotNull(), col("n")))
    total_ms = F.sum(col("duration_ms") * col("n"))
    percentiles = percentile("duration_ms", list(PERCENTILES.values()), col("n"))
    return histogram.groupBy("span_type", "span_name").agg(
        F.sum("n").alias("calls"),
        F.sum("errors").alias("errors"),
        coalesce_zero(timed_count).alias("timed"),
        total_ms.alias("total_ms"),
        (total_ms / timed_count).alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        total_tokens(),
    )


def daily_latency(spans: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate latency percentiles per UTC day and tool or model, using fixed-size sketches."""
    timed_spans = spans.filter(is_type(LLM, TOOL) & col("duration_ms").isNotNull())
    calls = deduplicate_spans(
        timed_spans,
        utc_date("start_time").alias("span_date"),
        "span_type",
        "span_name",
        "duration_ms",
    )
    percentiles = percentile_approx(
        "duration_ms", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return calls.groupBy("span_date", "span_type", "span_name").agg(
        count("*").alias("calls"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def distinct_lookups(spans: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct trace and argument counts per tool, for each UTC week and for the period ``all``.

    The overall row merges the weekly HyperLogLog sketches, so the spans are read once. The standard
    error is ``1.04 / sqrt(2 ** sketch_bits)``, which is 0.8% by default.
    """
    distinct_cols = {"traces": col("trace_id"), "lookups": col("inputs")}
    # Hashing first makes the sketches count the empty string, which they would otherwise skip.
    hashed_cols = {
        name: when(value.isNotNull(), xxhash64(value))
        for name, value in distinct_cols.items()
    }
    weekly_sketches = (
        spans.filter(is_type(TOOL))
        .groupBy(
            col("span_name").alias("tool_name"),
            utc_monday("start_time").alias("monday"),
        )
        .agg(
            *(
                hll_sketch_agg(value, sketch_bits).alias(name)
                for name, value in hashed_cols.items()
            )
        )
    )
    return (
        weekly_sketches.withColumn(
            "period", explode(array(col("monday").cast("string"), lit("all")))
        )
        .groupBy("tool_name", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            )
        )
    )


def frequent_arguments(spans: DataFrame, min_share_pct: float = 0.5) -> DataFrame:
    """Return the arguments that make up at least ``min_share_pct`` of a tool's calls, with exact counts."""
    calls = spans.filter(is_type(TOOL)).dropna(subset=["span_name", "inputs"])
    counts = (
        deduplicate_spans(
            calls, col("span_name").alias("tool_name"), col("inputs").alias("arguments")
        )
        .groupBy("tool_name", "arguments")
        .agg(count("*").alias("calls"))
    )
    totals = counts.groupBy("tool_name").agg(F.sum("calls").alias("tool_calls"))
    return lookup_join(counts, totals, ["tool_name"]).filter(
        col("calls") * 100 >= col("tool_calls") * min_share_pct
    )


def compare_runs(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate runs, traces, tool calls, tokens and latency per scenario. ``runs`` holds its parameters as a map."""
    traces = spans.groupBy("trace_id").agg(
        F.min("run_id").alias("run_id"), latency().alias("duration_ms")
    )
    usage = deduplicate_spans(
        spans.filter(is_tool_or_has_tokens()), "span_type", "tokens"
    ).groupBy("trace_id")
    run_metrics = (
        traces.join(
            usage.agg(count_if(is_type(TOOL)).alias("tool_calls"), total_tokens()),
            "trace_id",
            "left",
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("traces"),
            F.sum("tool_calls").alias("tool_calls"),
            total_tokens(),
            F.sum("duration_ms").alias("total_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    return (
        scenario_runs(runs)
        .join(run_metrics, "run_id", "left")
        .groupBy("scenario")
        .agg(
            count("*").alias("runs"),
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("traces", "tool_calls", "tokens")
            ),
            (F.sum("total_ms") / F.sum("traces")).alias("mean_latency_ms"),
            F.max("max_ms").alias("max_latency_ms"),
        )
    )


def run_usage(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute each run's traces, calls, errors, tokens, median LLM latency and share of its experiment's tokens."""
    run_spans = spans.filter(col("run_id").isNotNull())
    usage_spans = run_spans.filter(
        is_tool_or_has_tokens() | is_type(LLM) | has_failed()
    )
    deduplicated = deduplicate_spans(
        usage_spans, "run_id", "span_type", "duration_ms", "tokens", "status"
    )
    histogram = deduplicated.groupBy(
        "run_id", when(is_type(LLM), col("duration_ms")).alias("llm_ms")
    ).agg(
        count_if(is_type(LLM)).alias("llm_calls"),
        count_if(is_type(TOOL)).alias("tool_calls"),
        count_if(has_failed()).alias("errors"),
        total_tokens(),
    )
    count_cols = ("llm_calls", "tool_calls", "errors", "tokens")
    usage = histogram.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        percentile("llm_ms", 0.5, col("llm_calls")).alias("median_llm_ms"),
    )
    trace_counts = run_spans.groupBy("run_id").agg(
        count_distinct("trace_id").alias("traces")
    )
    runs_with_usage = materialize(
        runs.select("run_id", "experiment").join(usage, "run_id", "left"), "usage"
    )
    totals = runs_with_usage.groupBy("experiment").agg(
        F.sum("tokens").alias("experiment_tokens")
    )
    return lookup_join(
        runs_with_usage.join(trace_counts, "run_id", "left"),
        totals,
        ["experiment"],
        "left",
    ).select(
        "run_id",
        "experiment",
        *(coalesce_zero(name).alias(name) for name in ("traces", *count_cols)),
        "median_llm_ms",
        percent(coalesce_zero("tokens"), col("experiment_tokens")).alias(
            "token_share_pct"
        ),
    )


def slowest_traces(traces: DataFrame, spans: DataFrame, k: int = 10) -> DataFrame:
    """Return each experiment's ``k`` slowest traces, with the slowest model or tool call in each."""
    is_timed_call = is_type(LLM, TOOL) & col("duration_ms").isNotNull()
    longest_first_key = struct(
        -col("duration_ms"), "span_id", "span_name", "duration_ms"
    )
    latencies = spans.groupBy("trace_id").agg(
        latency().alias("latency_ms"),
        F.min(when(is_timed_call, longest_first_key)).alias("slowest"),
    )
    traces_with_latency = traces.select("trace_id", "experiment").join(
        latencies, "trace_id"
    )
    return top_k(
        traces_with_latency,
        ["experiment"],
        [desc("latency_ms"), "trace_id"],
        k,
        "trace_rank",
    ).selectExpr(
        "experiment",
        "trace_rank",
        "trace_id",
        "latency_ms",
        "slowest.span_name AS slowest_call",
        "slowest.duration_ms AS slowest_call_ms",
    )
