"""DuckDB SQL that defines the expected results of the run, trace and span queries."""

from foliotrace.plans.shared_sql import SPANS, TOOL_SEQUENCE, run_param

RECORD_RUNS = f"""
SELECT run_id, experiment, run_name, start_time, {run_param("query")} AS query_text,
       {run_param("scenario")} AS scenario,
       CAST(coalesce(list_unique([param.key FOR param IN params]), 0) AS INT) AS n_params
FROM agent_runs"""

SEARCH_RUNS = f"""
SELECT experiment,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS INT) AS run_rank,
       run_id, run_name, start_time, scenario, run_rank <= 4 AS in_summary
FROM ({RECORD_RUNS}) WHERE scenario <> '' QUALIFY run_rank <= 10"""

RUN_SUMMARY = f"SELECT experiment, run_rank, run_name, scenario FROM ({SEARCH_RUNS}) WHERE in_summary"

TRACE_QUESTIONS = """
WITH parsed AS (
    SELECT trace_id, coalesce(try_cast(inputs AS JSON), to_json(inputs)) AS i,
           coalesce(try_cast(request AS JSON), to_json(request)) AS r, try_cast(request_metadata AS JSON) AS m
    FROM agent_traces),
places AS (
    SELECT trace_id, unnest(range(8)) AS place,
           unnest([i -> '$.query', i -> '$.question', i -> '$.messages', if(json_type(i) = 'VARCHAR', json(i), NULL),
                   r -> '$.query', r -> '$.question', if(json_type(r) = 'VARCHAR', json(r), NULL),
                   if(json_exists(m, '$[0].query'), m -> '$[0].query', m -> '$[0].question')]) AS held
    FROM parsed)
SELECT trace_id, held ->> '$' AS question, json_type(held) = 'VARCHAR' AS is_string,
       CASE WHEN place < 4 THEN 'inputs' WHEN place < 7 THEN 'request' ELSE 'request_metadata' END AS found_in
FROM places WHERE CAST(held AS VARCHAR) NOT IN ('null', '""', '[]', '{}', '0', '0.0', 'false')
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY place) = 1 AND question <> 'N/A'"""

TRACE_QUERY_LABEL = f"""
SELECT trace_id, coalesce(left(question, 80), 'Trace ' || left(trace_id, 8)) AS label,
       coalesce(found_in, 'none') AS found_in
FROM agent_traces LEFT JOIN ({TRACE_QUESTIONS}) USING (trace_id)"""

RECENT_TRACES = f"""
SELECT experiment,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY timestamp_ms DESC, trace_id) AS INT) AS trace_rank,
       trace_id, run_id, timestamp_ms, label
FROM agent_traces JOIN ({TRACE_QUERY_LABEL}) USING (trace_id) QUALIFY trace_rank <= 10"""

ASSEMBLE_TRACES = f"""
SELECT trace_id, min(run_id) AS run_id, min(start_time) AS start_time,
       (max(end_us) - min(start_us)) // 1000 AS duration_ms, count(*) AS spans,
       count(*) FILTER (WHERE span_type = 'LLM') AS llm_calls, count(*) FILTER (WHERE span_type = 'TOOL') AS tool_calls,
       CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens, count(*) FILTER (WHERE status = 'ERROR') > 0 AS has_error,
       first(inputs ORDER BY start_us, span_id) FILTER (WHERE span_type IN ('LLM', 'TOOL')) AS first_input,
       last(outputs ORDER BY end_us, span_id) FILTER (WHERE span_type IN ('LLM', 'TOOL')) AS last_output
FROM {SPANS} GROUP BY trace_id"""

SPAN_STATS = f"""
SELECT span_type, span_name, count(*) AS calls, count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(duration_ms) AS timed, CAST(sum(duration_ms) AS BIGINT) AS total_ms, avg(duration_ms) AS mean_ms,
       max(duration_ms) AS max_ms, quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms, quantile_cont(duration_ms, 0.99) AS p99_ms,
       CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens
FROM {SPANS} GROUP BY span_type, span_name"""

TRACE_TIMELINE = f"""
SELECT trace_id, span_id, CAST(row_number() OVER so_far AS INT) AS seq, span_type, span_name, duration_ms,
       (start_us - min(start_us) OVER so_far) // 1000 AS offset_ms, lag(span_name) OVER so_far AS previous_name,
       (start_us - lag(start_us) OVER so_far) // 1000 AS since_previous_ms
FROM {SPANS} WINDOW so_far AS (PARTITION BY trace_id ORDER BY start_us, span_id)"""

SPAN_TREE = f"""
WITH RECURSIVE spans AS {SPANS},
downward AS (
    SELECT trace_id, span_id, span_id AS top_span_id, 0 AS depth, span_name AS call_path,
           if(parent_span_id IS NULL, 'rooted', 'orphaned') AS link_state
    FROM spans s ANTI JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    UNION ALL
    SELECT s.trace_id, s.span_id, top_span_id, depth + 1, call_path || ' > ' || span_name, link_state
    FROM spans s JOIN downward p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
SELECT trace_id, span_id, top_span_id, depth, call_path, coalesce(link_state, 'cycle') AS link_state
FROM spans LEFT JOIN downward USING (trace_id, span_id)"""

TOOL_SEQUENCES = f"""
SELECT *, count(*) OVER (PARTITION BY tool_sequence) AS same_sequence_traces
FROM (SELECT trace_id, {TOOL_SEQUENCE} AS tool_sequence,
             CAST(count(*) FILTER (WHERE span_type = 'TOOL') AS INT) AS tool_calls,
             CAST(count(DISTINCT span_name) FILTER (WHERE span_type = 'TOOL') AS INT) AS distinct_tools
      FROM {SPANS} GROUP BY trace_id)"""

TRACE_TIME_BREAKDOWN = f"""
WITH timed AS (SELECT trace_id, span_type, start_us // 1000 AS opens, end_us // 1000 AS closes FROM {SPANS}),
stretches AS (
    SELECT trace_id, instant, lead(instant, 1, instant) OVER (PARTITION BY trace_id ORDER BY instant) - instant AS ms
    FROM (SELECT DISTINCT trace_id, unnest([opens, closes]) AS instant FROM timed)),
covered AS (
    SELECT s.trace_id, instant, ms, count(*) FILTER (WHERE span_type = 'LLM') AS llms,
           count(*) FILTER (WHERE span_type = 'TOOL') AS tools
    FROM stretches s LEFT JOIN timed t ON t.trace_id = s.trace_id AND opens <= instant AND instant < closes
    GROUP BY ALL)
SELECT trace_id, CAST(sum(ms) AS BIGINT) AS wall_ms, CAST(sum(if(llms > 0, ms, 0)) AS BIGINT) AS llm_ms,
       CAST(sum(if(tools > 0, ms, 0)) AS BIGINT) AS tool_ms,
       CAST(sum(if(llms + tools = 0, ms, 0)) AS BIGINT) AS overhead_ms, CAST(max(tools) AS INT) AS max_parallel_tools
FROM covered GROUP BY trace_id"""

COMPARE_RUNS = f"""
SELECT scenario, count(DISTINCT run_id) AS runs, count(trace_id) AS traces,
       CAST(coalesce(sum(tool_calls), 0) AS BIGINT) AS tool_calls, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens,
       avg(duration_ms) AS mean_latency_ms, max(duration_ms) AS max_latency_ms
FROM ({RECORD_RUNS}) LEFT JOIN ({ASSEMBLE_TRACES}) USING (run_id) WHERE scenario <> '' GROUP BY scenario"""

RUN_USAGE = f"""
SELECT *, 100 * tokens / nullif(sum(tokens) OVER (PARTITION BY experiment), 0) AS token_share_pct
FROM (SELECT run_id, experiment, count(DISTINCT trace_id) AS traces,
             count(*) FILTER (WHERE span_type = 'LLM') AS llm_calls,
             count(*) FILTER (WHERE span_type = 'TOOL') AS tool_calls,
             count(*) FILTER (WHERE status = 'ERROR') AS errors, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens,
             median(duration_ms) FILTER (WHERE span_type = 'LLM') AS median_llm_ms
      FROM agent_runs LEFT JOIN {SPANS} USING (run_id) GROUP BY run_id, experiment)"""

SLOWEST_TRACES = f"""
WITH longest AS (
    SELECT trace_id, span_name AS slowest_call, duration_ms AS slowest_call_ms
    FROM {SPANS} WHERE span_type IN ('LLM', 'TOOL') AND duration_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY duration_ms DESC, span_id) = 1)
SELECT experiment,
       CAST(row_number() OVER (PARTITION BY experiment ORDER BY duration_ms DESC, trace_id) AS INT) AS trace_rank,
       trace_id, duration_ms AS latency_ms, slowest_call, slowest_call_ms
FROM agent_traces JOIN ({ASSEMBLE_TRACES}) USING (trace_id) LEFT JOIN longest USING (trace_id)
QUALIFY trace_rank <= 10"""

FREQUENT_TOOL_ARGUMENTS = f"""
SELECT span_name AS tool_name, inputs AS arguments, count(*) AS calls,
       CAST(sum(count(*)) OVER (PARTITION BY span_name) AS BIGINT) AS tool_calls
FROM {SPANS} WHERE span_type = 'TOOL' AND inputs IS NOT NULL GROUP BY span_name, inputs
QUALIFY 200 * calls >= tool_calls"""

# Exact reference values for the two approximate queries.
DAILY_DURATIONS = f"""
SELECT CAST(make_timestamp(start_us) AS DATE) AS span_date, span_type, span_name,
       list(duration_ms ORDER BY duration_ms) AS durations
FROM {SPANS} WHERE span_type IN ('LLM', 'TOOL') AND duration_ms IS NOT NULL GROUP BY ALL"""

EXACT_DISTINCT_LOOKUPS = f"""
SELECT span_name AS tool_name, period, count(DISTINCT trace_id) AS traces, count(DISTINCT inputs) AS lookups
FROM (SELECT *, unnest([strftime(date_trunc('week', make_timestamp(start_us)), '%Y-%m-%d'), 'all']) AS period
      FROM {SPANS} WHERE span_type = 'TOOL')
GROUP BY ALL"""
