"""DuckDB reference SQL for the expected final state of the streaming jobs, computed over the full tables."""

from foliotrace.plans.evaluation_sql import (
    MIN_LENGTH_VERDICTS,
    NO_PLACEHOLDERS_VERDICTS,
    NON_EMPTY_VERDICTS,
)
from foliotrace.plans.shared_sql import CURRENT_LABELS, SPANS
from foliotrace.plans.tracing_sql import ASSEMBLE_TRACES

DAILY_SPAN_CHECK = f"""
SELECT CAST(make_timestamp(start_us) AS DATE) AS span_date, span_type, count(*) AS spans,
       count(DISTINCT trace_id) AS traces, count(*) - count(duration_ms) AS unclosed,
       count(*) FILTER (WHERE epoch_us(exported_at) - start_us > 3600e6) AS late,
       CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens
FROM {SPANS} GROUP BY span_date, span_type"""

HOURLY_METRICS = f"""
SELECT to_timestamp(3600 * floor(start_us / 3600e6)) AS hour_start, span_type, span_name, count(*) AS calls,
       count(*) FILTER (WHERE status = 'ERROR') AS errors, avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms,
       CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens
FROM {SPANS} WHERE span_type IN ('LLM', 'TOOL') GROUP BY hour_start, span_type, span_name"""

TRACE_SUMMARIES = f"""
SELECT trace_id, start_time, duration_ms, spans, tool_calls, tokens,
       trace_id IN (SELECT trace_id FROM trace_spans
                    WHERE parent_span_id IS NULL AND duration_ms IS NOT NULL) AS finished
FROM ({ASSEMBLE_TRACES})"""

RUN_GATES = f"""
SELECT run_id, count(*) AS cases, count(*) FILTER (WHERE NOT e.passed) AS empty_fails,
       count(*) FILTER (WHERE NOT l.passed) AS length_fails, count(*) FILTER (WHERE NOT p.passed) AS placeholder_fails,
       count(*) FILTER (WHERE NOT (e.passed AND l.passed AND p.passed)) AS blocked_cases,
       blocked_cases = 0 AS deployable,
       min(answered_at) FILTER (WHERE NOT (e.passed AND l.passed AND p.passed)) AS first_blocked_at
FROM eval_cases JOIN ({NON_EMPTY_VERDICTS}) e USING (case_id) JOIN ({MIN_LENGTH_VERDICTS}) l USING (case_id)
JOIN ({NO_PLACEHOLDERS_VERDICTS}) p USING (case_id)
GROUP BY run_id"""

LATEST_LABELS = f"""
SELECT trace_id, criterion, source_id AS reviewer, assessment_id, run_id, rating, created_at
FROM {CURRENT_LABELS} WHERE criterion <> 'thumbs'"""

MATCHED_VOTES = """
SELECT DISTINCT assessment_id, trace_id, experiment, rating, rationale AS comment_text,
       epoch_us(created_at) // 1000 - timestamp_ms AS delay_ms
FROM assessments JOIN agent_traces USING (trace_id)
WHERE source_type = 'human' AND criterion = 'thumbs' AND rating IN ('up', 'down')"""
