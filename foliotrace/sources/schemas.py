"""Input table schemas. Explicit schemas avoid an inference pass and are required for streaming reads."""

TOOL_CALLS = "ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>"
MESSAGES = f"ARRAY<STRUCT<role: STRING, content: STRING, tool_calls: {TOOL_CALLS}, tool_call_id: STRING>>"
TOOL_RESULTS = "ARRAY<STRUCT<name: STRING, output: STRING>>"

HOLDINGS = (
    "client_id STRING, account_number STRING, ticker STRING, asset_name STRING, quantity INT, avg_cost DOUBLE, "
    "sector STRING, asset_class STRING"
)
MARKET = (
    "ticker STRING, current_price DOUBLE, prev_close DOUBLE, day_change_pct DOUBLE, week_change_pct DOUBLE, "
    "pe_ratio DOUBLE, dividend_yield DOUBLE, beta DOUBLE, market_cap_b INT, last_earnings_date DATE, "
    "next_earnings_date DATE"
)
REPORTS = (
    "doc_id STRING, ticker STRING, company STRING, report_date DATE, indexed_doc STRING"
)
REPORT_CHANGES = f"change_id BIGINT, commit_version BIGINT, committed_at TIMESTAMP, change_type STRING, {REPORTS}"
LANDING_LINES = "file_name STRING, dataset STRING, line_no INT, line_text STRING"
STEPS = f"conv_id BIGINT, step_no INT, node STRING, emitted_at TIMESTAMP, messages {MESSAGES}"
RUNS = (
    "run_id STRING, experiment STRING, run_name STRING, start_time TIMESTAMP, "
    "params ARRAY<STRUCT<key: STRING, value: STRING>>, "
    "review STRUCT<assigned_users: ARRAY<STRING>, label_schemas: ARRAY<STRING>, trace_ids: ARRAY<STRING>>"
)
TRACES = (
    "trace_id STRING, experiment STRING, run_id STRING, timestamp_ms BIGINT, inputs STRING, request STRING, "
    "request_metadata STRING, response STRING"
)
SPANS = (
    "trace_id STRING, span_id STRING, parent_span_id STRING, run_id STRING, span_type STRING, span_name STRING, "
    "start_time TIMESTAMP, duration_ms BIGINT, tokens BIGINT, status STRING, inputs STRING, outputs STRING, "
    "exported_at TIMESTAMP"
)
CASES = (
    "case_id BIGINT, run_id STRING, inputs STRUCT<query: STRING>, response STRING, "
    f"tool_results {TOOL_RESULTS}, answered_at TIMESTAMP"
)
ASSESSMENTS = (
    "assessment_id BIGINT, trace_id STRING, run_id STRING, source_type STRING, source_id STRING, criterion STRING, "
    "rating STRING, rationale STRING, created_at TIMESTAMP"
)
LABEL_SCHEMAS = (
    "schema_name STRING, schema_type STRING, title STRING, choices ARRAY<STRING>, instruction STRING, "
    "enable_comment BOOLEAN"
)
EXPERT_REVIEWS = ASSESSMENTS.replace("run_id STRING, ", "")
JUDGE_GUIDELINES = "judge STRING, guideline STRING"
WORD_VECTORS = "word STRING, embedding ARRAY<FLOAT>"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

SCHEMAS_BY_TABLE = {
    "portfolio_holdings": HOLDINGS,
    "market_data": MARKET,
    "earnings_reports": REPORTS,
    "report_changes": REPORT_CHANGES,
    "landing_lines": LANDING_LINES,
    "agent_steps": STEPS,
    "agent_runs": RUNS,
    "agent_traces": TRACES,
    "trace_spans": SPANS,
    "eval_cases": CASES,
    "assessments": ASSESSMENTS,
    "label_schemas": LABEL_SCHEMAS,
    "expert_reviews": EXPERT_REVIEWS,
    "judge_guidelines": JUDGE_GUIDELINES,
    "word_vectors": WORD_VECTORS,
    "embeddings": EMBEDDINGS,
}
