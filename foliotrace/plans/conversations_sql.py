"""DuckDB reference SQL for the conversation and agent queries. Generated IDs and reply text are omitted."""

from foliotrace.plans.portfolio_sql import PORTFOLIO_RISK
from foliotrace.plans.shared_sql import (
    INDEXED_REPORTS,
    run_param,
    json_string_at,
    words,
)

_MESSAGES = """(
    SELECT conv_id, step_no, node, emitted_at, CAST(generate_subscripts(messages, 1) AS INT) AS message_no,
           unnest(messages) AS m
    FROM (SELECT DISTINCT * FROM agent_steps))"""
_CONVERSATIONS = "(SELECT DISTINCT conv_id FROM agent_steps)"
_IN_ORDER = "ORDER BY step_no, message_no"

GENERATED_MESSAGES = f"""
SELECT conv_id, step_no, message_no, node, emitted_at, m.role, m.content, m.tool_call_id,
       CAST(coalesce(len(m.tool_calls), 0) AS INT) AS n_tool_calls
FROM {_MESSAGES} WHERE node <> 'input'"""

FLATTEN_UPDATES = f"""
SELECT conv_id, CAST(row_number() OVER (PARTITION BY conv_id {_IN_ORDER}) AS INT) AS seq, step_no, node, role, content,
       tool_call_id, n_tool_calls
FROM ({GENERATED_MESSAGES})"""

PREPARE_PROMPTS = f"""
WITH histories AS (
    SELECT conv_id, list({{'role': m.role, 'content': m.content}} {_IN_ORDER}) AS history
    FROM {_MESSAGES} WHERE node = 'input' GROUP BY conv_id)
SELECT conv_id, CAST(1 + coalesce(len(history), 0) AS INT) AS n_messages,
       [{{'role': 'system', 'content': 'You are a careful portfolio analyst.'}}] || coalesce(history, []) AS prompt
FROM (SELECT DISTINCT conv_id FROM agent_steps WHERE node = 'input') LEFT JOIN histories USING (conv_id)"""

CONVERSATION_STATUS = f"""
SELECT conv_id, CAST(count(message_no) AS INT) AS n_messages, last(m.role {_IN_ORDER}) AS last_role,
       CAST(coalesce(last(len(m.tool_calls) {_IN_ORDER}), 0) AS INT) AS pending_calls,
       if(pending_calls > 0, 'continue', 'end') AS route
FROM {_CONVERSATIONS} LEFT JOIN {_MESSAGES} USING (conv_id) GROUP BY conv_id"""

FINAL_ANSWERS = f"""
SELECT conv_id, coalesce(last(content {_IN_ORDER}), '') AS answer,
       if(length(answer) > 200, left(answer, 200) || '...', answer) AS preview
FROM {_CONVERSATIONS} LEFT JOIN ({GENERATED_MESSAGES}) USING (conv_id) GROUP BY conv_id"""

TOOL_CALL_REPLIES = f"""
WITH calls AS (
    SELECT *, CAST(generate_subscripts(m.tool_calls, 1) AS INT) AS call_no, unnest(m.tool_calls) AS made
    FROM {_MESSAGES} WHERE node <> 'input')
SELECT c.conv_id, c.step_no, c.message_no, call_no, made.id AS tool_call_id, made.name AS tool_name,
       r.step_no AS reply_step_no, r.content AS reply_content,
       CAST(floor((epoch_us(r.emitted_at) - epoch_us(c.emitted_at)) / 1000) AS BIGINT) AS wait_ms
FROM calls c LEFT JOIN ({GENERATED_MESSAGES} AND m.role = 'tool') r
     ON r.conv_id = c.conv_id AND r.tool_call_id = made.id AND r.step_no > c.step_no
QUALIFY row_number() OVER (
    PARTITION BY c.conv_id, c.step_no, c.message_no, call_no ORDER BY r.step_no, r.message_no) = 1"""

# The tool call's argument as a single-element list, or null if the tool is unknown.
_GIVEN = f"""
CASE WHEN made.name IN ('get_portfolio_summary', 'calculate_portfolio_risk')
     THEN [{json_string_at("made.arguments", "client_id")}]
     WHEN made.name = 'get_market_data' THEN [{json_string_at("made.arguments", "ticker")}]
     WHEN made.name = 'search_earnings_reports' THEN [{json_string_at("made.arguments", "query")}] END"""

TOOL_CALL_COUNTS = f"""
WITH calls AS (
    SELECT made.name AS tool_name, {_GIVEN} AS given, 1 AS one
    FROM (SELECT unnest(m.tool_calls) AS made FROM {_MESSAGES} WHERE node <> 'input')),
tools AS (
    SELECT unnest(['get_portfolio_summary', 'get_market_data', 'calculate_portfolio_risk', 'search_earnings_reports'])
           AS tool_name, true AS listed)
SELECT tool_name, listed IS NOT NULL AS callable, count(one) AS calls, count(one) - count(given[1]) AS bad_calls
FROM calls FULL JOIN tools USING (tool_name) GROUP BY ALL"""

TOOL_CALL_OUTCOMES = f"""
WITH pending AS (
    SELECT conv_id, CAST(generate_subscripts(calls, 1) AS INT) AS call_no, unnest(calls) AS made
    FROM (SELECT conv_id, last(m.tool_calls {_IN_ORDER}) AS calls FROM {_MESSAGES} GROUP BY conv_id)),
parsed AS (SELECT *, {_GIVEN} AS given FROM pending)
SELECT conv_id, call_no, made.id AS tool_call_id, made.name AS tool_name,
       CASE WHEN given IS NULL THEN 'unknown_tool' WHEN given[1] IS NULL THEN 'bad_arguments' ELSE 'ok' END AS status,
       CASE WHEN given[1] IS NULL THEN NULL
            WHEN made.name = 'get_portfolio_summary'
            THEN (SELECT count(*) FROM portfolio_holdings WHERE client_id = given[1])
            WHEN made.name = 'get_market_data' THEN (SELECT count(*) FROM market_data WHERE ticker = given[1])
            WHEN made.name = 'calculate_portfolio_risk' THEN 1
            WHEN len({words("given[1]")}) = 0 THEN 0
            ELSE (SELECT least(count(*), 2) FROM {INDEXED_REPORTS} WHERE len({words("indexed_doc")}) > 0)
       END AS result_rows
FROM parsed"""


def _holdings_count_answers_sql(questions: str) -> str:
    """Build SQL for the expected ``HoldingsCounter`` answers, given a query with a ``question`` column."""
    return f"""(
    WITH held AS (
        SELECT client_id, sum(lots) AS lots, count(ticker) AS tickers,
               sum((SELECT count(*) FROM market_data m WHERE m.ticker = h.ticker)) AS quotes
        FROM (SELECT client_id, ticker, count(*) AS lots FROM portfolio_holdings GROUP BY ALL) h GROUP BY client_id),
    asked AS (
        SELECT *, [w FOR w IN {words("question")} IF regexp_full_match(w, 'C[0-9]+')][1] AS client_id
        FROM ({questions}))
    SELECT *,
           if(client_id IS NULL, 'No client named.',
              coalesce(lots, 0) || ' holdings, ' || coalesce(quotes, 0) || ' quotes.') AS answer,
           CASE WHEN client_id IS NULL THEN 1 WHEN tickers > 0 THEN 3 ELSE 2 END AS model_turns,
           CAST(if(client_id IS NULL, 0, 1 + coalesce(tickers, 0)) AS INT) AS tool_calls
    FROM asked LEFT JOIN held USING (client_id))"""


ANSWER_CASES = f"""
SELECT case_id, answer, model_turns, tool_calls, model_turns + tool_calls AS new_messages, true AS finished
FROM {_holdings_count_answers_sql("SELECT case_id, inputs.query AS question FROM eval_cases")}"""

ANSWER_CONVERSATIONS = f"""
WITH named AS (
    SELECT conv_id, n_messages, [w FOR w, i IN said IF list_position(said, w) = i] AS clients
    FROM (SELECT *, [w FOR w IN flatten([{words("m.content")} FOR m IN prompt])
                     IF regexp_full_match(w, 'C[0-9]+')] AS said
          FROM ({PREPARE_PROMPTS}))),
rated AS (
    SELECT conv_id, turn, client_id, coalesce(risk_level, 'Low') AS rating
    FROM (SELECT conv_id, generate_subscripts(clients, 1) AS turn, unnest(clients) AS client_id FROM named)
    LEFT JOIN ({PORTFOLIO_RISK}) USING (client_id) WHERE turn <= 10)
SELECT conv_id, CAST(2 * turn - 1 AS INT) AS seq, 'assistant' AS role, client_id, NULL AS risk_level, NULL AS answer
FROM rated
UNION ALL
SELECT conv_id, CAST(2 * turn AS INT), 'tool', client_id, rating, NULL FROM rated
UNION ALL
SELECT conv_id, CAST(2 * len(clients) + 1 AS INT), 'assistant', NULL, NULL,
       n_messages + 2 * len(clients) || ' messages, '
           || (SELECT count(*) FROM rated WHERE rated.conv_id = named.conv_id AND rating = 'High') || ' high.'
FROM named WHERE len(clients) < 10"""

_SCENARIOS = f"SELECT *, {run_param('query')} AS question, {run_param('scenario')} AS scenario FROM agent_runs"

SCENARIO_REPLAYS = f"""
SELECT run_id AS source_run_id, run_name, scenario, answer, model_turns AS llm_spans, tool_calls AS tool_spans
FROM {_holdings_count_answers_sql(_SCENARIOS)} WHERE question <> '' AND scenario <> ''"""
