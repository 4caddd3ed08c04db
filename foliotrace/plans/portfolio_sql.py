"""DuckDB reference SQL for the portfolio queries. Amounts are integer micros (millionths), so sums are exact."""

from foliotrace.plans.shared_sql import distinct_tool_calls, words


def _to_micros_sql(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(24, 6)) * 1000000 AS HUGEINT)"


def _rounded_ratio_sql(part: str, total: str) -> str:
    return f"sign({part}) * sign({total}) * ((200 * abs({part}) + abs({total})) // nullif(2 * abs({total}), 0)) / 100"


_POSITIONS = f"""(
    SELECT *, quantity * {_to_micros_sql("current_price")} AS worth
    FROM portfolio_holdings LEFT JOIN market_data USING (ticker) WHERE client_id IS NOT NULL)"""

PORTFOLIO_SUMMARY = f"""
SELECT client_id, ticker, asset_name, CAST(quantity AS DOUBLE) AS quantity, avg_cost, sector, asset_class
FROM portfolio_holdings SEMI JOIN {distinct_tool_calls("get_portfolio_summary", "client_id")} USING (client_id)"""

MARKET_DATA_LOOKUP = f"""
SELECT trace_id, span_id, ticker, current_price, day_change_pct, week_change_pct, pe_ratio, dividend_yield,
       CAST(next_earnings_date AS VARCHAR) AS next_earnings_date
FROM {distinct_tool_calls("get_market_data", "ticker")} JOIN market_data USING (ticker)"""

PORTFOLIO_RISK = f"""
SELECT client_id, CAST(n AS INT) AS total_positions,
       {_rounded_ratio_sql("100 * equity", "total")} AS equity_exposure_pct,
       {_rounded_ratio_sql("100 * tech", "total")} AS tech_concentration_pct,
       {_rounded_ratio_sql("betas", "1000000 * n")} AS avg_beta,
       CASE WHEN 100 * tech * sign(total) > 40 * abs(total) OR betas > 1300000 * n THEN 'High'
            WHEN 100 * tech * sign(total) > 25 * abs(total) OR betas > 1100000 * n THEN 'Moderate'
            ELSE 'Low' END AS risk_level
FROM (SELECT client_id, count(*) AS n, sum(worth) AS total,
             coalesce(sum(worth) FILTER (WHERE asset_class = 'Equity'), 0) AS equity,
             coalesce(sum(worth) FILTER (WHERE sector = 'Technology'), 0) AS tech,
             sum({_to_micros_sql("coalesce(beta, 1)")}) AS betas
      FROM {_POSITIONS} GROUP BY client_id)"""

PORTFOLIO_RISK_BY_KEY = f"""
SELECT trace_id, span_id, client_id, coalesce(total_positions, 0) AS total_positions, equity_exposure_pct,
       tech_concentration_pct, avg_beta, coalesce(risk_level, 'Low') AS risk_level
FROM {distinct_tool_calls("calculate_portfolio_risk", "client_id")} LEFT JOIN ({PORTFOLIO_RISK}) USING (client_id)"""

SQL_TABLE_FUNCTIONS = f"""
SELECT *
FROM (SELECT client_id, count(*) AS holding_rows,
             CAST(sum((SELECT count(*) FROM market_data m WHERE m.ticker = h.ticker)) AS BIGINT) AS quote_rows
      FROM portfolio_holdings h GROUP BY client_id)
JOIN ({PORTFOLIO_RISK}) USING (client_id)"""

RISK_WITH_TOP_HOLDINGS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY worth DESC, ticker, current_price) AS place
    FROM {_POSITIONS} WHERE worth IS NOT NULL),
largest AS (
    SELECT client_id, list(ticker ORDER BY place)[:3] AS tickers, list(current_price ORDER BY place)[:3] AS prices,
           100 * sum(worth) FILTER (WHERE place <= 3) / nullif(sum(worth), 0) AS top_share_pct
    FROM ranked GROUP BY client_id)
SELECT client_id, risk_level, tech_concentration_pct, avg_beta, coalesce(tickers, []) AS top_tickers,
       coalesce(prices, []) AS top_prices, top_share_pct
FROM ({PORTFOLIO_RISK}) LEFT JOIN largest USING (client_id)"""

HOLDINGS_EARNINGS = f"""
WITH newest AS (
    SELECT * FROM earnings_reports WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY report_date DESC NULLS LAST, doc_id, indexed_doc NULLS LAST) = 1)
SELECT client_id, ticker, tech_concentration_pct, risk_level, doc_id, report_date, left(indexed_doc, 200) AS highlights
FROM (SELECT DISTINCT client_id, ticker FROM portfolio_holdings WHERE sector = 'Technology' AND ticker IS NOT NULL)
JOIN ({PORTFOLIO_RISK}) USING (client_id) LEFT JOIN newest USING (ticker)"""

POSITION_VALUES = """
SELECT client_id, account_number, ticker, quantity, current_price, beta, quantity * current_price AS market_value,
       quantity * avg_cost AS cost_basis, market_value - cost_basis AS gain
FROM portfolio_holdings LEFT JOIN market_data USING (ticker)"""

TOP_HOLDINGS = f"""
SELECT client_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY worth DESC NULLS LAST, ticker NULLS LAST,
                               quantity NULLS LAST, current_price NULLS LAST) AS INT) AS holding_rank,
       ticker, quantity, current_price, worth / 1e6 AS market_value
FROM {_POSITIONS} QUALIFY holding_rank <= 3"""

ALLOCATION = f"""
SELECT client_id, dimension, if(dimension = 'sector', sector, asset_class) AS bucket, count(*) AS positions,
       coalesce(sum(worth), 0) / 1e6 AS market_value,
       100 * coalesce(sum(worth), 0) / nullif(sum(sum(worth)) OVER (PARTITION BY client_id, dimension), 0) AS share_pct
FROM (SELECT *, unnest(['sector', 'asset_class']) AS dimension FROM {_POSITIONS})
GROUP BY client_id, dimension, bucket"""

COMPARE_ALLOCATIONS = f"""
WITH named AS (
    SELECT [w FOR w IN {words("inputs.query")} IF regexp_full_match(w, 'C[0-9]+')] AS ids FROM eval_cases),
pairs AS (
    SELECT DISTINCT least(one, other) AS client_a, greatest(one, other) AS client_b
    FROM (SELECT ids[1] AS one, [w FOR w IN ids IF w <> ids[1]][1] AS other FROM named) WHERE other IS NOT NULL),
shares AS (SELECT client_id, bucket, share_pct FROM ({ALLOCATION}) WHERE dimension = 'sector'),
sectors AS (
    SELECT client_a, client_b, bucket AS sector FROM pairs JOIN shares ON client_id = client_a
    UNION SELECT client_a, client_b, bucket FROM pairs JOIN shares ON client_id = client_b)
SELECT *, share_a_pct - share_b_pct AS gap_pct
FROM (SELECT *,
             (SELECT sum(share_pct * CAST(bucket IS NOT DISTINCT FROM sector AS INT))
              FROM shares WHERE client_id = client_a) AS share_a_pct,
             (SELECT sum(share_pct * CAST(bucket IS NOT DISTINCT FROM sector AS INT))
              FROM shares WHERE client_id = client_b) AS share_b_pct
      FROM sectors)"""

PORTFOLIO_PERFORMANCE = f"""
SELECT client_id, count(*) - count(current_price) AS unpriced, sum(worth) / 1e6 AS market_value,
       sum(worth - quantity * {_to_micros_sql("avg_cost")}) / 1e6 AS gain,
       sum(worth - quantity * {_to_micros_sql("prev_close")}) / 1e6 AS day_change,
       sum(worth * {_to_micros_sql("dividend_yield")}) / 1e14 AS annual_dividends,
       min(next_earnings_date) AS next_earnings_date
FROM {_POSITIONS} GROUP BY client_id"""

TICKER_EXPOSURE = f"""
SELECT ticker, count(*) AS holders, bool_or(priced) AS quoted, sum(stake) / 1e6 AS market_value,
       100 * sum(stake) / nullif(sum(sum(stake)) OVER (), 0) AS book_share_pct,
       first(client_id ORDER BY stake DESC, client_id) AS top_client_id, max(stake) / 1e6 AS top_client_value
FROM (SELECT ticker, client_id, coalesce(sum(worth), 0) AS stake, count(current_price) > 0 AS priced
      FROM {_POSITIONS} WHERE ticker IS NOT NULL GROUP BY ticker, client_id)
GROUP BY ticker"""

LINK_ENTITIES = f"""
WITH said AS (
    SELECT case_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS place
    FROM (SELECT case_id, {words("inputs.query")} AS ws FROM eval_cases)),
companies AS (
    SELECT DISTINCT lower({words("company")}[1]) AS known_as, ticker FROM earnings_reports WHERE ticker IS NOT NULL),
found AS (
    SELECT case_id, place, 'client' AS kind, word AS entity
    FROM said WHERE word IN (SELECT client_id FROM portfolio_holdings)
    UNION ALL SELECT case_id, place, 'ticker', word FROM said WHERE word IN (SELECT ticker FROM market_data)
    UNION ALL SELECT case_id, place, 'company', ticker FROM said JOIN companies ON lower(word) = known_as)
SELECT case_id, kind, entity, CAST(count(*) AS INT) AS mentions, CAST(min(place) AS INT) AS first_word
FROM found GROUP BY case_id, kind, entity"""
