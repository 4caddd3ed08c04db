"""DuckDB reference SQL for the CSV queries."""

_FIELDS = r"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
_IS_DATA = r"line_no > 1 AND regexp_matches(line_text, '\S')"
_WRITTEN_AS = {
    "VARCHAR": "(?s).+",
    "INT": r"[-+]?\d+",
    "DOUBLE": r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
}


def _load_csv_sql(dataset: str, columns: str) -> str:
    cast_exprs = (
        f"CASE WHEN regexp_full_match(fs[{i}], '{_WRITTEN_AS[dtype]}') THEN try_cast(fs[{i}] AS {dtype}) END AS {name}"
        for i, (name, dtype) in enumerate(map(str.split, columns.split(",")), 1)
    )
    fields_sql = f"SELECT {_FIELDS} AS fs FROM landing_lines WHERE dataset = '{dataset}' AND {_IS_DATA}"
    return f"SELECT {', '.join(cast_exprs)} FROM ({fields_sql})"


LOAD_HOLDINGS_CSV = _load_csv_sql(
    "portfolio_holdings",
    "client_id VARCHAR, account_number VARCHAR, ticker VARCHAR, asset_name VARCHAR, quantity INT, avg_cost DOUBLE, "
    "sector VARCHAR, asset_class VARCHAR",
)

LOAD_MARKET_CSV = _load_csv_sql(
    "market_data",
    "ticker VARCHAR, current_price DOUBLE, prev_close DOUBLE, day_change_pct DOUBLE, week_change_pct DOUBLE, "
    "pe_ratio DOUBLE, dividend_yield DOUBLE, beta DOUBLE, market_cap_b INT, last_earnings_date DATE, "
    "next_earnings_date DATE",
)

LOAD_REPORTS_CSV = _load_csv_sql(
    "earnings_reports",
    "doc_id VARCHAR, ticker VARCHAR, company VARCHAR, report_date DATE, indexed_doc VARCHAR",
)

SETUP_PORTFOLIO_STORE = f"""
SELECT 'table' AS kind, object_name,
       (SELECT count(*) FROM landing_lines WHERE dataset = object_name AND {_IS_DATA}) AS row_count
FROM (SELECT unnest(['portfolio_holdings', 'market_data', 'earnings_reports']) AS object_name)
UNION ALL
SELECT 'index', 'earnings_reports_index', count(doc_id)
FROM (SELECT doc_id FROM (SELECT DISTINCT * FROM ({LOAD_REPORTS_CSV})) GROUP BY doc_id HAVING count(*) = 1)
UNION ALL
SELECT 'function', unnest(['get_portfolio_summary', 'get_market_data', 'calculate_portfolio_risk']), NULL"""

EXPORT_REPORTS_CSV = """
SELECT nullif(doc_id, '') AS doc_id, nullif(ticker, '') AS ticker, nullif(company, '') AS company, report_date,
       nullif(indexed_doc, '') AS indexed_doc
FROM earnings_reports"""

INFER_CSV_TYPES = rf"""
WITH cells AS (
    SELECT file_name, line_no, CAST(generate_subscripts(fs, 1) AS INT) AS column_no, unnest(fs) AS cell
    FROM (SELECT *, {_FIELDS} AS fs FROM landing_lines WHERE line_no = 1 OR {_IS_DATA})),
kinds AS (
    SELECT file_name, column_no, count(*) AS filled,
           CASE WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][-+]?\d+)?')) THEN 'double'
                WHEN bool_and(regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL)
                THEN 'date' END AS kind
    FROM cells WHERE line_no > 1 AND cell <> '' GROUP BY file_name, column_no)
SELECT file_name, column_no, cell AS column_name, coalesce(kind, 'string') AS inferred_type,
       coalesce(filled, 0) AS filled
FROM cells LEFT JOIN kinds USING (file_name, column_no) WHERE line_no = 1"""

INFERRED_TABLE_FIGURES = f"""
WITH lines AS (SELECT file_name, line_no, {_FIELDS} AS fs FROM landing_lines WHERE {_IS_DATA}),
cells AS (SELECT *, nullif(fs[column_no], '') AS cell FROM ({INFER_CSV_TYPES}) LEFT JOIN lines USING (file_name))
SELECT file_name, column_no, column_name, inferred_type AS stored_type, count(line_no) AS row_count,
       count(line_no) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN inferred_type LIKE '%int' THEN CAST(try_cast(cell AS BIGINT) AS VARCHAR)
                           WHEN inferred_type = 'double' THEN CAST(try_cast(cell AS DOUBLE) + 0 AS VARCHAR)
                           ELSE cell END) AS distinct_values,
       coalesce(fsum(CASE inferred_type WHEN 'string' THEN length(cell)
                                        WHEN 'date' THEN try_cast(cell AS DATE) - DATE '1970-01-01'
                                        ELSE abs(try_cast(cell AS DOUBLE)) END), 0) AS control_total
FROM cells GROUP BY file_name, column_no, column_name, inferred_type"""
