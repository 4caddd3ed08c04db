"""DuckDB reference SQL for the retrieval queries. Embeddings are excluded, and search is brute force."""

from foliotrace.plans.ingestion_sql import EXPORT_REPORTS_CSV, LOAD_REPORTS_CSV
from foliotrace.plans.shared_sql import (
    INDEXED_REPORTS,
    lowercase_words,
    distinct_tool_calls,
    words,
)

REPORT_WORD_COUNTS = f"SELECT doc_id, CAST(len({words('indexed_doc')}) AS INT) AS n_words FROM earnings_reports"

BUILT_INDEX = (
    f"SELECT *, len({words('indexed_doc')}) > 0 AS has_vector FROM {INDEXED_REPORTS}"
)

SYNCED_INDEX = f"""
WITH winners AS (
    SELECT * FROM report_changes WHERE doc_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY commit_version DESC, change_id DESC) = 1)
SELECT doc_id, w.ticker, w.company, w.report_date, w.indexed_doc, commit_version,
       r.doc_id IS NULL OR r.indexed_doc IS DISTINCT FROM w.indexed_doc AS needs_embedding
FROM winners w LEFT JOIN {INDEXED_REPORTS} r USING (doc_id) WHERE change_type <> 'delete'
UNION ALL
SELECT *, NULL, false FROM {INDEXED_REPORTS} ANTI JOIN winners USING (doc_id)"""

REPORT_SNAPSHOT_DIFF = f"""
WITH earlier AS (SELECT doc_id, list_sort(list(DISTINCT r)) AS was FROM ({EXPORT_REPORTS_CSV}) r GROUP BY doc_id),
     later AS (SELECT doc_id, list_sort(list(DISTINCT r)) AS now FROM ({LOAD_REPORTS_CSV}) r GROUP BY doc_id)
SELECT doc_id,
       CASE WHEN now IS NULL THEN 'delete' WHEN len(was) > 1 OR len(now) > 1 THEN 'conflict'
            WHEN was IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN was[1].indexed_doc IS DISTINCT FROM now[1].indexed_doc END AS text_changed
FROM earlier FULL JOIN later USING (doc_id) WHERE doc_id IS NOT NULL AND was IS DISTINCT FROM now"""

SEARCH_EARNINGS = f"""
WITH asked AS (
    SELECT query, term, count(*) AS n
    FROM (SELECT query, unnest({lowercase_words("query")}) AS term
          FROM (SELECT DISTINCT query FROM {distinct_tool_calls("search_earnings_reports", "query")}))
    GROUP BY ALL),
written AS (
    SELECT doc_id, ticker, term, count(*) AS n
    FROM (SELECT doc_id, ticker, unnest({lowercase_words("indexed_doc")}) AS term FROM {INDEXED_REPORTS}) GROUP BY ALL),
dots AS (SELECT query, doc_id, sum(a.n * w.n) AS dot FROM asked a JOIN written w USING (term) GROUP BY ALL),
scores AS (
    SELECT query, doc_id, ticker, coalesce(dot, 0) / sqrt(q.squares * d.squares) AS score
    FROM (SELECT query, sum(n * n) AS squares FROM asked GROUP BY ALL) q
    JOIN (SELECT doc_id, ticker, sum(n * n) AS squares FROM written GROUP BY ALL) d ON true
    LEFT JOIN dots USING (query, doc_id))
SELECT query AS query_text,
       CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, doc_id) AS INT) AS hit_rank,
       doc_id, ticker, score
FROM scores QUALIFY hit_rank <= 2"""
