"""Check that SQL-expressible queries match DuckDB's columns, types and rows on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from foliotrace.plans import (
    conversations,
    conversations_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    portfolio,
    portfolio_sql,
    retrieval,
    retrieval_sql,
    review,
    review_sql,
    streams,
    streams_sql,
    tracing,
    tracing_sql,
)
from tests.support import assert_matches_sql


def match_queries_to_sql(query_module, sql_module):
    """Pair each query with the SQL statement of the same name, if any. No columns are ignored."""
    names = [
        name
        for name in vars(sql_module)
        if name.isupper() and callable(getattr(query_module, name.lower(), None))
    ]
    return [
        (getattr(query_module, name.lower()), getattr(sql_module, name), ())
        for name in names
        if name[0] != "_"
    ]


# (query, reference SQL, columns the SQL omits). Other tests cover the omitted columns.
COMPARISONS = [
    *match_queries_to_sql(ingestion, ingestion_sql),
    *match_queries_to_sql(portfolio, portfolio_sql),
    *match_queries_to_sql(retrieval, retrieval_sql),
    *match_queries_to_sql(conversations, conversations_sql),
    *match_queries_to_sql(tracing, tracing_sql),
    *match_queries_to_sql(evaluation, evaluation_sql),
    *match_queries_to_sql(review, review_sql),
    (
        ingestion.load_inferred_tables,
        ingestion_sql.INFERRED_TABLE_FIGURES,
        ["table_name"],
    ),
    (retrieval.embed_reports, retrieval_sql.REPORT_WORD_COUNTS, ["embedding"]),
    (retrieval.index_build, retrieval_sql.BUILT_INDEX, ["embedding"]),
    (retrieval.index_sync, retrieval_sql.SYNCED_INDEX, ["embedding"]),
    (
        conversations.execute_tool_calls,
        conversations_sql.TOOL_CALL_OUTCOMES,
        ["content"],
    ),
    (
        conversations.tool_call_audit,
        conversations_sql.TOOL_CALL_COUNTS,
        ["description"],
    ),
    (
        conversations.trace_scenario_runs,
        conversations_sql.SCENARIO_REPLAYS,
        ["new_run_id", "trace_id"],
    ),
    (evaluation.judge_relevance, evaluation_sql.RELEVANCE_VERDICTS, ["rationale"]),
    (evaluation.judge_safety, evaluation_sql.SAFETY_VERDICTS, ["rationale"]),
    (evaluation.judge_tool_usage, evaluation_sql.TOOL_USAGE_VERDICTS, ["rationale"]),
    (
        evaluation.judge_data_quality,
        evaluation_sql.DATA_QUALITY_VERDICTS,
        ["rationale"],
    ),
    (evaluation.judge_tone, evaluation_sql.TONE_VERDICTS, ["rationale"]),
    (evaluation.judge_compliance, evaluation_sql.COMPLIANCE_VERDICTS, ["rationale"]),
    (evaluation.judge_accuracy, evaluation_sql.ACCURACY_VERDICTS, ["rationale"]),
    (
        evaluation.judge_completeness,
        evaluation_sql.COMPLETENESS_VERDICTS,
        ["rationale"],
    ),
    (evaluation.judge_non_empty, evaluation_sql.NON_EMPTY_VERDICTS, ["rationale"]),
    (evaluation.judge_min_length, evaluation_sql.MIN_LENGTH_VERDICTS, ["rationale"]),
    (
        evaluation.judge_no_placeholders,
        evaluation_sql.NO_PLACEHOLDERS_VERDICTS,
        ["rationale"],
    ),
    (evaluation.evaluate_cases, evaluation_sql.ALL_RULE_VERDICTS, ["rationale"]),
    (
        evaluation.backfill_trace_verdicts,
        evaluation_sql.MISSING_TRACE_VERDICTS,
        ["rationale"],
    ),
    (review.open_review_session, review_sql.OPENED_SESSIONS, ["session_run_id"]),
    (streams.message_stream, conversations_sql.GENERATED_MESSAGES, ()),
    (
        streams.index_sync_stream,
        f"SELECT * EXCLUDE (needs_embedding) FROM ({retrieval_sql.SYNCED_INDEX})",
        ["embedding"],
    ),
    (streams.span_ingest_stream, streams_sql.DAILY_SPAN_CHECK, ()),
    (streams.span_hourly_stream, streams_sql.HOURLY_METRICS, ()),
    (streams.assemble_traces_stream, streams_sql.TRACE_SUMMARIES, ()),
    (streams.hard_checks_stream, streams_sql.RUN_GATES, ()),
    (streams.label_upsert_stream, streams_sql.LATEST_LABELS, ()),
    (streams.trace_feedback_stream, streams_sql.MATCHED_VOTES, ()),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each uses only one core on tables this small."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, sql, ignored_columns):
        assert_matches_sql(query(spark, data_dir), sql, data_dir, ignored_columns)

    with ThreadPoolExecutor(6) as pool:
        yield {
            case[0].__name__: pool.submit(compare, *case)
            for case in COMPARISONS
            if case[0].__name__ in selected
        }


@pytest.mark.parametrize("name", [query.__name__ for query, _, _ in COMPARISONS])
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
