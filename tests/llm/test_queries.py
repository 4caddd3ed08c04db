"""Test the built-in corpus queries on the sample tables against SQL or Python reference implementations."""

import hashlib
import zlib

import pytest

from foliotrace.llm import queries, queries_sql
from tests.llm.support import load_sample_rows
from tests.llm.test_repeated_spans import brute_force
from tests.support import assert_matches_sql, assert_rows, to_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
        queries.archive_round_trip,
    ],
)
def test_query_matches_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir),
        getattr(queries_sql, query.__name__.upper()),
        sample_dir,
    )


def test_span_removal_reports_counts_and_remaining_text_hash(spark, data_root):
    expected = [
        (*counts, len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for *counts, spans, remaining_bytes in brute_force(
            load_sample_rows(data_root), 200
        )
    ]
    assert_rows(
        queries.repeated_span_removal(spark, str(data_root / "sf0.001")), expected
    )


def test_model_training_excludes_held_out_split(spark, data_root):
    rows = queries.language_model_scores(spark, str(data_root / "sf0.001")).collect()
    token_counts = {
        doc_id: len(text.encode().split()) + 1
        for doc_id, text in load_sample_rows(data_root)
    }
    held_out_ids = {
        doc_id for doc_id in token_counts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {
        sum(n for doc_id, n in token_counts.items() if doc_id not in held_out_ids)
    }
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert all(row.score < 0 and row.base_score < 0 for row in rows)


def test_secret_scan_flags_only_token_assignments_in_sample_data(spark, sample_dir):
    rows = to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    expected = [(doc_id, text.lower().count('token = "')) for doc_id, text in rows]
    findings_df = queries.secret_findings(spark, sample_dir)
    assert_rows(findings_df, expected, "doc_id", "n_secrets")
    assert (
        sum(n for (n,) in to_sorted_tuples(findings_df, "n_candidates"))
        > sum(n for _, n in expected)
        > 0
    )
