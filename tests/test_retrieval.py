"""Tests for embedders, the report index, and lexical and vector search against brute-force baselines."""

import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from foliotrace.jobs.index_answers import answer_from_index
from foliotrace.jobs.report_index import ReportIndex
from foliotrace.models.offline import quote_best_report
from foliotrace.operators import embedding, lexical_search, reports, vector_search
from foliotrace.plans import retrieval, retrieval_sql
from foliotrace.sources.tables import read_table, read_tables
from tests.awkward_tables import case
from tests.support import START, assert_rows, make_df, run_sql, to_sorted_tuples

VECTOR_SCHEMA = "id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def word_vectors(texts):
    counts = [
        Counter(word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text))
        for text in texts
    ]
    vocabulary = sorted(set().union(*counts))
    return l2_normalize(
        np.array([[count[word] for word in vocabulary] for count in counts], float)
    )


def top_k_hits(query_ids, ids, scores, k):
    ranked = (
        sorted(zip(ids, row), key=lambda hit: (-round(hit[1], 9), hit[0]))[:k]
        for row in scores.tolist()
    )
    return [
        (query, rank, *hit)
        for query, hits in zip(query_ids, ranked)
        for rank, hit in enumerate(hits, 1)
    ]


def make_length_embedder(name="length", refuse=()):
    """Return a stub embedder that encodes text as ``[len(text), 1.0]`` and fails on any text in ``refuse``."""

    def encode(texts):
        assert not set(texts) & set(refuse)
        return [[len(text), 1.0] for text in texts]

    return embedding.model_embedder(name, lambda: encode, batch_size=2)


def test_hashed_vectors_approximate_word_count_cosine_similarity(spark, data_dir):
    embedded = embedding.embed_texts(
        read_table(spark, data_dir, "earnings_reports"), "indexed_doc"
    )
    rows = to_sorted_tuples(embedded, "indexed_doc", "n_words", "embedding")
    assert all((vector is None) == (n_words == 0) for _, n_words, vector in rows)
    texts, vectors = zip(*((text, vector) for text, _, vector in rows if vector))
    vectors = np.array(vectors)
    exact = word_vectors(texts)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    assert np.abs(vectors @ vectors.T - exact @ exact.T).mean() < 0.07


def test_hashed_vector_has_unit_norm_when_collisions_cancel_out(spark):
    texts = make_df(spark, "text STRING", [(f"a w{i}",) for i in range(20)])
    vectors = to_sorted_tuples(
        embedding.embed_texts(texts, "text", embedding.hashing_embedder(1)), "embedding"
    )
    assert {abs(vector[0]) for (vector,) in vectors} == {1.0}


@pytest.mark.parametrize(("block_rows", "k"), [(1_000, 2), (60, 2), (60, 5)])
def test_lexical_search_is_exact_with_scan_and_pruned_joins(spark, block_rows, k):
    rng = random.Random(k)

    def random_text(max_words):
        return " ".join(
            f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, max_words))
        )

    documents = [random_text(12) for _ in range(400)] + ["w1 w2 w3"] * 200
    rng.shuffle(documents)
    questions = sorted({random_text(5) for _ in range(250)} | {"unheard of"})
    ids = [f"d{i}" for i in range(len(documents))]
    vectors = word_vectors(questions + documents)
    hits = lexical_search.top_documents(
        make_df(
            spark,
            "query_text STRING",
            [(question,) for question in [*questions, *questions[:5], "?", None]],
        ),
        make_df(
            spark,
            "doc_id STRING, text STRING",
            [*zip(ids, documents), ("a", "…"), ("b", None)],
        ),
        k,
        block_rows,
    )
    assert_rows(
        hits,
        top_k_hits(
            questions, ids, vectors[: len(questions)] @ vectors[len(questions) :].T, k
        ),
    )


def test_common_word_queries_prune_most_documents(spark, monkeypatch):
    rng = random.Random(0)
    common_words = [f"c{n}" for n in range(8)]
    documents = [
        rng.sample(common_words, 5) + [f"r{rng.randrange(300)}" for _ in range(n % 90)]
        for n in range(4_000)
    ]
    documents = [" ".join(words) for words in documents]
    questions = sorted(
        {" ".join(rng.sample(common_words, rng.randint(2, 4))) for _ in range(200)}
    )
    pair_count = spark.sparkContext.accumulator(0)
    score_block = lexical_search._best_in_block

    def score_block_spy(queries, block, k):
        pair_count.add(len(queries) * len(block))
        return score_block(queries, block, k)

    monkeypatch.setattr(lexical_search, "_best_in_block", score_block_spy)
    ids = [f"d{n}" for n in range(len(documents))]
    vectors = word_vectors(questions + documents)
    hits = lexical_search.top_documents(
        make_df(spark, "query_text STRING", zip(questions)),
        make_df(spark, "doc_id STRING, text STRING", zip(ids, documents)),
        block_rows=100,
    )
    assert_rows(
        hits,
        top_k_hits(
            questions, ids, vectors[: len(questions)] @ vectors[len(questions) :].T, 2
        ),
    )
    assert 0 < pair_count.value < 0.1 * len(questions) * len(documents)


def test_long_queries_score_each_document_once(spark, monkeypatch):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(150)]
    documents = [" ".join(rng.choices(words, k=30)) for _ in range(12)]
    questions = [
        " ".join(rng.choices(words, k=length)) for length in (3, 4, 400, 500, 600)
    ]
    pair_count = spark.sparkContext.accumulator(0)
    score_block = lexical_search._best_in_block

    def score_block_spy(queries, block, k):
        pair_count.add(
            sum(len(query_words) >= 400 for query_words in queries["words"])
            * len(block)
        )
        return score_block(queries, block, k)

    monkeypatch.setattr(lexical_search, "_best_in_block", score_block_spy)
    ids = [f"d{n}" for n in range(len(documents))]
    vectors = word_vectors(questions + documents)
    hits = lexical_search.top_documents(
        make_df(spark, "query_text STRING", zip(questions)),
        make_df(spark, "doc_id STRING, text STRING", zip(ids, documents)),
        block_rows=4,
    )
    assert_rows(
        hits,
        top_k_hits(
            questions, ids, vectors[: len(questions)] @ vectors[len(questions) :].T, 2
        ),
    )
    assert pair_count.value == 3 * len(documents)


@pytest.mark.parametrize("block_rows", [1_000, 16])
def test_vector_search_is_exact_with_scan_and_grid_partitioning(spark, block_rows):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(40, 8))
    index = np.repeat(rng.normal(size=(30, 8)), 3, axis=0)
    hits = vector_search.nearest(
        *(make_df(spark, VECTOR_SCHEMA, list(enumerate(m))) for m in (queries, index)),
        2,
        block_rows,
    )
    assert_rows(
        hits,
        top_k_hits(
            range(40), range(90), l2_normalize(queries) @ l2_normalize(index).T, 2
        ),
    )


def test_invalid_vectors_are_filtered_out(spark, awkward_dir):
    assert to_sorted_tuples(
        embedding.usable(read_table(spark, awkward_dir, "embeddings"), 64), "vec_id"
    ) == [(i,) for i in range(1, 7)]
    assert retrieval.vector_topk_approx(spark, awkward_dir).count() == 12


@pytest.mark.parametrize("copies", [0, 2_000])
def test_approximate_search_is_close_to_exact_and_independent_of_partitioning(
    spark, copies
):
    vectors = np.random.default_rng(0).normal(size=(6_000, 64))
    vectors[:copies] = vectors[0]
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    hits = to_sorted_tuples(vector_search.nearest_approx(None, df))
    scores = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(scores, -np.inf)
    assert [(query, rank) for query, rank, *_ in hits] == [
        (i, rank) for i in range(6_000) for rank in (1, 2)
    ]
    assert np.allclose(
        [score for *_, score in hits], [scores[query, hit] for query, _, hit, _ in hits]
    )
    assert (
        sum(score for *_, score in hits) > 0.93 * np.partition(scores, -2)[:, -2:].sum()
    )
    assert (
        to_sorted_tuples(vector_search.nearest_approx(None, df.repartition(3))) == hits
    )


@pytest.mark.parametrize("n_vectors", [3, 70, 500])
def test_approximate_search_uses_hash_buckets_for_small_tables(
    spark, monkeypatch, n_vectors
):
    def search_with_size_check(queries, index, k, search=vector_search._best_in_block):
        assert len(index) < 150
        return search(queries, index, k)

    monkeypatch.setattr(vector_search, "_best_in_block", search_with_size_check)
    vectors = np.random.default_rng(2).normal(size=(n_vectors, 64))
    scores = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(scores, -np.inf)
    exact_total = np.sort(scores)[:, -2:].sum()
    hit_scores = to_sorted_tuples(
        vector_search.nearest_approx(
            None, make_df(spark, VECTOR_SCHEMA, enumerate(vectors))
        ),
        "score",
    )
    assert len(hit_scores) == 2 * n_vectors and np.sum(
        hit_scores
    ) > exact_total - 0.07 * abs(exact_total)


def test_approximate_search_matches_noisy_queries_to_source_vectors(spark):
    rng = np.random.default_rng(1)
    index = rng.normal(size=(600, 32))
    queries = np.repeat(index[:3], 200, axis=0) + rng.normal(scale=0.02, size=(600, 32))
    input_dfs = (
        make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix)))
        for matrix in (queries, index)
    )
    hits = vector_search.nearest_approx(*input_dfs, k=1, bucket_rows=20)
    assert_rows(hits, [(i, i // 200) for i in range(600)], "query_id", "id")


def test_build_rejects_invalid_keys_and_preserves_existing_index(
    spark, awkward_dir, tmp_path
):
    index = ReportIndex(spark, str(tmp_path))
    index.build(read_table(spark, awkward_dir, "earnings_reports"))
    entries = to_sorted_tuples(index.entries())
    index.build(make_df(spark, "earnings_reports", [("new",), (None, "NEW")]))
    assert to_sorted_tuples(index.entries()) == entries
    assert_rows(
        index.rejected.read(),
        [("D4", "conflicting_rows"), (None, "missing_doc_id")] * 2,
        "doc_id",
        "reason",
    )
    with pytest.raises(ValueError, match="embedder"):
        ReportIndex(spark, str(tmp_path), make_length_embedder()).sync(
            make_df(spark, "report_changes", [])
        )


def test_index_build_is_atomic(spark, awkward_dir, tmp_path):
    reports_df = make_df(
        spark,
        "earnings_reports",
        [(f"D{i}", None, None, None, f"text {i}") for i in range(20)],
    )
    with pytest.raises(Exception, match="AssertionError"):
        ReportIndex(
            spark, str(tmp_path), make_length_embedder(refuse=["text 7"])
        ).build(reports_df)
    index = ReportIndex(spark, str(tmp_path), make_length_embedder())
    assert not index.exists() and index.entries().isEmpty()
    index.build(reports_df)
    assert index.entries().count() == 20


def test_sync_embeds_only_new_text_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    reports_df, changes = read_tables(
        spark, awkward_dir, "earnings_reports", "report_changes"
    )
    ReportIndex(spark, f"{tmp_path}/synced", make_length_embedder()).build(reports_df)
    index = ReportIndex(
        spark,
        f"{tmp_path}/synced",
        make_length_embedder(refuse=["Tecno revenue rose; revenue guidance held."]),
    )
    index.sync(changes.filter("change_id <> 99"))
    entries = to_sorted_tuples(index.entries())
    index.sync(changes.filter("change_id = 99"))
    index.sync(changes)
    assert to_sorted_tuples(index.entries()) == entries
    assert [entry[0] for entry in entries] == ["D1", "D3", "D4", "D5", "D6", "D7", "D8"]

    rebuilt = ReportIndex(spark, f"{tmp_path}/rebuilt", make_length_embedder())
    rebuilt.build(index.entries())
    assert to_sorted_tuples(index.entries(), "doc_id", "embedding") == to_sorted_tuples(
        rebuilt.entries(), "doc_id", "embedding"
    )


def test_deleted_report_can_be_reinserted_with_same_text(spark, tmp_path):
    report = ("D1", "TEC", None, None, "same text")
    index = ReportIndex(spark, str(tmp_path))
    index.build(make_df(spark, "earnings_reports", [report]))
    before = to_sorted_tuples(index.entries(), "embedding")
    index.sync(make_df(spark, "report_changes", [(1, 1, START, "delete", *report)]))
    index.sync(make_df(spark, "report_changes", [(2, 2, START, "insert", *report)]))
    assert to_sorted_tuples(index.entries(), "embedding") == before


def test_applying_snapshot_diff_as_change_feed_produces_new_snapshot(spark, tmp_path):
    old = make_df(
        spark,
        "earnings_reports",
        [
            ("kept", "A"),
            ("gone", "A"),
            ("moved", "A"),
            ("edited", "A", None, None, "x"),
        ],
    )
    new = make_df(
        spark,
        "earnings_reports",
        [
            ("kept", "A"),
            ("added", "A"),
            ("moved", "B"),
            ("edited", "A", None, None, "y"),
        ],
    )
    diff = reports.snapshot_diff(old, new)
    expected = [
        ("gone", "delete", None),
        ("added", "insert", None),
        ("moved", "update", False),
        ("edited", "update", True),
    ]
    assert_rows(diff, expected, "doc_id", "change_type", "text_changed")
    assert reports.snapshot_diff(old, old).isEmpty()
    index = ReportIndex(spark, str(tmp_path))
    index.build(old)
    index.sync(reports.to_change_feed(diff, commit_version=1))
    assert_rows(index.entries(), to_sorted_tuples(new), *new.columns)


@pytest.mark.parametrize("approximate", [False, True])
def test_index_search_uses_custom_embedder(spark, tmp_path, approximate):
    index = ReportIndex(spark, str(tmp_path), make_length_embedder("org/model:v1"))
    index.build(
        make_df(
            spark,
            "earnings_reports",
            [(f"D{n}", None, None, None, "x" * n) for n in range(6)],
        )
    )
    hits = index.search(
        make_df(spark, "query_text STRING", [("ab",), ("abcde",), ("?",)]),
        1,
        approximate,
    )
    assert_rows(hits, [("ab", "D2"), ("abcde", "D5")], "query_text", "doc_id")


def test_search_results_are_independent_of_query_batch_size(spark, tmp_path):
    def random_texts(count, seed):
        rng = random.Random(seed)
        return [
            " ".join(f"w{rng.randrange(400)}" for _ in range(6)) for _ in range(count)
        ]

    index = ReportIndex(spark, str(tmp_path), embedding.hashing_embedder(32))
    report_rows = [
        {"doc_id": f"D{n}", "indexed_doc": text}
        for n, text in enumerate(random_texts(2_500, 0))
    ]
    index.build(make_df(spark, "earnings_reports", report_rows))
    small_batch_hits, large_batch_hits = (
        to_sorted_tuples(
            index.search(make_df(spark, "query_text STRING", zip(random_texts(n, 1))))
        )
        for n in (100, 9_100)
    )
    assert (
        len(small_batch_hits) == 200
        and len(large_batch_hits) == 18_200
        and set(small_batch_hits) <= set(large_batch_hits)
    )


def test_answers_reflect_change_feed_updates(spark, tmp_path):
    rows = [("D1", "A", None, None, "Acme revenue"), ("D2", "B", None, None, "Bolt")]
    reports_df = make_df(spark, "earnings_reports", rows)
    changes = [
        (1, 1, START, "delete", "D1"),
        (2, 1, START, "insert", "D3", "A", None, None, "Acme revenue restated"),
    ]
    cases = make_df(
        spark,
        "eval_cases",
        [case(1, "Acme revenue?", None), case(2, "Acme price?", None)],
    )

    def get_answers(change_rows):
        tables = (reports_df, make_df(spark, "report_changes", change_rows), cases)
        return to_sorted_tuples(
            answer_from_index(
                *tables, embedding.DEFAULT_EMBEDDER, quote_best_report, str(tmp_path)
            )
        )

    no_search_answer = (2, "No search needed.", None, None, 0)
    assert get_answers([]) == [(1, "Acme revenue", "D1", "D2", 0), no_search_answer]
    assert get_answers(changes) == [
        (1, "Acme revenue restated", "D3", "D2", 1),
        no_search_answer,
    ]


def test_sample_index_answers_match_brute_force_search(spark, sample_dir):
    model = to_sorted_tuples(read_table(spark, sample_dir, "word_vectors"))
    model = {
        word: vector
        for word, vector in model
        if vector and len(vector) == 64 and None not in vector and any(vector)
    }

    def tokenize(text):
        return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]

    def embed(text):
        return np.sum(
            [np.zeros(64), *(model[word] for word in tokenize(text) if word in model)],
            axis=0,
        )

    entries = to_sorted_tuples(
        run_sql(retrieval_sql.SYNCED_INDEX, sample_dir),
        "doc_id",
        "indexed_doc",
        "commit_version",
    )
    entries = [entry for entry in entries if embed(entry[1]).any()]
    vectors = l2_normalize(np.array([embed(text) for _, text, _ in entries]))
    expected = []
    for case_id, question in to_sorted_tuples(
        read_table(spark, sample_dir, "eval_cases").select("case_id", "inputs.query")
    ):
        if {"earnings", "revenue", "guidance"} & set(tokenize(question)):
            scores = (vectors @ l2_normalize(embed(question)[None])[0]).round(9)
            first, second = (
                entries[idx] for idx in np.argsort(-scores, kind="stable")[:2]
            )
            expected.append(
                (
                    case_id,
                    first[1],
                    first[0],
                    second[0],
                    (first[2] is not None) + (second[2] is not None),
                )
            )
        else:
            expected.append((case_id, "No search needed.", None, None, 0))
    assert sum(row[-1] for row in expected) > 20
    assert_rows(retrieval.answer_from_index(spark, sample_dir), expected)


def test_semantic_search_ranks_queried_company_first(spark, sample_dir):
    report_tickers = {
        ticker
        for (ticker,) in to_sorted_tuples(
            reports.deduplicate_reports(
                read_table(spark, sample_dir, "earnings_reports")
            ),
            "ticker",
        )
    }
    top_hits = to_sorted_tuples(
        retrieval.search_earnings_semantic(spark, sample_dir).filter(
            col("hit_rank") == 1
        ),
        "query_text",
        "ticker",
    )
    is_correct = [
        ticker in question.split()
        for question, ticker in top_hits
        if report_tickers & set(question.split())
    ]
    assert len(is_correct) > 30 and np.mean(is_correct) > 0.8
