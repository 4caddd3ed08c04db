"""Check that sketches and trained models stay within error bounds against exact or held-out values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from foliotrace.jobs import guidelines, training
from foliotrace.models.offline import avoids_quoted_wording
from foliotrace.operators import quality_model
from foliotrace.plans import learning, tracing, tracing_sql
from foliotrace.sources.commits import read_result
from foliotrace.sources.tables import read_table, read_tables
from tests.awkward_tables import LABEL_SCHEMAS, label
from tests.support import assert_rows, make_df, run_sql, to_sorted_tuples, write_tables


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_latency_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in to_sorted_tuples(run_sql(tracing_sql.DAILY_DURATIONS, data_dir))
    }
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(tracing.span_latency_approx(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for group, (n, *percentiles) in estimates.items():
        assert n == len(exact[group]) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert any(
                abs(rank - quantile * n) <= 0.005 * n + 1
                for rank, d in enumerate(exact[group], 1)
                if d == value
            )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = to_sorted_tuples(run_sql(tracing_sql.EXACT_DISTINCT_LOOKUPS, data_dir))
    for estimate, expected in zip(
        to_sorted_tuples(tracing.distinct_lookups_approx(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_quality_judge_meets_auc_threshold_on_held_out_traces(
    spark, large_dir, tmp_path
):
    traces, assessments = read_tables(spark, large_dir, "agent_traces", "assessments")
    scored = training.train_quality_judge(traces, assessments, str(tmp_path))
    assert scored.filter("poor_score BETWEEN 0 AND 1").count() == traces.count()
    is_poor, scores = map(
        np.array,
        zip(
            *to_sorted_tuples(
                scored.filter("subset = 'test'"), "expert_poor", "poor_score"
            )
        ),
    )
    auc = (np.sign(np.subtract.outer(scores[is_poor], scores[~is_poor])).mean() + 1) / 2
    assert auc > 0.75
    assert_rows(
        read_result(spark, f"{tmp_path}/quality"),
        [(is_poor.sum(), (~is_poor).sum(), auc)],
    )

    rescored = quality_model.score(
        quality_model.with_tokens(traces), training.load_model(spark, str(tmp_path))
    )
    assert to_sorted_tuples(rescored, "trace_id", "poor_score") == to_sorted_tuples(
        scored, "trace_id", "poor_score"
    )


def test_held_out_ratings_do_not_leak_into_quality_scores(spark, sample_dir, tmp_path):
    traces, assessments = read_tables(spark, sample_dir, "agent_traces", "assessments")
    baseline = training.train_quality_judge(traces, assessments, f"{tmp_path}/first")
    held_out_ids = [
        trace_id
        for (trace_id,) in to_sorted_tuples(
            baseline.filter("subset = 'test'"), "trace_id"
        )
    ]
    flipped_rating = when(
        col("trace_id").isin(held_out_ids) & col("rating").isin("Good", "Excellent"),
        "Poor",
    )
    rescored = training.train_quality_judge(
        traces,
        assessments.withColumn("rating", coalesce(flipped_rating, "rating")),
        f"{tmp_path}/second",
    )
    assert held_out_ids and to_sorted_tuples(
        baseline, "trace_id", "poor_score"
    ) == to_sorted_tuples(rescored, "trace_id", "poor_score")


def test_tool_expectation_meets_f1_threshold_without_label_leakage(
    spark, large_dir, tmp_path
):
    cases = read_table(spark, large_dir, "eval_cases")
    scored = training.train_tool_expectation(cases, str(tmp_path))
    called, expected = map(
        np.array,
        zip(*to_sorted_tuples(scored.filter("subset = 'test'"), "called", "expected")),
    )
    f1 = 2 * (called & expected).sum() / (called.sum() + expected.sum())
    assert f1 > 0.85
    assert_rows(
        read_result(spark, f"{tmp_path}/quality").filter("tool_name IS NULL"),
        [(f1,)],
        "f1",
    )

    is_held_out = (
        col("answered_at")
        > cases.agg(expr("max(answered_at) - INTERVAL 18 DAYS")).scalar()
    )
    rescored = training.train_tool_expectation(
        cases.withColumn("tool_results", when(~is_held_out, cases.tool_results)),
        f"{tmp_path}/b",
    )
    assert to_sorted_tuples(
        rescored, "case_id", "tool_name", "score"
    ) == to_sorted_tuples(scored, "case_id", "tool_name", "score")


def scatter(term_sets):
    """Return the sum of squared distances from the term sets' unit vectors to their centroid."""
    vector_sum = Counter()
    for terms in term_sets:
        vector_sum.update(dict.fromkeys(terms, len(terms) ** -0.5))
    return len(term_sets) - sum(value**2 for value in vector_sum.values()) / len(
        term_sets
    )


def test_topics_reduce_variance_and_are_independent_of_row_order(
    spark, sample_dir, tmp_path
):
    cases = read_table(spark, sample_dir, "eval_cases")
    assignments = to_sorted_tuples(training.find_topics(cases, str(tmp_path)))
    clusters = defaultdict(list)
    for (_, inputs), (_, terms, topic) in zip(
        to_sorted_tuples(cases, "case_id", "inputs"), assignments, strict=True
    ):
        words = regex.findall(r"[\p{L}\p{N}]+", (inputs or {}).get("query") or "")
        assert terms == sorted({word.lower() for word in words if word.isalpha()})
        assert (topic is None) == (not terms)
        clusters[topic].append(terms)
    clusters.pop(None)
    assert clusters.keys() <= set(range(20))
    assert sum(map(scatter, clusters.values())) < 0.6 * scatter(
        sum(clusters.values(), [])
    )
    sizes = [(topic, len(questions)) for topic, questions in clusters.items()]
    assert_rows(read_result(spark, f"{tmp_path}/topics"), sizes, "topic", "questions")
    assert (
        to_sorted_tuples(
            training.find_topics(cases.orderBy(desc("case_id")), f"{tmp_path}/again")
        )
        == assignments
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (learning.learned_quality_judge, 9),
        (learning.learned_tool_expectation, 36),
        (learning.question_topics, 9),
    ],
)
def test_training_handles_minimal_data(spark, awkward_dir, query, n_rows):
    assert len(to_sorted_tuples(query(spark, awkward_dir))) == n_rows


# A synthetic tone guideline that passes one phrase the experts reject and fails one they accept.
TONE_GUIDELINES = [("professional_tone", 'Be sober. Fail "Went sharply".')]
RESPONSES = [
    ("It is a steal", False),
    ("Prices went sharply up", True),
    ("Prices rose today", True),
]
RESPONSES += [("Prices fell today", True)] * 7
REVIEWED = [
    (f"{day}/{i}", day * 86_400_000, *example)
    for day in range(30)
    for i, example in enumerate(RESPONSES)
]


def run_guideline_revision(
    spark, output_dir, judge_model, labeled_rows=REVIEWED, **options
):
    examples = make_df(
        spark,
        "trace_id STRING, timestamp_ms BIGINT, response STRING, human_passed BOOLEAN",
        labeled_rows,
    )
    examples = examples.withColumns(
        {"judge": lit("professional_tone"), "question": lit("Price?")}
    )
    guidelines_df = make_df(spark, "judge_guidelines", TONE_GUIDELINES)
    return guidelines.revise_guidelines(
        examples, guidelines_df, judge_model, str(output_dir), **options
    ).first()


def test_revision_corrects_disagreements_injected_into_logs(spark, tmp_path):
    reviews = [
        label(n, trace_id, "ann", "tone_check", "Professional" if passed else "Casual")
        for n, (trace_id, _, _, passed) in enumerate(REVIEWED)
    ]
    data_dir = write_tables(
        tmp_path,
        agent_traces=[
            {"trace_id": row[0], "timestamp_ms": row[1], "response": row[2]}
            for row in REVIEWED
        ],
        assessments=reviews[::2],
        expert_reviews=[(*row[:2], *row[3:]) for row in reviews[1::2]],
        label_schemas=LABEL_SCHEMAS,
        judge_guidelines=TONE_GUIDELINES,
    )
    (row,) = learning.rewrite_guidelines_from_feedback(spark, data_dir).collect()
    amendment = 'Fail a response that says "is a steal". Do not fail one for saying "went sharply".'
    assert row.revised_guideline == f"{row.guideline} {amendment}"
    assert (
        row.train_examples,
        row.disagreements,
        row.test_examples,
        row.failed_calls,
    ) == (120, 24, 180, 0)
    assert (row.agreement_before, row.agreement_after) == pytest.approx(
        (0.8, 1)
    ) and row.improved


def test_rare_disagreements_leave_guideline_unchanged(spark, tmp_path):
    row = run_guideline_revision(spark, tmp_path, avoids_quoted_wording, REVIEWED[:200])
    assert row.disagreements == 4 and row.revised_guideline == row.guideline
    assert row.agreement_before == row.agreement_after and not row.improved


def test_both_guideline_versions_use_same_model_and_exclude_failed_calls(
    spark, tmp_path
):
    def judge(guideline, question, response):
        assert "rose" not in response or "STEAL" not in guideline
        return not ("STEAL" in guideline and "steal" in response), "Read."

    row = run_guideline_revision(
        spark,
        tmp_path,
        judge,
        writer=lambda messages, _: {"content": messages[-1]["content"].upper()},
    )
    assert (
        row.agreement_before,
        row.agreement_after,
        row.failed_calls,
    ) == pytest.approx((8 / 9, 1, 18))


def test_revisions_improve_expert_agreement_on_sample_guidelines(spark, large_dir):
    rows = learning.rewrite_guidelines_from_feedback(spark, large_dir).collect()
    assert len(rows) == 5 and all(
        row.revised_guideline.startswith(row.guideline) for row in rows
    )
    assert sum(row.improved for row in rows) >= 3
