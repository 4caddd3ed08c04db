"""Tests for review sessions and labels, from queueing traces to building an evaluation set."""

from foliotrace.jobs import evaluation
from foliotrace.jobs import review as jobs
from foliotrace.operators import agreement, consensus, judges, labels, review
from foliotrace.sources.cases import write_cases
from foliotrace.sources.tables import read_table, read_tables
from tests.awkward_tables import START_MS, label
from tests.support import assert_rows, make_df, to_sorted_tuples


def test_reopening_preserves_session_and_queue_but_updates_questions(
    spark, awkward_dir, tmp_path
):
    traces, custom_questions = read_tables(
        spark, awkward_dir, "agent_traces", "label_schemas"
    )
    queue_columns = ("session_run_id", "trace_id", "queue_no", "question_no")
    initial_queue = to_sorted_tuples(
        jobs.open_sessions(traces, custom_questions, str(tmp_path)), *queue_columns
    )
    updated_traces = traces.union(
        make_df(spark, "agent_traces", [("newer", "/a/Exp", None, START_MS + 99)])
    )
    reopened = jobs.open_sessions(
        updated_traces, jobs.get_standard_questions(spark), str(tmp_path)
    )
    assert to_sorted_tuples(reopened, *queue_columns) == initial_queue
    choices_by_schema = {
        name: tuple(choices)
        for name, choices in to_sorted_tuples(reopened, "schema_name", "choices")
    }
    assert choices_by_schema == labels.STANDARD_QUESTIONS

    store = jobs.ReviewStore(spark, str(tmp_path))
    expected = [
        ("/a/Exp", ["t4", "t3", "t1", "t2", "t5"]),
        ("/a/exp", ["t8-with-a-long-id", "t9"]),
    ]
    assert_rows(store.sessions_with_queues(), expected, "experiment", "trace_ids")
    assert (
        review.tasks(store.sessions_with_queues(), store.questions()).count() == 7 * 6
    )


def test_fill_queues_is_idempotent(spark, awkward_dir, tmp_path):
    runs, traces = read_tables(spark, awkward_dir, "agent_runs", "agent_traces")
    for _ in range(2):
        jobs.fill_queues(review.sessions(runs), traces, str(tmp_path))
    items = jobs.ReviewStore(spark, str(tmp_path)).items.read().filter("run_id = 's1'")
    assert [trace for _, trace in to_sorted_tuples(items, "queue_no", "trace_id")] == [
        "t1",
        "t2",
        "gone",
        "t3",
        "t5",
        "t6",
    ]


def test_record_labels_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    assessments, questions = read_tables(
        spark, awkward_dir, "assessments", "label_schemas"
    )
    for batch_filter in ("assessment_id > 20", "assessment_id <= 22", "true"):
        jobs.record_labels(assessments.filter(batch_filter), questions, str(tmp_path))
    store = jobs.LabelStore(spark, str(tmp_path))
    assert to_sorted_tuples(store.current.read(), "assessment_id") == [
        (21,),
        (23,),
        (24,),
        (27,),
        (28,),
        (29,),
    ]
    expected = [(22, "bad_rating"), (25, "bad_rating"), (26, "unknown_schema")]
    assert_rows(store.rejected.read(), expected, "assessment_id", "problem")


def test_labelled_traces_convert_to_evaluation_cases(spark, awkward_dir, tmp_path):
    current_labels = labels.current_labels(
        *read_tables(spark, awkward_dir, "assessments", "label_schemas")
    )
    labelled = labels.labelled_cases(
        read_table(spark, awkward_dir, "agent_traces"), current_labels
    )
    cases = write_cases(labelled, f"{tmp_path}/cases", "from-labels")
    tied_cases = to_sorted_tuples(
        cases.filter("trace_id = 't1'"), "inputs", "accuracy_check"
    )
    assert tied_cases == [({"query": "Second key?"}, "Partially Accurate")]
    assert (
        evaluation.evaluate(
            cases,
            [judges.relevance_rule(), judges.tool_usage()],
            f"{tmp_path}/verdicts",
        ).count()
        == 6
    )


def test_kappa_corrects_for_chance_and_is_null_when_expected_agreement_is_one(spark):
    mixed = (
        [(True, True)] * 20
        + [(True, False)] * 5
        + [(False, True)] * 10
        + [(False, False)] * 15
    )
    rows = [*(("mixed", *pair) for pair in mixed), ("constant", True, True)]
    pairs = make_df(
        spark, "judge STRING, judge_passed BOOLEAN, human_passed BOOLEAN", rows
    )
    assert_rows(
        agreement.confusion_matrix(pairs),
        [("mixed", 20, 5, 10, 15, 0.7, 0.4), ("constant", 1, 0, 0, 0, 1.0, None)],
    )


def test_consensus_weights_experts_by_reliability(spark):
    votes = [
        (f"t{i}", expert, rating)
        for i in range(8)
        for expert, rating in [("a", "Good"), ("b", "Good"), ("z", "Poor")]
    ]
    votes += [
        ("split", "a", "Good"),
        ("split", "z", "Poor"),
        ("tied", "x", "Good"),
        ("tied", "y", "Fair"),
    ]
    rows = [
        label(i, trace, expert, "quality_rating", rating)
        for i, (trace, expert, rating) in enumerate(votes)
    ]
    current_labels = labels.current_labels(
        make_df(spark, "assessments", rows), jobs.get_standard_questions(spark)
    )
    consensus_by_trace = dict(
        to_sorted_tuples(
            consensus.compute_consensus(current_labels), "trace_id", "consensus"
        )
    )
    assert (consensus_by_trace["split"], consensus_by_trace["tied"]) == ("Good", "Fair")
