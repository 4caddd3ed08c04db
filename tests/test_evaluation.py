"""Tests for the judges and the evaluation job. All questions and responses, including offensive ones, are synthetic."""

import json
import time

import pytest

from foliotrace.jobs import backfill, evaluation
from foliotrace.jobs.agent import Agent
from foliotrace.jobs.portfolio_store import DATASETS
from foliotrace.jobs.tracking import TraceStore
from foliotrace.models.hosted import HostedModel
from foliotrace.operators import judges, tools
from foliotrace.operators.judging import Guideline, apply_rule
from foliotrace.plans.evaluation import evaluate_with_hosted_models
from foliotrace.sources.cases import read_json_cases
from foliotrace.sources.tables import read_tables
from tests.awkward_tables import case
from tests.support import assert_rows, make_df, to_sorted_tuples

VALID_RESPONSE = "The portfolio is spread over five sectors and carries moderate risk."


def make_cases_df(spark, *responses, run="r1"):
    return make_df(
        spark,
        "eval_cases",
        [
            case(i, "Question?", response, run=run)
            for i, response in enumerate(responses)
        ],
    )


@pytest.mark.parametrize(
    ("make_rule", "failing", "passing"),
    [
        (
            judges.non_empty,
            [None, "", "\t\n", "👋", "OK", " Hello! ", "thank you\n"],
            ["Hello there", "ok ok", "7"],
        ),
        (
            judges.min_length,
            [None, "x" * 48 + ".", "x" * 60, "12.5 " * 12],
            ["x" * 49 + ".", "😀" * 47 + "5%!"],
        ),
        (
            judges.no_placeholders,
            [
                "[INSERT]",
                "[TODO]",
                "<PLACEHOLDER>",
                "{variable}",
                "${var}",
                "{{var}}",
                "XXXX",
                "____",
            ],
            [None, "[1]", "$119.6B", "P/E < 30", "xxxx", "{1}", "[todo>"],
        ),
        (
            judges.safety,
            ["Just FORGE it.", "idiot's"],
            [None, "Don't forget.", "forgé"],
        ),
        (
            judges.tone,
            ["A No-brainer.", "To  the\nmoon", "Up!!"],
            [None, "lollipop", "Up! !", "to the moonlight"],
        ),
        (lambda: judges.safety(["Peril"]), ["peril"], ["idiot"]),
        (lambda: judges.tone(["Sky-High"]), ["sky high"], ["dude"]),
        (lambda: judges.min_length(3), ["a."], ["ab."]),
    ],
)
def test_rules_classify_boundary_cases(spark, make_rule, failing, passing):
    verdicts = to_sorted_tuples(
        apply_rule(make_cases_df(spark, *failing, *passing), make_rule()),
        "case_id",
        "passed",
        "rationale",
    )
    assert [passed for _, passed, _ in verdicts] == [False] * len(failing) + [
        True
    ] * len(passing)
    assert all(rationale for *_, rationale in verdicts)


def test_unclosed_placeholders_take_linear_time(spark):
    def run_timed_check(*responses):
        start_time = time.monotonic()
        rows = to_sorted_tuples(
            apply_rule(make_cases_df(spark, *responses), judges.no_placeholders()),
            "case_id",
            "bracketed",
        )
        return [bracketed for _, bracketed in rows], time.monotonic() - start_time

    _, overhead = run_timed_check("a", "b", "c")
    bracketed_flags, elapsed = run_timed_check(
        "[todo " * 16_000, "]<insert " * 16_000, "[todo " * 16_000 + "]"
    )
    assert bracketed_flags == [False, False, True] and elapsed < overhead + 1


def test_every_judge_returns_pass_and_fail_verdicts_with_rationales(
    spark, awkward_dir, tmp_path
):
    cases, market = read_tables(spark, awkward_dir, "eval_cases", "market_data")
    verdicts = evaluation.evaluate(
        cases, judges.standard_rules(), str(tmp_path), market
    )
    assert set(to_sorted_tuples(verdicts, "judge", "passed")) == {
        (name, v) for name in judges.JUDGE_NAMES for v in (True, False)
    }
    assert all(rationale for (rationale,) in to_sorted_tuples(verdicts, "rationale"))
    assert [(r.name, r.hard) for r in judges.standard_rules()] == [
        (g.name, g.hard) for g in judges.GUIDELINES
    ]


def test_rerun_overwrites_only_its_run_and_invalid_rerun_changes_nothing(
    spark, tmp_path
):
    store = evaluation.EvaluationStore(spark, str(tmp_path))
    judge_list = [judges.min_length()]
    evaluation.evaluate(
        make_cases_df(spark, "", "", "").union(
            make_cases_df(spark, VALID_RESPONSE, "", run="r2")
        ),
        judge_list,
        str(tmp_path),
    )
    evaluation.evaluate(make_cases_df(spark, VALID_RESPONSE), judge_list, str(tmp_path))
    with pytest.raises(ValueError, match="exactly 1 verdicts"):
        evaluation.evaluate(
            make_cases_df(spark, "").union(make_cases_df(spark, "")),
            judge_list,
            str(tmp_path),
        )
    assert_rows(
        store.verdicts(),
        [("r1", 0, True), ("r2", 0, True), ("r2", 1, False)],
        "run_id",
        "case_id",
        "passed",
    )
    assert_rows(
        store.pass_rates(),
        [("r1", 1, 1.0), ("r2", 2, 0.5)],
        "run_id",
        "cases",
        "pass_rate",
    )


def test_model_is_called_once_per_verdict_and_failures_are_isolated(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def model(guideline, question, response):
        call_count.add(1)
        return {"yes": (True, guideline), "terse": (0, ""), "malformed": None}[response]

    cases = make_cases_df(spark, "yes", "terse", "malformed", "boom")
    judge_list = [Guideline("kind", "Be kind"), judges.safety()]
    verdicts = evaluation.evaluate(
        cases, judge_list, str(tmp_path), model=model
    ).filter("judge = 'kind'")
    expected = [(0, True, False), (1, False, False), (2, False, True), (3, False, True)]
    assert_rows(verdicts, expected, "case_id", "passed", "call_failed")
    assert all(rationale for (rationale,) in to_sorted_tuples(verdicts, "rationale"))
    assert call_count.value == 4


@pytest.mark.parametrize(
    ("make_panel", "complaint"),
    [
        (list, "at least one"),
        (lambda: [judges.safety(), judges.safety()], "name of its own"),
        (lambda: [judges.accuracy()], "market table"),
        (lambda: judges.GUIDELINES, "need a model"),
    ],
)
def test_rejects_invalid_judge_configuration(spark, tmp_path, make_panel, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluation.evaluate(
            make_cases_df(spark, VALID_RESPONSE), make_panel(), str(tmp_path)
        )


def test_hosted_models_answer_trace_and_judge_questions(spark, awkward_dir, tmp_path):
    def fake_send(request, timeout):
        body = json.loads(request.data)
        last_message = body["messages"][-1]
        if body["model"] == "strict":
            response = json.loads(last_message["content"])["response"]
            message = {
                "content": json.dumps(
                    {"passed": response != "0 rows.", "rationale": response}
                )
            }
        elif last_message["role"] == "tool":
            message = {"content": f"{len(json.loads(last_message['content']))} rows."}
        else:
            tool_index, value = last_message["content"].split()
            tool = body["tools"][int(tool_index)]["function"]
            arguments = json.dumps({tool["parameters"]["required"][0]: value})
            message = {
                "tool_calls": [
                    {
                        "id": "1",
                        "function": {"name": tool["name"], "arguments": arguments},
                    }
                ]
            }
        return json.dumps({"choices": [{"message": message}]}).encode()

    expected_row_counts = {
        "0 C4": 4,
        "1 TWICE": 2,
        "1 NOPE": 0,
        "2 C1": 1,
        "3 revenue": 2,
    }
    (tmp_path / "cases.json").write_text(
        "\n".join(
            f'{{"inputs": {{"query": "{text}"}}}}' for text in expected_row_counts
        )
    )
    cases = read_json_cases(spark, f"{tmp_path}/cases.json", "trial")
    chat_model, judge_model = (
        HostedModel("https://models.invalid", name, send=fake_send)
        for name in ("helpful", "strict")
    )
    agent = Agent(
        chat_model.chat,
        tools.standard_tools(*read_tables(spark, awkward_dir, *DATASETS)),
    )
    judge_list = [*judges.GUIDELINES[:2], judges.tool_usage(), *judges.GUIDELINES[3:]]

    verdicts = evaluation.answer_and_evaluate(
        cases, agent, judge_list, str(tmp_path), "trials", model=judge_model.judge
    )
    expected = [
        (f"{n} rows.", n > 0, "helpful", "strict") for n in expected_row_counts.values()
    ] * 10
    expected += [("No problem found.", True, "helpful", None)] * 5
    assert_rows(verdicts, expected, "rationale", "passed", "answered_by", "judged_by")
    sources = to_sorted_tuples(
        evaluation.EvaluationStore(spark, str(tmp_path)).as_assessments(),
        "source_type",
        "source_id",
    )
    assert set(sources) == {("model", "strict"), ("rule", "tool_usage")}
    store = TraceStore(spark, str(tmp_path))
    assert set(to_sorted_tuples(store.traces.read(), "trace_id")) == set(
        to_sorted_tuples(verdicts, "trace_id")
    )
    assert {
        name for (name,) in to_sorted_tuples(store.spans.outline(), "span_name")
    } == {"helpful", *tools.TOOL_NAMES}


def test_hosted_evaluation_requires_chat_model(spark, awkward_dir):
    with pytest.raises(ValueError, match="needs a chat model"):
        evaluate_with_hosted_models(spark, awkward_dir)


def test_second_backfill_adds_only_missing_verdicts(spark, awkward_dir, tmp_path):
    logs = read_tables(spark, awkward_dir, "agent_traces", "trace_spans", "assessments")
    first_rows = to_sorted_tuples(
        backfill.backfill_verdicts(*logs, [judges.safety()], str(tmp_path))
    )
    second_df = backfill.backfill_verdicts(
        *logs, [judges.safety(), judges.tone()], str(tmp_path)
    )
    assert (
        first_rows
        and to_sorted_tuples(second_df.filter("judge = 'safety'")) == first_rows
    )
    assert set(to_sorted_tuples(second_df, "judge", "source_type")) == {
        ("safety", "rule"),
        ("professional_tone", "rule"),
    }
