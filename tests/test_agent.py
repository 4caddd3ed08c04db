"""Tests for the agent loop, its tools and the records it writes. All chat turns are synthetic."""

import hashlib
import json
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark import TaskContext

from foliotrace.jobs import agent, tracking
from foliotrace.models.offline import HoldingsCounter
from foliotrace.operators import conversations, runs, tools
from foliotrace.operators.span_tree import span_tree
from foliotrace.plans.conversations import execute_tool_calls
from foliotrace.plans.conversations_sql import ANSWER_CASES
from foliotrace.sources.commits import read_result
from foliotrace.sources.schemas import MESSAGES
from foliotrace.sources.tables import read_table, read_tables
from tests.awkward_tables import case, holding, message
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    settings,
    to_sorted_tuples,
)

REQUEST_SCHEMA = "trace_id STRING, experiment STRING, query STRING, run_id STRING, request_metadata STRING"


@pytest.fixture
def book_tools(spark, awkward_dir):
    return tools.portfolio_tools(
        *read_tables(spark, awkward_dir, "portfolio_holdings", "market_data")
    )


def cases(spark, *questions):
    return make_df(
        spark,
        "eval_cases",
        [case(i, question, None) for i, question in enumerate(questions)],
    )


def test_tool_replies_contain_result_rows_or_error(spark, awkward_dir):
    results = to_sorted_tuples(
        execute_tool_calls(spark, awkward_dir), "tool_call_id", "result_rows", "content"
    )
    replies = {call_id: (n_rows, content) for call_id, n_rows, content in results}
    for n_rows, content in replies.values():
        assert (
            content.startswith("Error")
            if n_rows is None
            else len(json.loads(content)) == n_rows
        )
    rows = {
        call_id: json.loads(content)
        for call_id, (n_rows, content) in replies.items()
        if n_rows
    }
    assert Counter(row["ticker"] for row in rows["b"]) == {
        "GONE": 1,
        "TWICE": 2,
        None: 1,
    }
    assert list(rows["d"][0].values()) == [0, None, None, None, "Low"]
    quotes = [(row["current_price"], row["next_earnings_date"]) for row in rows["e"]]
    assert quotes == [(0.1, "2025-04-01"), (0.2, "2025-04-01")]
    assert [(row["doc_id"], row["score"]) for row in rows["h"]] == [
        ("D1", 0.0),
        ("D2", 0.0),
    ]


def test_empty_system_prompt_adds_no_message(spark, awkward_dir):
    prompts = conversations.prepare_prompts(
        read_table(spark, awkward_dir, "agent_steps"), ""
    )
    assert_rows(prompts, [(1, 3), (2, 0), (4, 1)], "conv_id", "n_messages")


def test_system_prompt_is_sent_first_and_not_stored(spark, book_tools, tmp_path):
    def model(messages, tool_specs):
        assert (
            messages[0] == {"role": "system", "content": "Secret brief."}
            and len(tool_specs) == 3
        )
        if messages[-1]["role"] == "user":
            return {
                "tool_calls": [
                    {"id": "x", "name": "nonsense"},
                    {"id": "y", "name": tool_specs[0]["name"]},
                ]
            }
        return {
            "content": " ".join(m["role"] + m.get("tool_call_id", "") for m in messages)
        }

    history = [
        message("system", "Own."),
        message("assistant", None, [("old", "dropped", "{}")]),
        message("user", "Hi"),
    ]
    conversations_df = make_df(
        spark, f"conv_id BIGINT, messages {MESSAGES}", [(7, history)]
    )
    transcript = agent.run_conversations(
        conversations_df,
        agent.Agent(model, book_tools, "Secret brief.", threads=2),
        str(tmp_path),
    )
    expected = [
        (1, 0, "assistant", None),
        (1, 1, "tool", tools.ERROR_MESSAGES["unknown_tool"]),
        (1, 2, "tool", tools.ERROR_MESSAGES["bad_arguments"]),
        (2, 0, "assistant", "system system assistant user assistant toolx tooly"),
    ]
    assert_rows(transcript.messages(), expected, "turn", "call_no", "role", "content")
    flattened = to_sorted_tuples(
        conversations.flatten_updates(transcript.steps()),
        "seq",
        "step_no",
        "role",
        "content",
    )
    assert flattened == [
        (seq, step, *row[2:])
        for seq, step, row in zip((1, 2, 3, 4), (1, 2, 2, 3), expected)
    ]
    assert "Secret" not in str(to_sorted_tuples(transcript.turns.read()))


def test_turn_limits_and_failures_are_isolated_per_conversation(
    spark, book_tools, tmp_path
):
    def model(messages, tool_specs):
        tool_request = {
            "tool_calls": [
                {"id": "x", "name": "get_market_data", "arguments": '{"ticker":"TEC"}'}
            ]
        }
        return {
            "loop": tool_request,
            "fine": {"content": "Done."},
            "malformed": {"content": 5},
        }[messages[1]["content"]]

    cases_df = cases(spark, "loop", "fine", "malformed", "raises")
    answers = agent.answer_cases(
        cases_df,
        agent.Agent(model, book_tools, max_turns=2, keep_failures=True),
        str(tmp_path),
    )
    expected = [
        (0, "", 2, 2, 4, False, False),
        (1, "Done.", 1, 0, 1, True, False),
        (2, "", 1, 0, 1, False, True),
        (3, "", 1, 0, 1, False, True),
    ]
    assert_rows(answers.withColumn("error", answers.error.isNotNull()), expected)


def test_worker_crashes_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, book_tools, tmp_path
):
    def crash_on_first_attempt(messages, tool_specs):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return HoldingsCounter()(messages, tool_specs)

    cases_df = read_table(spark, awkward_dir, "eval_cases")
    answers = agent.answer_cases(
        cases_df, agent.Agent(crash_on_first_attempt, book_tools), str(tmp_path)
    )
    assert_matches_sql(answers, ANSWER_CASES, awkward_dir, ignore=["error"])


@pytest.mark.parametrize("n_cases", [5, 500])
def test_model_outage_fails_job_and_rerun_recovers(
    spark, book_tools, tmp_path, n_cases
):
    cases_df = cases(spark, *(f"Question {i}" for i in range(n_cases)))
    with pytest.raises(agent.ModelCallsFailed, match=f"^{n_cases} model calls failed"):
        agent.answer_cases(
            cases_df, agent.Agent(lambda *_: 1 / 0, book_tools), str(tmp_path)
        )
    answers = agent.answer_cases(
        cases_df, agent.Agent(HoldingsCounter(), book_tools), str(tmp_path)
    )
    assert (
        to_sorted_tuples(answers, "answer", "error")
        == [("No client named.", None)] * n_cases
    )


def test_rerun_retries_only_failed_calls_from_the_failed_turn(
    spark, book_tools, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def flaky_model(messages, tool_specs):
        assert (messages[1]["content"], len(messages)) not in [
            ("About C1", 2),
            ("About C4", 4),
        ]
        return HoldingsCounter()(messages, tool_specs)

    def counting_model(messages, tool_specs):
        call_count.add(1)
        return HoldingsCounter()(messages, tool_specs)

    cases_df = cases(spark, "About C1", "About C4", "About C2")
    with pytest.raises(agent.ModelCallsFailed, match="^2 model calls"):
        agent.answer_cases(
            cases_df, agent.Agent(flaky_model, book_tools), str(tmp_path)
        )
    answers = agent.answer_cases(
        cases_df, agent.Agent(counting_model, book_tools), str(tmp_path)
    )
    expected = [
        (n, f"{n_holdings} holdings, 2 quotes.", 3, None)
        for n, n_holdings in enumerate((2, 4, 2))
    ]
    assert_rows(answers, expected, "case_id", "answer", "model_turns", "error")
    assert call_count.value == 3 + 2


def test_new_request_does_not_reuse_previous_answer(spark, tmp_path):
    store = tracking.TraceStore(spark, str(tmp_path))
    for version in ("old", "new"):
        stub_agent = agent.Agent(
            lambda *_, answer=version: {"content": answer, "tokens": 9}, []
        )
        store.trace(
            make_df(spark, REQUEST_SCHEMA, [(version, "e", "Same question?")]),
            stub_agent,
        )
    assert_rows(
        store.traces.read(), [("old", "old"), ("new", "new")], "trace_id", "response"
    )
    assert_rows(store.spans.read(), [("old", 9), ("new", 9)], "trace_id", "tokens")


def test_restart_skips_completed_turns(spark, book_tools, tmp_path):
    summary_tool, quotes_tool, risk_tool = book_tools
    cases_df = cases(spark, "About C4", "About nobody")
    failing_agent = agent.Agent(
        HoldingsCounter(),
        [summary_tool, replace(quotes_tool, run=lambda _: 1 / 0), risk_tool],
    )
    with pytest.raises(ZeroDivisionError):
        agent.answer_cases(cases_df, failing_agent, str(tmp_path))

    resumed_agent = agent.Agent(
        lambda messages, _: {"content": f"Resumed at {len(messages)}."}, book_tools
    )
    expected = [(0, "Resumed at 7.", 3), (1, "No client named.", 1)]
    assert_rows(
        agent.answer_cases(cases_df, resumed_agent, str(tmp_path)),
        expected,
        "case_id",
        "answer",
        "model_turns",
    )


def test_run_scenarios_is_idempotent(
    spark, awkward_dir, book_tools, tmp_path, monkeypatch
):
    scenarios = runs.with_param_map(read_table(spark, awkward_dir, "agent_runs"))

    def replay():
        return to_sorted_tuples(
            tracking.run_scenarios(
                scenarios, agent.Agent(HoldingsCounter(), book_tools), str(tmp_path)
            )
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tracking.RunStore, "record", lambda *_: 1 / 0)
        replay()
    first_result = replay()
    assert replay() == first_result
    assert [row[0] for row in first_result] == ["r1", "r2", "r4", "r5"]
    assert len({new_id for row in first_result for new_id in row[1:3]}) == 8

    spans = tracking.TraceStore(spark, str(tmp_path)).spans.read()
    assert spans.count() == sum(row[-1] + row[-2] for row in first_result)
    assert spans.filter(
        "inputs IS NULL OR outputs IS NULL OR start_time IS NULL OR NOT duration_ms >= 0"
    ).isEmpty()
    assert set(to_sorted_tuples(span_tree(spans), "link_state", "depth")) == {
        ("rooted", 0),
        ("rooted", 1),
    }
    assert read_result(spark, f"{tmp_path}/summary").count() == 4


def test_spans_record_model_inputs_and_token_usage(spark, tmp_path):
    def echoing(messages, tool_specs):
        inputs = [
            {name: value for name, value in message.items() if value is not None}
            for message in messages[1:]
        ]
        digest = hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()
        tool_calls = [
            {
                "id": "x",
                "name": "get_portfolio_summary",
                "arguments": '{"client_id":"C1"}',
            }
        ]
        return {
            "content": digest,
            "tool_calls": tool_calls if len(messages) < 6 else [],
            "tokens": 5,
        }

    holdings = make_df(
        spark, "portfolio_holdings", [holding("C1", None, n) for n in range(2_000)]
    )
    portfolio_tools = tools.portfolio_tools(holdings, make_df(spark, "market_data", []))
    store = tracking.TraceStore(spark, str(tmp_path))
    requests = make_df(
        spark, REQUEST_SCHEMA, [(f"t{i}", "e", f"Take {i // 2}") for i in range(3)]
    )
    store.trace(requests, agent.Agent(echoing, portfolio_tools))

    spans = {
        (span["trace_id"], span["span_id"]): span
        for span in store.spans.read().toArrow().to_pylist()
    }
    assert len(spans) == 3 * (3 + 2)
    for span in spans.values():
        if span["span_type"] == "LLM":
            inputs_json = json.dumps(json.loads(span["inputs"]), sort_keys=True)
            assert (
                hashlib.sha256(inputs_json.encode()).hexdigest()
                == json.loads(span["outputs"])["content"]
            )
            assert (span["span_name"], span["timing"]) == ("echoing", "call")
        else:
            assert sorted(
                row["quantity"] for row in json.loads(span["outputs"])
            ) == list(range(2_000))
            assert (
                span["start_time"]
                >= spans[span["trace_id"], span["parent_span_id"]]["start_time"]
            )
            assert span["timing"] == "batch"
    assert sum(span["tokens"] or 0 for span in spans.values()) == 2 * 3 * 5
    assert {span["trace_id"]: span["copy_of"] for span in spans.values()} == {
        "t0": None,
        "t1": "t0",
        "t2": None,
    }
    assert store.spans.reply_pieces.read().select("reply_id").distinct().count() == 2


def test_reply_for_skewed_client_is_built_across_partitions(spark):
    holdings = [
        holding("C0" if n % 3 == 0 else f"C{n}", "TEC", n) for n in range(9_000)
    ]
    summary_tools = tools.portfolio_tools(
        make_df(spark, "portfolio_holdings", holdings),
        make_df(spark, "market_data", []),
    )[:1]
    calls_df = make_df(
        spark,
        "tool_name STRING, arguments STRING",
        [(summary_tools[0].name, '{"client_id":"C0"}')],
    )
    validated_df = tools.validate_calls(calls_df, summary_tools)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunks = to_sorted_tuples(
            tools.build_result_chunks(validated_df, summary_tools).selectExpr(
                "spark_partition_id()", "n_rows"
            )
        )
    assert (
        len({partition_id for partition_id, _ in chunks}) == 8
        and max(n_rows for _, n_rows in chunks) < 100
    )
    [(n_rows, content)] = to_sorted_tuples(
        tools.execute_calls(validated_df, summary_tools), "result_rows", "content"
    )
    assert n_rows == 3_000 and sorted(
        row["quantity"] for row in json.loads(content)
    ) == list(range(0, 9_000, 3))
