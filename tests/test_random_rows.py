"""Fuzz tests on seeded random rows, using small value sets to produce frequent ties, duplicates and malformed values.

The corrupted payloads and chat turns are synthetic test data.
"""

import csv
import io
import json
import random

import pytest

from foliotrace.operators.running import ROWS_PER_SLICE_SETTING
from foliotrace.operators.runs import label_traces
from foliotrace.plans import (
    conversations,
    conversations_sql,
    evaluation,
    evaluation_sql,
    tracing,
    tracing_sql,
)
from foliotrace.sources import csv_files
from tests.awkward_tables import (
    MARKET,
    QUOTES,
    SEARCH,
    SUMMARY,
    case,
    csv_file_lines,
    message,
    span,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    settings,
    write_tables,
)

THREE_STRING_SCHEMA = "a STRING, b STRING, c STRING"


def sample_up_to(rng, values, max_size):
    return rng.choices(values, k=rng.randint(0, max_size))


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    rng = random.Random(7)
    choice = rng.choice

    def random_span(i):
        parent_id = choice(
            [None, *(f"s{rng.randrange(i - 12, i + 3)}" for _ in range(8))]
        )
        timing = rng.randrange(40) + choice([0, 0.5]), choice([None, -1, 0, 1, 2, 9])
        trace_id = choice(["hot", f"t{i // 20}"])
        return span(
            trace_id,
            f"s{i}",
            parent_id,
            choice(["LLM", "TOOL", "CHAIN"]),
            choice("ab"),
            *timing,
            outputs=str(i),
        )

    def random_message():
        calls = [
            (call_id, MARKET, None)
            for call_id in sample_up_to(rng, [None, "x", "y"], 2)
        ]
        return message(
            choice(["tool", "assistant", None]),
            str(rng.random()),
            calls,
            choice([None, "x", "y"]),
        )

    def random_text():
        tokens = "TEC V tec C1 C2 1 0 , . 250 ! own price revenue unavailable lol é [todo ] { } x".split()
        return "".join(sample_up_to(rng, [*tokens, *" " * 16], 24))

    def random_tool_results():
        return [
            (tool, choice([random_text(), random_text(), "[]", None]))
            for tool in sample_up_to(rng, [SUMMARY, MARKET, SEARCH, None], 3)
        ]

    spans = [random_span(i) for i in range(600)]
    steps = [
        (
            choice([0, i // 9]),
            i,
            choice(["input", "agent", "tools"]),
            at(microseconds=rng.randrange(9_000)),
            messages,
        )
        for i in range(400)
        for messages in [[random_message() for _ in range(rng.randrange(3))]]
    ]
    return write_tables(
        tmp_path_factory.mktemp("random"),
        trace_spans=spans + spans[::7],
        agent_steps=steps + steps[::7],
        eval_cases=[
            case(i, random_text(), random_text(), *random_tool_results())
            for i in range(1_000)
        ],
        market_data=QUOTES,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (tracing.assemble_traces, tracing_sql.ASSEMBLE_TRACES),
        (tracing.span_tree, tracing_sql.SPAN_TREE),
        (tracing.trace_time_breakdown, tracing_sql.TRACE_TIME_BREAKDOWN),
        (conversations.tool_call_replies, conversations_sql.TOOL_CALL_REPLIES),
        (evaluation.judge_accuracy, evaluation_sql.ACCURACY_VERDICTS),
        (evaluation.evaluate_cases, evaluation_sql.ALL_RULE_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql(spark, random_dir, query, sql):
    with settings(spark, {ROWS_PER_SLICE_SETTING: "10"}):
        assert_matches_sql(
            query(spark, random_dir), sql, random_dir, ignore=["rationale"]
        )


def test_random_text_round_trips_through_csv_ingestion_and_export(spark, tmp_path):
    rng = random.Random(3)

    def random_records(alphabet):
        return [
            tuple("".join(sample_up_to(rng, alphabet, 4)) or None for _ in range(3))
            for _ in range(2_000)
        ]

    source_rows, buffer = random_records("a,\"\\ #'é\t"), io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *source_rows])
    lines = make_df(
        spark,
        "landing_lines",
        csv_file_lines("file.csv", "texts", *buffer.getvalue().splitlines()),
    )
    csv_files.stage_lines(lines, f"{tmp_path}/landing")
    assert_rows(
        csv_files.read_dataset(
            spark, f"{tmp_path}/landing", "texts", THREE_STRING_SCHEMA
        ),
        source_rows,
    )
    assert_rows(csv_files.parse_lines(lines, "texts", THREE_STRING_SCHEMA), source_rows)

    export_rows = random_records('a,"\\ \r\n😀')
    assert_rows(
        csv_files.export_csv(
            make_df(spark, THREE_STRING_SCHEMA, export_rows), f"{tmp_path}/export"
        ),
        export_rows,
    )


def expected_label(payloads):
    def parse_payload(text):
        try:
            return json.loads(text or "null")
        except ValueError:
            return text

    def extract_candidates(value, keys):
        return (
            [value.get(key) for key in keys]
            if isinstance(value, dict)
            else [value] * isinstance(value, str)
        )

    inputs, request, metadata = map(parse_payload, payloads)
    entry = (
        metadata[0]
        if isinstance(metadata, list) and metadata and isinstance(metadata[0], dict)
        else {}
    )
    candidates = [
        *extract_candidates(inputs, ["query", "question", "messages"]),
        *extract_candidates(request, ["query", "question"]),
        *extract_candidates(entry, ["query" if "query" in entry else "question"]),
    ]
    first = next(filter(None, candidates), "N/A")
    text = (
        first
        if isinstance(first, str)
        else json.dumps(first, ensure_ascii=False, separators=(",", ":"))
    )
    return "Trace t" if first == "N/A" else text[:80]


def test_trace_labels_match_reference_for_random_payloads(spark):
    rng = random.Random(5)
    json_values = [
        None,
        "",
        "",
        "N/A",
        "plain",
        'q"\\\n😀é',
        " ",
        0,
        0.0,
        7,
        1.5,
        True,
        False,
        [],
        {},
        [0],
        {"z": 1, "a": "é"},
    ]

    def random_payload():
        record = {
            key: rng.choice(json_values)
            for key in sample_up_to(rng, ["query", "question", "messages", "Query"], 3)
        }
        value = rng.choice([record, record, [record], rng.choice(json_values)])
        text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
        return rng.choice([None, None, *[text] * 12, text[:-1], f"{text} x"])

    rows = [
        (random_payload(), random_payload(), random_payload()) for _ in range(3_000)
    ]
    schema = "trace_id STRING, inputs STRING, request STRING, request_metadata STRING"
    labelled = label_traces(
        make_df(spark, schema, [("t", *row) for row in rows]).repartition(4)
    )
    assert_rows(
        labelled.drop("trace_id", "found_in"),
        [(*row, expected_label(row)) for row in rows],
    )
