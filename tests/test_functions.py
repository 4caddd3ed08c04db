"""Tests for column expressions on edge-case text. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from foliotrace.functions import columns, payloads, quoting, text, times
from foliotrace.operators.runs import label_traces
from tests.support import assert_rows, at, make_df


def assert_expression_results(spark, expression, expected, input_type="STRING"):
    """Assert that ``expression`` maps each key of ``expected`` to its value."""
    df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert_rows(
        df.withColumn("result", expression(F.col("given"))), list(expected.items())
    )


def test_text_is_tokenized_before_lowercasing(spark):
    expected = {
        "İz, d'É_x²": ["i̇z", "d", "é", "x²"],
        "株価は？ 12.5": ["株価は", "12", "5"],
        "–": [],
        None: [],
    }
    assert_expression_results(spark, text.lower_words, expected)


def test_numbers_compare_by_value(spark):
    counts = {
        "1,250.50 -1250.5 01250.500": 1,
        "100 1 1.00 10.": 3,
        "0 0.0 000": 1,
        "1,2345": 2,
        "Q1 C007 7": 2,
        None: 0,
    }
    assert_expression_results(
        spark,
        lambda col: size(text.extract_numbers(col)),
        {**counts, f"{10**50} {10**50 + 1}": 2},
    )


def test_client_ids_match_whole_words_only(spark):
    assert_expression_results(
        spark, text.client_ids, {"C2 xC3 C4x éC5 C c6 C٣ (C1) C2": ["C2", "C1"]}
    )


def test_array_value_counts_are_computed_per_row(spark):
    assert_expression_results(
        spark,
        lambda col: columns.array_value_counts(text.words(col))["count"],
        {"b a b c b c": [1, 3, 2], "": []},
    )


def test_sql_string_round_trips_special_characters(spark):
    value = "it's a \\ ${spark.app.name} \n \\n %"
    assert spark.sql(f"SELECT {quoting.sql_string(value)}").first()[0] == value


def test_get_json_string_extracts_only_strings_from_valid_objects(spark):
    invalid_payloads = [
        '{"k":1}',
        '{"k":null}',
        '{"k":["v"]}',
        '{"K":"v"}',
        '{"k":"v"} x',
        '{"k":"v"},1',
        "{'k':'v'}",
        '[{"k":"v"}]',
    ]
    expected = {
        ' {"x":1, "k":"a\\"b"} ': 'a"b',
        '{"k":""}': "",
        '{"k":"v"}': "v",
        **dict.fromkeys([*invalid_payloads, "", None]),
    }
    expected |= {
        '{"k":"v","meta":{"a":1,"a":2}}': "v",
        '{"k":"first","k":"last"}': "last",
    }
    assert_expression_results(
        spark, lambda col: payloads.get_json_string(col, "k"), expected
    )


def test_compact_json_preserves_key_order_and_special_characters(spark):
    values = [
        [{"z": 'é 😀 " \\ \n \t /', "a": [1.5, None, True]}],
        {"b": "\\uD83D", "a": "\\\\😀\\"},
        4711,
    ]
    expected = {
        json.dumps({"k": v}, indent=1): json.dumps(
            v, ensure_ascii=False, separators=(",", ":")
        )
        for v in values
    }
    assert_expression_results(
        spark, lambda col: payloads.compact_json(col, "$.k"), expected
    )


def test_labels_follow_the_fallback_chain(spark):
    fallback = ("Trace abcdefgh", "none")
    expected = [
        ('{"query":"","question":"b"}', None, None, "b", "inputs"),
        ('{"query":"hello","meta":{"a":1,"a":2}}', None, None, "hello", "inputs"),
        ('{"messages":[]}', '{"question":"c"}', None, "c", "request"),
        ('"plain"', '{"query":"c"}', None, "plain", "inputs"),
        ('"plain" text', None, None, '"plain" text', "inputs"),
        ('{"query":0.0,"question":{},"messages":true}', None, None, "true", "inputs"),
        ('{"query":"0"}', None, None, "0", "inputs"),
        ("17", "not json", None, "not json", "request"),
        (None, '{"messages":[{"role":"user"}]}', None, *fallback),
        ('{"query":"N/A"}', '{"query":"c"}', None, *fallback),
        (None, None, '[{"question":"d"}]', "d", "request_metadata"),
        (None, None, '[{"query":null,"question":"d"}]', *fallback),
        (None, None, '{"query":"d"}', *fallback),
        (None, None, "not json", *fallback),
        (json.dumps({"query": "😀" * 81}), None, None, "😀" * 80, "inputs"),
    ]
    traces = make_df(
        spark,
        "inputs STRING, request STRING, request_metadata STRING",
        [row[:3] for row in expected],
    )
    assert_rows(
        label_traces(traces.withColumn("trace_id", lit("abcdefghijk"))).drop(
            "trace_id"
        ),
        expected,
    )


def test_timestamps_are_truncated_in_utc(spark):
    sunday_night = at(hours=-12, microseconds=-1)
    before_epoch = at(days=-30_000, minutes=59)
    assert_expression_results(
        spark,
        times.utc_hour,
        {sunday_night: at(hours=-13), before_epoch: at(days=-30_000)},
        "TIMESTAMP",
    )
    assert_expression_results(
        spark,
        times.utc_monday,
        {sunday_night: at(days=-7).date(), at(hours=-12): at().date()},
        "TIMESTAMP",
    )
