"""Tests that skew handling changes how work is partitioned without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    last,
    lit,
    sort_array,
    spark_partition_id,
)

from foliotrace.operators import consensus, judging, labels, running, skew
from foliotrace.operators.span_tree import span_tree
from foliotrace.plans import (
    conversations,
    conversations_sql,
    evaluation,
    evaluation_sql,
    portfolio,
    review,
    review_sql,
    tracing,
    tracing_sql,
)
from foliotrace.sources.tables import read_table, read_tables
from tests.awkward_tables import span
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    make_df,
    settings,
    to_sorted_tuples,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS pad"
    )


def test_lookup_join_enables_skew_optimization_against_aggregate(spark, lopsided):
    with settings(spark, NO_BROADCAST_CONF):
        key_counts = lopsided.groupBy("key").count()
        assert "skew=true" not in executed_plan(
            lopsided.join(key_counts, "key", "left")
        )
        assert "skew=true" in executed_plan(
            skew.lookup_join(lopsided, key_counts, ["key"], "left")
        )


def test_sql_functions_aggregate_positions_before_shuffling_by_client(
    spark, awkward_dir
):
    def emits_unaggregated_rows(node):
        """Return whether this plan node outputs scanned rows that have not been aggregated."""
        child_results = [
            emits_unaggregated_rows(node.children().apply(i))
            for i in range(node.children().size())
        ]
        if (
            node.nodeName() == "Exchange"
            and "client_id" in node.outputPartitioning().toString()
        ):
            shuffle_is_unaggregated.append(any(child_results))
        return "Aggregate" not in node.nodeName() and (
            any(child_results) or not child_results
        )

    shuffle_is_unaggregated = []
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        emits_unaggregated_rows(
            portfolio.sql_table_functions(spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert shuffle_is_unaggregated and not any(shuffle_is_unaggregated)


def test_collect_if_small_enforces_row_and_byte_limits(spark, monkeypatch):
    df = make_df(spark, "text STRING", [("a",), ("b" * 500,)])
    assert len(skew.collect_if_small(df, 2)) == 2 and skew.collect_if_small(
        df.limit(0), 2
    ).column_names == ["text"]
    assert skew.collect_if_small(df, 1) is None
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 500)
    assert skew.collect_if_small(df, 2) is None


def test_lookup_join_matches_int_and_bigint_keys(spark):
    joined = skew.lookup_join(
        make_df(spark, "key INT", [(1,), (None,)]),
        make_df(spark, "key BIGINT", [(1,), (None,)]),
        ["key"],
    )
    assert_rows(joined, [(1,)])


def test_semi_join_with_few_distinct_keys_avoids_shuffle(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "CHEAPER_THAN_A_JOB", 1)
    keys = spark.range(5_000_000).selectExpr("id % 2 + 1 AS key")
    filtered = skew.semi_join(lopsided, keys)
    assert "hashpartitioning" not in executed_plan(filtered)
    assert_rows(
        filtered, to_sorted_tuples(lopsided.filter("key IN (1, 2)")), *lopsided.columns
    )


def test_exploded_rows_are_never_the_broadcast_side(spark):
    exploded = spark.range(2).selectExpr("explode(array(id, id, 50000, null)) AS key")
    lookup = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    assert "BuildLeft" in executed_plan(skew.lookup_join(exploded, lookup, ["key"]))
    joined = skew.lookup_exploded(exploded, lookup, ["key"])
    assert "BuildRight" in executed_plan(joined)
    assert_rows(joined, [(0, 0), (1, -1)] * 2)


def test_top_k_applies_partial_group_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in executed_plan(
        skew.top_k(lopsided, ["key"], ["id"], 3, "place")
    )


def test_running_values_distribute_hot_key_across_partitions(spark, lopsided):
    with settings(
        spark,
        {
            running.ROWS_PER_SLICE_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result = running.with_running_values(
            lopsided, ["key"], ["id"], sums={"n": lit(1)}
        )
        rows = to_sorted_tuples(result.select("key", "id", "n", spark_partition_id()))
    hot_key_rows = [row for row in rows if row[0] == 0]
    assert [n for _, _, n, _ in hot_key_rows] == list(range(1, len(hot_key_rows) + 1))
    assert len({partition_id for *_, partition_id in hot_key_rows}) == 8


@pytest.mark.parametrize("copies", [0, 500])
def test_sliced_running_values_match_window_functions(spark, copies):
    rng = random.Random(1)
    data = [
        (
            rng.choice([None, "hot", f"k{i % 300}"]),
            i // 7,
            f"{i}",
            rng.choice([None, None, i]),
        )
        for i in range(1_500)
    ]
    df = make_df(
        spark, "key STRING, time INT, tie STRING, value INT", data + data[:1] * copies
    ).coalesce(4)
    running_window = Window.partitionBy("key").orderBy("time", "tie")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    value = col("value")
    expected = df.distinct().select(
        "*",
        F.sum(value).over(running_window),
        F.min(-value).over(running_window),
        last(value, ignorenulls=True).over(preceding_window),
    )
    with settings(spark, {running.ROWS_PER_SLICE_SETTING: "4"}):
        result = running.with_running_values(
            df,
            ["key"],
            ["time", "tie"],
            sums={"a": value},
            least={"b": -value},
            previous={"c": value},
            distinct=True,
        )
    assert_rows(result, to_sorted_tuples(expected))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (tracing.trace_timeline, tracing_sql.TRACE_TIMELINE),
        (tracing.trace_time_breakdown, tracing_sql.TRACE_TIME_BREAKDOWN),
        (conversations.flatten_updates, conversations_sql.FLATTEN_UPDATES),
        (conversations.tool_call_replies, conversations_sql.TOOL_CALL_REPLIES),
        (evaluation.judge_regressions, evaluation_sql.JUDGE_REGRESSIONS),
        (review.review_queue, review_sql.REVIEW_QUEUE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_ordered_queries_match_sql_with_one_row_per_slice(
    spark, awkward_dir, query, sql
):
    with settings(spark, {running.ROWS_PER_SLICE_SETTING: "1"}):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_span_tree_matches_sql_for_traces_above_span_limit(spark, awkward_dir):
    tree = span_tree(
        read_table(spark, awkward_dir, "trace_spans"), max_spans_in_a_row=3
    )
    assert_matches_sql(tree, tracing_sql.SPAN_TREE, awkward_dir)


@pytest.mark.parametrize("max_spans_in_a_row", [1, 1_000])
def test_span_tree_has_no_depth_limit(spark, max_spans_in_a_row):
    chain = [
        span("t", f"s{i}", f"s{i - 1}" if i else None, "CHAIN", "n", 0, 1)
        for i in range(129)
    ]
    expected = [
        ("t", f"s{i}", "s0", i, " > ".join("n" * (i + 1)), "rooted") for i in range(129)
    ]
    assert_rows(
        span_tree(make_df(spark, "trace_spans", chain), max_spans_in_a_row), expected
    )


def test_consensus_matches_sql_when_experts_exceed_broadcast_limit(spark, sample_dir):
    current_labels = labels.current_labels(
        *read_tables(spark, sample_dir, "assessments", "label_schemas")
    )
    assert_matches_sql(
        consensus.compute_consensus(current_labels, max_broadcast=1),
        review_sql.LABEL_CONSENSUS,
        sample_dir,
    )


def test_ticker_lookup_falls_back_to_join_above_inline_limit(spark, sample_dir):
    cases, market = read_tables(spark, sample_dir, "eval_cases", "market_data")
    joined, inlined = (
        judging.with_tickers(judging.with_features(cases), market, limit).select(
            "case_id", sort_array(array_distinct("tickers"))
        )
        for limit in (1, judging.MAX_INLINE_TICKERS)
    )
    assert_rows(joined, to_sorted_tuples(inlined))


@pytest.mark.parametrize(
    "query",
    [
        portfolio.sql_table_functions,
        portfolio.ticker_exposure,
        portfolio.link_entities,
        tracing.run_usage,
        evaluation.judge_accuracy,
        review.review_sheet,
    ],
)
def test_plans_have_no_cross_join_python_udf_or_forced_broadcast(
    spark, awkward_dir, query
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(query(spark, awkward_dir))
    assert not [
        node
        for node in (
            "Cartesian",
            "NestedLoop",
            "Python",
            "InArrow",
            "BroadcastExchange",
        )
        if node in plan
    ]
