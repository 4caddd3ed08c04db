"""Check that jobs whose tables far exceed their on-disk size never broadcast on size estimates. All text is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from foliotrace.jobs.agent import Agent
from foliotrace.jobs.evaluation import answer_and_evaluate
from foliotrace.operators import lexical_search
from foliotrace.operators.judging import Guideline
from foliotrace.sources.workspace import (
    BROADCAST_THRESHOLD_SETTING,
    AQE_BROADCAST_THRESHOLD_SETTING,
    measured_broadcasts,
)
from tests.awkward_tables import case
from tests.support import (
    assert_rows,
    executed_plan,
    make_df,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def first_plans(monkeypatch):
    """Capture the initial physical plan of each Parquet write, before AQE has runtime statistics."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_batch_search_has_no_broadcast_in_initial_plans(spark, first_plans):
    queries = make_df(
        spark, "query_text STRING", [(f"revenue of firm{n}",) for n in range(6)]
    )
    documents = make_df(
        spark,
        "doc_id INT, text STRING",
        [(n, f"firm{n} revenue rose") for n in range(6)],
    )
    hits = lexical_search.top_documents(queries, documents, k=1, block_rows=4)
    assert_rows(
        hits, [(f"revenue of firm{n}", n) for n in range(6)], "query_text", "doc_id"
    )
    assert first_plans and not any("BroadcastExchange" in plan for plan in first_plans)


def test_query_text_is_not_duplicated_per_term(spark, monkeypatch):
    max_row_widths = []

    def record_max_row_width(terms, *args):
        max_row_widths.append(terms.agg(F.max(length(to_json(struct("*"))))).first()[0])
        raise InterruptedError

    monkeypatch.setattr(lexical_search, "lookup_exploded", record_max_row_width)
    queries = make_df(
        spark,
        "query_text STRING",
        [("word1",), (" ".join(f"word{n}" for n in range(50)),)],
    )
    with pytest.raises(InterruptedError):
        lexical_search.top_documents(
            queries,
            make_df(spark, "doc_id INT, text STRING", [(1, "word1")]),
            block_rows=1,
        )
    assert max_row_widths[0] < 100


def test_answer_and_evaluate_has_no_broadcast_in_initial_plans(
    spark, first_plans, tmp_path
):
    cases = make_df(
        spark, "eval_cases", [case(n, f"Question {n}?", None) for n in range(2)]
    )
    agent = Agent(lambda messages, tools: {"content": "Yes."}, [])
    judges = [Guideline("brief", "Be brief.")]
    verdicts = answer_and_evaluate(
        cases,
        agent,
        judges,
        str(tmp_path),
        "trial",
        model=lambda *texts: (True, texts[2]),
    )
    assert to_sorted_tuples(verdicts, "case_id", "rationale") == [
        (0, "Yes."),
        (1, "Yes."),
    ]
    assert first_plans and not any("BroadcastExchange" in plan for plan in first_plans)


def test_threshold_applies_to_runtime_sizes_and_config_is_restored(spark):
    def is_broadcast(n_rows):
        exploded = spark.range(1).selectExpr(f"explode(sequence(id, {n_rows})) AS id")
        return "BroadcastExchange" in executed_plan(
            spark.range(100_000).join(exploded, "id")
        )

    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "64k"}):
        with pytest.raises(KeyError), measured_broadcasts(spark), measured_broadcasts(
            spark
        ):
            assert is_broadcast(100) and not is_broadcast(100_000)
            raise KeyError
        assert spark.conf.get(BROADCAST_THRESHOLD_SETTING) == "64k"
        assert spark.conf.get(AQE_BROADCAST_THRESHOLD_SETTING, None) is None
