"""Tests for commit tables, scratch tables, CSV files and the portfolio store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from foliotrace.jobs import inferred_tables, portfolio_store
from foliotrace.jobs.tracking import RunStore
from foliotrace.operators import runs
from foliotrace.sources import csv_files, schemas, workspace
from foliotrace.sources.commits import (
    HashBucketing,
    CommitTable,
    DatePartitionedLog,
    KeyedLog,
    UpsertTable,
    read_result,
    replace_table,
)
from foliotrace.sources.tables import read_table
from tests.support import assert_rows, at, executed_plan, make_df, to_sorted_tuples

PAIR_SCHEMA = "key STRING, n BIGINT"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_append_is_atomic_and_idempotent_per_token(spark, tmp_path):
    table = CommitTable(spark, f"{tmp_path}/odd [name]*", PAIR_SCHEMA)
    df = make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 0)])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(df.repartition(2).withColumn("n", expr("1 div n")), "batch-0")
    assert table.read().isEmpty()
    table.append(df, "batch-0")
    assert_rows(
        table.append(make_df(spark, PAIR_SCHEMA, [("c", 9)]), "batch-0"),
        [("a", 1), ("b", 0)],
    )
    assert_rows(table.read(), [("a", 1), ("b", 0)])


def test_keyed_log_deduplicates_by_key(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    log.append_new(make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 1)]))
    assert_rows(
        log.append_new(make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2)])), [("b", 2)]
    )
    log.compact()
    assert_rows(log.read(), [("a", 1), ("b", 2)])


def test_small_batch_uses_semi_join_against_large_history(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    log.append_new(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    unseen_df = log.unseen(make_df(spark, PAIR_SCHEMA, [("7", 7), ("new", 1)]))
    assert "LeftSemi" in executed_plan(unseen_df)
    assert_rows(unseen_df, [("new", 1)])


def test_date_partitioned_log_deduplicates_late_rows_and_skips_older_commits(
    spark, tmp_path
):
    def make_batch(*days):
        return make_df(
            spark, "key INT, day DATE", [(day, at(days=day).date()) for day in days]
        )

    log = DatePartitionedLog(spark, str(tmp_path), "key INT, day DATE", ["key"], "day")
    oldest_commit_df = log.append_new(make_batch(1))
    log.append_new(make_batch(2, 90))
    assert to_sorted_tuples(log.append_new(make_batch(1, 3, 90)), "key") == [(3,)]
    for file in oldest_commit_df.inputFiles():
        Path(file.removeprefix("file:")).write_text(
            "damaged for the test, so that reading it would fail"
        )
    assert to_sorted_tuples(log.append_new(make_batch(2, 3, 4, 4)), "key") == [(4,)]
    assert log.append_new(make_batch()).isEmpty()


def test_appending_late_rows_prunes_other_date_partitions(spark, tmp_path):
    def make_batch(*pairs):
        return make_df(
            spark,
            "key INT, day DATE",
            [(key, at(days=day).date()) for key, day in pairs],
        )

    log = DatePartitionedLog(spark, str(tmp_path), "key INT, day DATE", ["key"], "day")
    log.append_new(make_batch((1, 1), (2, 2)))
    log.append_new(make_batch((3, 3), (4, 4)))
    other_partition_files = [
        file
        for file in log.read().inputFiles()
        if f"day={at(days=1).date()}" not in file
    ]
    for file in other_partition_files:
        Path(file.removeprefix("file:")).write_text(
            "damaged for the test, so that reading it would fail"
        )
    assert len(other_partition_files) == 3
    assert to_sorted_tuples(log.append_new(make_batch((1, 1), (5, 1))), "key") == [(5,)]


def test_upsert_table_stays_idempotent_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIR_SCHEMA, add_up, compact_every=3)
    for batch_id in (0, 1, 2, 1, 3):
        table.upsert(
            make_df(
                spark, PAIR_SCHEMA, [("a", 1), ("a", 1), (f"k{batch_id}", batch_id)]
            ),
            f"batch-{batch_id}",
        )
    assert_rows(table.read(), [("a", 8), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_replace_table_is_atomic_and_keeps_previous_snapshot_readable(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_result(spark, str(tmp_path))
    original_df = replace_table(
        make_df(spark, PAIR_SCHEMA, [("a", 1), ("a", 2)]), str(tmp_path)
    )
    replace_table(add_up(original_df), str(tmp_path))
    assert_rows(read_result(spark, str(tmp_path)), [("a", 3)])
    assert original_df.count() == 2


def test_bucket_lookup_finds_rows_written_with_different_bucket_count(spark, tmp_path):
    df = make_df(spark, PAIR_SCHEMA, [(str(n), n) for n in range(40)])
    CommitTable(
        spark, str(tmp_path), PAIR_SCHEMA, buckets=HashBucketing("key", 3)
    ).append(df)
    table = CommitTable(
        spark, str(tmp_path), PAIR_SCHEMA, buckets=HashBucketing("key", 8)
    )
    table.append(df)
    candidate_rows = to_sorted_tuples(table.near(df.filter("n = 7")))
    assert candidate_rows.count(("7", 7)) == 2 and len(candidate_rows) < 40 + 15


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark, "test") as materialize:
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).parent.parent.exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        workspace.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_cluster_session({}))


@pytest.mark.parametrize("table", portfolio_store.DATASETS)
def test_export_csv_overwrites_previous_export(spark, awkward_dir, tmp_path, table):
    df = read_table(spark, awkward_dir, table)
    csv_files.export_csv(df, str(tmp_path))
    assert_rows(
        csv_files.export_csv(df, str(tmp_path), rows_per_file=3),
        to_sorted_tuples(df.replace("", None)),
    )


def test_malformed_lines_keep_valid_fields_regardless_of_file_splits(
    spark, awkward_dir, tmp_path
):
    expected = [
        ("C1", "A", " tec ", 'Say "hi", Ltd.', None, 100.0, None, "Equity"),
        ("C2", "A", "OIL", "back\\slash", None, None, None, None),
        ("#3", "A", "OIL", "x", None, None, "Energy", None),
        (None,) * 8,
        ("C4", None, "OIL", "x", -7, -0.5, "Energy", "Equity"),
    ]
    lines_df = read_table(spark, awkward_dir, "landing_lines")
    assert_rows(
        csv_files.parse_lines(lines_df, "portfolio_holdings", schemas.HOLDINGS),
        expected,
    )
    for lines_per_file in (2, 100):
        csv_files.stage_lines(
            lines_df.orderBy(desc("line_no")), str(tmp_path), lines_per_file
        )
        assert_rows(
            csv_files.read_dataset(
                spark, str(tmp_path), "portfolio_holdings", schemas.HOLDINGS
            ),
            expected,
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_carriage_return_in_quoted_field(spark, tmp_path, line_end):
    lines = [
        "doc_id,ticker,company,report_date,indexed_doc",
        'D1,T,Co,2024-01-01,"a\rb"',
        "",
        '"D2",T',
        "",
    ]
    (tmp_path / "reports.csv").write_bytes(line_end.join(lines).encode())
    df = csv_files.read_csv(spark, str(tmp_path), schemas.REPORTS)
    assert_rows(
        df, [("D1", "T", "a\rb"), ("D2", "T", None)], "doc_id", "ticker", "indexed_doc"
    )


def test_load_folder_overwrites_one_table_per_file(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "quotes.csv").write_text(
        'n,N,,"a.b, ""c"""\n-1,1.5,x,1970-01-03\n01\n1,,é😀,1970-01-02,surplus\n'
    )
    (input_dir / "Quotes.csv").write_text("only header\n")
    (input_dir / "empty.csv").write_text("")
    inferred_tables.load_folder(spark, str(input_dir), "inferred")
    report_df = inferred_tables.load_folder(spark, str(input_dir), "inferred")
    expected = [
        ("quotes.csv", 1, "n", "int", 3, 0, 2, 3.0),
        ("quotes.csv", 2, "N", "double", 3, 2, 1, 1.5),
        ("quotes.csv", 3, "", "string", 3, 1, 2, 3.0),
        ("quotes.csv", 4, 'a.b, "c"', "date", 3, 1, 2, 3.0),
        ("Quotes.csv", 1, "only header", "string", 0, 0, 0, 0.0),
    ]
    assert_rows(report_df.drop("table_name"), expected)
    assert spark.table("inferred.quotes").columns == ["n", "N_2", "_3", 'a.b, "c"']


def test_job_count_does_not_scale_with_files_of_same_schema(spark, tmp_path):
    def count_load_jobs(n_files):
        input_dir = tmp_path / f"files_{n_files}"
        sc = spark.sparkContext
        input_dir.mkdir()
        for n in range(n_files):
            (input_dir / f"day_{n}.csv").write_text(f"amount\n{n}\n-1\n")
        sc.setLocalProperty("spark.jobGroup.id", input_dir.name)
        try:
            report_df = inferred_tables.load_folder(
                spark, str(input_dir), input_dir.name
            )
            expected = [(f"day_{n}", 2, n + 1.0) for n in range(n_files)]
            assert_rows(report_df, expected, "table_name", "row_count", "control_total")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(input_dir.name))

    assert count_load_jobs(20) <= count_load_jobs(2) + 2


def test_batched_write_overwrites_only_tables_of_loaded_files(spark, tmp_path):
    def load_files(dir_name, files):
        input_dir = tmp_path / dir_name
        input_dir.mkdir()
        for name, text in files.items():
            (input_dir / name).write_text(text)
        return inferred_tables.load_folder(
            spark, str(input_dir), "together", str(tmp_path / "the tables")
        )

    special_char_name = "a+b %41[1].csv"
    column_collision_csv = f"{inferred_tables.TABLE_FOLDER},source\nx,1\n"
    load_files(
        "first",
        {
            name: "n\n1\n"
            for name in (
                "kept.csv",
                "emptied.csv",
                "also.csv",
                "retyped.csv",
                special_char_name,
            )
        },
    )
    files = {
        "emptied.csv": "n\n",
        "also.csv": "n\n",
        "retyped.csv": "n\nx\n",
        special_char_name: "n\ny\nz\n",
    }
    report_df = load_files(
        "second one",
        files | {"c.csv": column_collision_csv, "d.csv": column_collision_csv},
    )
    expected = {
        "emptied.csv": [],
        "also.csv": [],
        "retyped.csv": [("x",)],
        special_char_name: [("y",), ("z",)],
    }
    expected |= {"c.csv": [("x", 1)], "d.csv": [("x", 1)]}
    expected_counts = [(name, len(rows)) for name, rows in expected.items()]
    assert_rows(
        report_df.filter("column_no = 1"), expected_counts, "source", "row_count"
    )
    for name, rows in (expected | {"kept.csv": [(1,)]}).items():
        assert_rows(spark.table(f"together.{inferred_tables.table_name(name)}"), rows)


def test_csv_schema_is_inferred_on_read(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text(
        "ticker,price,size,day\nA,1.5,7,2024-02-01\nB,2,0,,\n\n"
    )
    df = csv_files.read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [
        ("ticker", "string"),
        ("price", "double"),
        ("size", "int"),
        ("day", "date"),
    ]
    assert df.count() == 2


def test_setup_store_is_idempotent_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, awkward_dir, "landing_lines")

    def run_setup():
        return portfolio_store.setup_store(
            spark, f"{tmp_path}/landing", "restarted", f"{tmp_path}/store", lines_df
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(portfolio_store, "publish_functions", lambda *_: 1 / 0)
        run_setup()
    expected = [
        ("table", "portfolio_holdings", 5),
        ("table", "market_data", 2),
        ("table", "earnings_reports", 9),
        ("index", "earnings_reports_index", 6),
        ("function", "get_portfolio_summary", None),
        ("function", "get_market_data", None),
        ("function", "calculate_portfolio_risk", None),
    ]
    assert_rows(run_setup(), expected)
    assert_rows(run_setup(), expected)

    new_session = spark.newSession()
    new_session.sql("USE restarted")
    assert to_sorted_tuples(
        new_session.sql("SELECT ticker, current_price FROM get_market_data('BND')")
    ) == [("BND", 72.85)]
    assert to_sorted_tuples(
        new_session.sql("SELECT * FROM calculate_portfolio_risk('C4')")
    ) == [(1, None, None, 1.0, "Low")]


def test_run_store_deduplicates_runs_and_filters_by_experiment(
    spark, awkward_dir, tmp_path
):
    runs_df = runs.with_param_map(read_table(spark, awkward_dir, "agent_runs"))
    store = RunStore(spark, str(tmp_path))
    store.record(runs_df.filter("run_id < 'r4'"))
    store.record(runs_df)
    assert_rows(
        store.read(),
        to_sorted_tuples(runs_df, "run_id", "experiment"),
        "run_id",
        "experiment",
    )
    assert to_sorted_tuples(store.read("/a/exp"), "run_id") == [("r3",), ("r4",)]
    assert "PartitionFilters: [isnotnull(folder" in executed_plan(store.read("/a/exp"))
    matches_df = runs.search_runs(
        store.read(), "params.scenario != ''", k=1, experiment="/a/Exp"
    )
    assert to_sorted_tuples(matches_df, "run_id") == [("r1",)]
