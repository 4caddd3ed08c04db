"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from foliotrace import cli
from foliotrace.streaming.gate import DeploymentGate
from tests.awkward_tables import CASES
from tests.support import make_arrow_table


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "portfolio_risk",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/risk",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/risk").count() == 8


def test_setup_loads_csv_and_tolerates_missing_files(spark, tmp_path, capsys):
    (tmp_path / "market_data.csv").write_text("ticker,current_price\r\nTEC,10\r\n")
    cli.main(["setup", "--landing", str(tmp_path), "--schema", "from_cli"])
    assert "get_market_data" in capsys.readouterr().out
    assert spark.table("from_cli.market_data").first()[:2] == ("TEC", 10.0)
    assert spark.table("from_cli.portfolio_holdings").isEmpty()


def test_jobs_print_stored_results(spark, awkward_dir, tmp_path, capsys):
    for job, expected_text in [("review", "session_run_id"), ("backfill", "missing")]:
        cli.main([job, "--data", awkward_dir, "--store", f"{tmp_path}/{job}"])
        assert expected_text in capsys.readouterr().out


def test_scenarios_require_chat_model(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="spark.foliotrace.chat.url"):
        cli.main(["scenarios", "--data", awkward_dir, "--store", str(tmp_path)])


def test_gate_accepts_only_runs_that_passed_evaluation(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(["evaluate", "--data", awkward_dir, "--store", str(tmp_path)])
    assert "pass_rate" in capsys.readouterr().out
    cli.main(["gate", "r3", "--store", str(tmp_path)])
    for run_id, reason in [("r4", "blocked_cases=1"), ("r404", "not been evaluated")]:
        with pytest.raises(SystemExit, match=reason):
            cli.main(["gate", run_id, "--store", str(tmp_path)])


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "eval_cases.parquet").mkdir()
    pq.write_table(
        make_arrow_table("eval_cases", CASES),
        tmp_path / "eval_cases.parquet" / "delivery.parquet",
    )
    cli.main(["stream", "gate", "--data", str(tmp_path), "--store", f"{tmp_path}/gate"])
    assert (
        DeploymentGate(spark, f"{tmp_path}/gate")
        .gates()
        .filter("deployable")
        .first()
        .run_id
        == "r3"
    )
