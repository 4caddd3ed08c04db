"""Tests that streaming jobs reach the same final state despite out-of-order input and mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foliotrace.plans import conversations_sql, retrieval_sql, streams_sql
from foliotrace.sources.commits import HashBucketing, CommitTable
from foliotrace.sources.tables import read_table
from foliotrace.streaming.feedback import LabelIntake, ThumbsMatcher
from foliotrace.streaming.feeds import read_feed
from foliotrace.streaming.gate import DeploymentGate
from foliotrace.streaming.index import IndexSync
from foliotrace.streaming.messages import MessageChunks
from foliotrace.streaming.spans import HourlyFigures, SpanIngest, TraceSummaries
from tests.awkward_tables import TABLES, label
from tests.support import (
    START,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a runner that feeds a job two out-of-order batches, fails after a write in the second, then restarts."""

    def write_batch(table, batch_name, rows):
        (tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / table / f"{batch_name}.parquet"
        )

    def append_then_crash(*args, original_append=CommitTable.append):
        original_append(*args)
        raise OSError("lost the machine")

    def run(job, **split_indices):
        def catch_up():
            feeds = [
                read_feed(spark, str(tmp_path / table), table)
                for table in split_indices
            ]
            job.catch_up(*feeds)

        for table, split_index in split_indices.items():
            write_batch(table, "first", TABLES[table][split_index:])
        catch_up()
        for table, split_index in split_indices.items():
            write_batch(table, "second", TABLES[table][:split_index])
            (tmp_path / table / "first.parquet").write_text(
                "consumed input must not be read again"
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the machine"
        ):
            patch.setattr(CommitTable, "append", append_then_crash)
            catch_up()
        catch_up()
        return job

    return run


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_span_ingest(spark, follow, store, awkward_dir):
    job = follow(SpanIngest(spark, store), trace_spans=2)
    assert_rows(
        job.spans.read().drop("span_date"),
        to_sorted_tuples(read_table(spark, awkward_dir, "trace_spans").distinct()),
    )
    assert_matches_sql(job.daily_check(), streams_sql.DAILY_SPAN_CHECK, awkward_dir)


def test_hourly_metrics(spark, follow, store, awkward_dir):
    job = follow(HourlyFigures(spark, store), trace_spans=5)
    assert_matches_sql(job.figures(), streams_sql.HOURLY_METRICS, awkward_dir)


def test_trace_summaries(spark, follow, store, awkward_dir):
    job = follow(TraceSummaries(spark, store), trace_spans=5)
    assert_matches_sql(job.summaries(), streams_sql.TRACE_SUMMARIES, awkward_dir)


def test_message_chunks(spark, follow, store, awkward_dir):
    job = follow(MessageChunks(spark, store), agent_steps=3)
    assert_matches_sql(job.chunks(), conversations_sql.GENERATED_MESSAGES, awkward_dir)


def test_index_sync(spark, follow, store, awkward_dir):
    job = IndexSync(spark, store)
    job.index.build(read_table(spark, awkward_dir, "earnings_reports"))
    follow(job, report_changes=4)
    assert_matches_sql(
        job.index.entries(),
        retrieval_sql.SYNCED_INDEX,
        awkward_dir,
        ignore=["embedding"],
    )


def test_deployment_gate(spark, follow, store, awkward_dir):
    job = follow(DeploymentGate(spark, store), eval_cases=3)
    assert_matches_sql(job.gates(), streams_sql.RUN_GATES, awkward_dir)
    blocked_cases = to_sorted_tuples(job.blocked.read(), "case_id", "failed_checks")
    assert blocked_cases[:2] == [
        (1, ["non_empty_response", "minimum_length"]),
        (3, ["no_placeholders"]),
    ]


def test_label_ingest(spark, follow, store, awkward_dir):
    job = follow(
        LabelIntake(spark, store, read_table(spark, awkward_dir, "label_schemas")),
        assessments=15,
    )
    assert_matches_sql(
        job.labels.current.read(),
        streams_sql.LATEST_LABELS,
        awkward_dir,
        ignore=["comment_text"],
    )
    assert to_sorted_tuples(job.labels.rejected.read(), "assessment_id") == [
        (22,),
        (25,),
        (26,),
    ]


def test_thumbs_matcher(spark, follow, store, awkward_dir):
    job = follow(ThumbsMatcher(spark, store), agent_traces=1, assessments=-1)
    assert_matches_sql(job.feedback(), streams_sql.MATCHED_VOTES, awkward_dir)


def corrupt_other_buckets(spark, store_dir, key_column, key):
    """Corrupt all data files outside the key's bucket so reading them fails. Return their original bytes by path."""
    [(key_bucket,)] = to_sorted_tuples(
        make_df(spark, f"{key_column} STRING", [(key,)]).select(
            HashBucketing(key_column).of_row()
        )
    )
    files = list(Path(store_dir).glob("*/*/key_bucket=*/*.parquet"))
    original_contents = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != f"key_bucket={key_bucket}"
    }
    for file in original_contents:
        file.write_text("not to be opened")
    assert len(original_contents) > 0.9 * len(files)
    return original_contents


def test_index_sync_prunes_buckets_for_small_batch(spark, store):
    job = IndexSync(spark, store)
    job.index.build(
        make_df(
            spark,
            "earnings_reports",
            [(f"D{n}", "OLD", None, None, f"text {n}") for n in range(300)],
        )
    )
    [(embedding,)] = to_sorted_tuples(
        job.index.entries().filter("doc_id = 'D7'"), "embedding"
    )
    original_contents = corrupt_other_buckets(spark, store, "doc_id", "D7")
    change = (1, 1, START, "update_postimage", "D7", "NEW", None, None, "text 7")
    job.process(make_df(spark, "report_changes", [change]), "batch")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert to_sorted_tuples(
        job.index.entries().filter("ticker = 'NEW'"), "doc_id", "embedding"
    ) == [("D7", embedding)]


def test_thumbs_matcher_prunes_buckets_for_small_batch(spark, store):
    def process_batch(token, trace_ids, vote_trace_pairs):
        traces_df = make_df(
            spark, "agent_traces", [(trace_id, "e", None, 0) for trace_id in trace_ids]
        )
        votes = [
            label(assessment_id, trace_id, "ann", "thumbs", "up")
            for assessment_id, trace_id in vote_trace_pairs
        ]
        job.process(job.prepare(traces_df, make_df(spark, "assessments", votes)), token)

    job = ThumbsMatcher(spark, store)
    process_batch(
        "first", [f"t{n}" for n in range(300)], [(n, f"t{n}") for n in range(301)]
    )
    corrupt_other_buckets(spark, store, "trace_id", "t7")
    process_batch("second", ["t300"], [(7, "t7"), (1_000, "t7")])
    assert to_sorted_tuples(job.feedback(), "assessment_id") == [
        (n,) for n in (*range(301), 1_000)
    ]
