"""Queries that embed, index and search the earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliotrace.jobs import index_answers
from foliotrace.jobs.report_index import ReportIndex
from foliotrace.models.hosted import HostedModel
from foliotrace.models.offline import quote_best_report
from foliotrace.operators import embedding, lexical_search, reports, vector_search
from foliotrace.operators.reports import REPORT_COLUMNS
from foliotrace.operators.spans import tool_requests
from foliotrace.operators.tools import SEARCH_TOOL
from foliotrace.sources import csv_files, schemas
from foliotrace.sources.commits import replace_table
from foliotrace.sources.tables import read_table, read_tables
from foliotrace.sources.workspace import create_scratch_dir

HIT_COLUMNS = ("query_text", "hit_rank", "doc_id", "ticker", "score")
VECTOR_LENGTH = 64


def _read_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = tool_requests(
        read_table(spark, data_dir, "trace_spans"), SEARCH_TOOL, "query"
    )
    return calls.withColumnRenamed("query", "query_text")


def _create_index(
    spark: SparkSession, data_dir: str, embedder: embedding.Embedder
) -> ReportIndex:
    index = ReportIndex(spark, create_scratch_dir(spark, "index"), embedder)
    index.build(read_table(spark, data_dir, "earnings_reports"))
    return index


def _semantic_embedder(spark: SparkSession, data_dir: str) -> embedding.Embedder:
    """Return an embedder for the model set in ``spark.foliotrace.embedding``, falling back to ``word_vectors``."""
    model = HostedModel.from_settings(spark, "embedding")
    if model:
        return embedding.model_embedder(model.name, lambda: model.encode)
    return embedding.word_vector_embedder(
        read_table(spark, data_dir, "word_vectors"), VECTOR_LENGTH
    )


def embed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding and a word count for each report."""
    embedded = embedding.embed_texts(
        read_table(spark, data_dir, "earnings_reports"), "indexed_doc"
    )
    return embedded.select("doc_id", "n_words", "embedding")


def index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vector index of the reports and return its entries."""
    entries = _create_index(spark, data_dir, embedding.DEFAULT_EMBEDDER).entries()
    return entries.selectExpr(
        *REPORT_COLUMNS, "embedding IS NOT NULL AS has_vector", "embedding"
    )


def index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, merge the full change feed into it and return its entries."""
    index = _create_index(spark, data_dir, embedding.DEFAULT_EMBEDDER)
    index.sync(read_table(spark, data_dir, "report_changes"))
    return index.entries()


def report_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff between the stored and incoming reports, and also write it as a change feed."""
    incoming_reports = csv_files.parse_lines(
        read_table(spark, data_dir, "landing_lines"),
        "earnings_reports",
        schemas.REPORTS,
    )
    scratch_dir = create_scratch_dir(spark, "diff")
    diff = reports.snapshot_diff(
        read_table(spark, data_dir, "earnings_reports"), incoming_reports
    )
    diff = replace_table(diff, f"{scratch_dir}/diff")
    replace_table(reports.to_change_feed(diff, commit_version=1), f"{scratch_dir}/feed")
    return diff.select("doc_id", "change_type", "text_changed")


def search_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two reports for each logged search query, ranked by term-frequency similarity."""
    hits = lexical_search.search_reports(
        _read_search_queries(spark, data_dir),
        read_table(spark, data_dir, "earnings_reports"),
    )
    return hits.select(*HIT_COLUMNS)


def search_earnings_semantic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two reports for each search query by semantic similarity, with the ``embedder`` name."""
    embedder = _semantic_embedder(spark, data_dir)
    hits = _create_index(spark, data_dir, embedder).search(
        _read_search_queries(spark, data_dir)
    )
    return hits.select(*HIT_COLUMNS, lit(embedder.name).alias("embedder"))


def answer_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and sync the report index, then answer each earnings question with the top-ranked report's text."""
    tables = read_tables(
        spark, data_dir, "earnings_reports", "report_changes", "eval_cases"
    )
    embedder = _semantic_embedder(spark, data_dir)
    index_dir = create_scratch_dir(spark, "index")
    return index_answers.answer_from_index(
        *tables, embedder, quote_best_report, index_dir
    )


def vector_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two approximate nearest neighbours for each stored vector without an all-pairs comparison."""
    vectors = embedding.usable(read_table(spark, data_dir, "embeddings"), VECTOR_LENGTH)
    hits = vector_search.nearest_approx(None, vectors.withColumnRenamed("vec_id", "id"))
    return hits.withColumnRenamed("id", "vec_id")
