"""Queries that load, export and inspect CSV files.

Each load is a trial run into a new schema, ``foliotrace_<id>``, whose files exist only for the lifetime of the
Spark application. For persistent tables, use ``jobs.portfolio_store.setup_store`` with a persistent catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from foliotrace.jobs import inferred_tables, portfolio_store
from foliotrace.sources import csv_files
from foliotrace.sources.tables import read_table
from foliotrace.sources.workspace import create_scratch_dir


def _temp_schema_name() -> str:
    return f"foliotrace_{uuid.uuid4().hex}"


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    scratch_dir = create_scratch_dir(spark, "load")
    schema_name = _temp_schema_name()
    lines = read_table(spark, data_dir, "landing_lines")
    csv_files.stage_lines(
        lines.filter(lines.dataset == dataset), f"{scratch_dir}/landing"
    )
    portfolio_store.create_schema(spark, schema_name, f"{scratch_dir}/tables")
    return portfolio_store.load_table(
        spark, f"{scratch_dir}/landing", dataset, schema_name
    )


def setup_portfolio_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, report index and SQL functions from the landing data, and list the resulting objects."""
    scratch_dir = create_scratch_dir(spark, "store")
    lines = read_table(spark, data_dir, "landing_lines")
    return portfolio_store.setup_store(
        spark,
        f"{scratch_dir}/landing",
        _temp_schema_name(),
        f"{scratch_dir}/tables",
        lines,
    )


def load_holdings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdings CSV files into a typed table, keeping rows with a wrong field count or type mismatches."""
    return _load_dataset(spark, data_dir, portfolio_store.HOLDINGS)


def load_market_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market data CSV files into a typed table, keeping bond rows that have an extra field."""
    return _load_dataset(spark, data_dir, portfolio_store.MARKET)


def load_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report CSV files into a typed table, preserving quoted text fields in full."""
    return _load_dataset(spark, data_dir, portfolio_store.REPORTS)


def load_inferred_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into a table with an inferred schema and reconcile each column."""
    scratch_dir = create_scratch_dir(spark, "load")
    lines = read_table(spark, data_dir, "landing_lines")
    return inferred_tables.load_delivery(
        lines, f"{scratch_dir}/landing", _temp_schema_name(), f"{scratch_dir}/tables"
    )


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the earnings reports to CSV files and read them back."""
    return csv_files.export_csv(
        read_table(spark, data_dir, "earnings_reports"),
        create_scratch_dir(spark, "export"),
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing file to identify files that would cause schema drift."""
    return csv_files.infer_types(read_table(spark, data_dir, "landing_lines"))
