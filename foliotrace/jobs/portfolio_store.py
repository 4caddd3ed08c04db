"""Set up the portfolio store from delivered CSV files: tables, report index and SQL functions."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from foliotrace.functions.quoting import quote_identifier, sql_string
from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.jobs.report_index import ReportIndex
from foliotrace.operators.embedding import DEFAULT_EMBEDDER, Embedder
from foliotrace.operators.sql_functions import list_functions, publish_functions
from foliotrace.sources import schemas
from foliotrace.sources.csv_files import read_dataset, stage_lines

HOLDINGS, MARKET, REPORTS = DATASETS = (
    "portfolio_holdings",
    "market_data",
    "earnings_reports",
)
INDEX_NAME = "earnings_reports_index"

log = logging.getLogger(__name__)


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create the schema if it does not exist. ``location`` defaults to the warehouse directory."""
    location_clause = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}{location_clause}"
    )


def _get_location(spark: SparkSession, schema: str, name: str) -> str:
    return f"{spark.catalog.getDatabase(schema).locationUri}/{name}"


def save_table(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Overwrite ``<schema>.<table>`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    name = quote_identifier(schema, table)
    # With an explicit path, files left by an interrupted run or an earlier catalog do not block the write.
    df.write.saveAsTable(
        name,
        format="parquet",
        mode="overwrite",
        path=_get_location(spark, schema, table),
    )
    return spark.table(name)


def load_table(
    spark: SparkSession, landing_dir: str, dataset: str, schema: str
) -> DataFrame:
    """Overwrite the table ``<schema>.<dataset>`` from the dataset's CSV files, log its row count and return it."""
    stored = save_table(
        read_dataset(spark, landing_dir, dataset, schemas.SCHEMAS_BY_TABLE[dataset]),
        schema,
        dataset,
    )
    log.info("Stored %d rows in %s", stored.count(), quote_identifier(schema, dataset))
    return stored


def get_report_index(
    spark: SparkSession, schema: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> ReportIndex:
    """Return the schema's report index."""
    return ReportIndex(spark, _get_location(spark, schema, INDEX_NAME), embedder)


def _count_rows(df: DataFrame, kind: str, name: str) -> DataFrame:
    return df.agg(
        lit(kind).alias("kind"),
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
    )


def describe_store(
    spark: SparkSession, schema: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Return ``(kind, object_name, row_count)`` for the tables, index and functions that exist in the schema."""
    functions = list_functions(spark, schema).selectExpr(
        "'function' AS kind", "name AS object_name"
    )
    table_names = [
        table.name
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
    ]
    counts = [
        _count_rows(spark.table(quote_identifier(schema, name)), "table", name)
        for name in table_names
    ]
    index = get_report_index(spark, schema, embedder)
    if index.exists():
        counts.append(_count_rows(index.entries(), "index", INDEX_NAME))
    return reduce(
        DataFrame.unionByName,
        [*counts, functions.withColumn("row_count", lit(None).cast("bigint"))],
    )


def setup_store(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    location: str | None = None,
    lines: DataFrame | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Load the landing folder into the schema, index the reports, publish the functions and return a summary.

    A delivery passed as a ``lines`` DataFrame is staged in ``<landing_dir>/staged`` and loaded from there.
    The job is idempotent and safe to retry: each step either overwrites its output or skips completed work.
    """
    create_schema(spark, schema, location)
    if lines is not None:
        landing_dir = f"{landing_dir}/staged"
        stage_lines(lines, landing_dir)
    run_concurrently(
        spark,
        lambda: load_table(spark, landing_dir, HOLDINGS, schema),
        lambda: load_table(spark, landing_dir, MARKET, schema),
        lambda: get_report_index(spark, schema, embedder).build(
            load_table(spark, landing_dir, REPORTS, schema)
        ),
    )
    publish_functions(
        spark,
        quote_identifier(schema, HOLDINGS),
        quote_identifier(schema, MARKET),
        schema,
    )
    return describe_store(spark, schema, embedder)
