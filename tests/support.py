"""Test helpers for building small tables and comparing results with DuckDB or expected rows."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from foliotrace.sources import schemas

START = datetime(2025, 1, 6, 12, tzinfo=timezone.utc)


def at(**offset):
    """Return the timestamp at the given offset from ``START`` (noon UTC on a Monday)."""
    return START + timedelta(**offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or from tuples in schema order. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.SCHEMAS_BY_TABLE.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, **tables):
    """Write the named input tables to ``folder`` as Parquet files and return its path."""
    Path(folder).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(sql, data_dir):
    """Run the query in DuckDB over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(data, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, selecting ``columns`` if given."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows(actual, expected, *columns):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual_rows = to_sorted_tuples(actual, *columns)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual, sql, data_dir, ignore=()):
    """Assert that the DataFrame, without the ``ignore`` columns, matches the query's column names, types and rows."""
    expected = run_sql(sql, data_dir)
    actual = actual.drop(*ignore)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, to_sorted_tuples(expected))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df):
    """Run the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
