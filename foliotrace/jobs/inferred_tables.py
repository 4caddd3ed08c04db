"""Load each CSV file into its own table with an inferred schema, and reconcile the stored data."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline_outer,
    input_file_name,
    length,
    lit,
    split_part,
    struct,
    substring_index,
    unix_date,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from foliotrace.functions.columns import coalesce_zero
from foliotrace.functions.quoting import quote_identifier
from foliotrace.functions.text import safe_folder_name
from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.jobs.portfolio_store import create_schema
from foliotrace.sources.csv_files import (
    CsvLayout,
    infer_layouts,
    read_with_layout,
    stage_lines,
)
from foliotrace.sources.workspace import find, create_scratch_dir, escape_glob

COLUMN_SCHEMA = "source STRING, column_no INT, table_name STRING, column_name STRING, stored_type STRING"
COLUMN_STATS_SCHEMA = (
    "table_name STRING, column_no INT, row_count BIGINT, null_count BIGINT, distinct_values BIGINT, "
    "control_total DOUBLE"
)
NAME_LENGTH = 100
# Tables are stored in ``loaded_table=<name>`` under the schema location, so one partitioned write can load many.
TABLE_FOLDER = "loaded_table"
# Union planning time grows superlinearly with the number of inputs.
SCANS_PER_JOB = 16


def table_name(source: str) -> str:
    """Map a simple name like ``quotes.csv`` to ``quotes``. Sanitise others and add a hash to avoid collisions."""
    if re.fullmatch(rf"[a-z0-9_]{{1,{NAME_LENGTH}}}\.csv", source):
        return source.removesuffix(".csv")
    slug = re.sub("[^a-z0-9]+", "_", source.removeprefix("file=").lower())[:NAME_LENGTH]
    return f"{slug}_{hashlib.sha256(source.encode()).hexdigest()[:12]}".lstrip("_")


def load_folder(
    spark: SparkSession, folder: str, schema: str, location: str | None = None
) -> DataFrame:
    """Overwrite a table in ``schema`` per CSV file (or folder of part files) with a header, and ``reconcile`` them.

    Types are inferred for all files in one pass, and files with the same header and types are written together.
    """
    create_schema(spark, schema, location)
    root = spark.catalog.getDatabase(schema).locationUri
    layouts = infer_layouts(
        spark,
        folder,
        [path.rpartition("/")[2] for path in find(spark, folder, "[^._]*")],
    )

    def get_table_path(source: str) -> str:
        return f"{root}/{TABLE_FOLDER}={table_name(source)}"

    def write_tables(sources: Sequence[str], layout: CsvLayout) -> None:
        df = read_with_layout(spark, folder, sources, layout)
        if len(sources) == 1:
            df.select("row.*").write.parquet(get_table_path(sources[0]), "overwrite")
            return
        table_names = spark.createDataFrame(
            pa.table({"source": sources, TABLE_FOLDER: list(map(table_name, sources))})
        )
        writer = (
            df.join(broadcast(table_names), "source")
            .select("row.*", TABLE_FOLDER)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            root, "overwrite", TABLE_FOLDER
        )

    def register_table(source: str, layout: CsvLayout) -> None:
        name = quote_identifier(schema, table_name(source))
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, get_table_path(source), "parquet", layout.schema()
        )

    write_groups = defaultdict(list)
    for source, layout in layouts.items():
        # Dynamic overwrite does not clear a table with no new rows, and a header may clash with the partition column.
        needs_separate_write = not layout.has_rows or TABLE_FOLDER in map(
            str.lower, layout.headings
        )
        write_groups[layout, source if needs_separate_write else None].append(source)
    run_concurrently(
        spark,
        *(
            partial(write_tables, sources, layout)
            for (layout, _), sources in write_groups.items()
        ),
    )
    run_concurrently(
        spark,
        *(
            partial(register_table, source, layout)
            for source, layout in layouts.items()
        ),
    )
    return reconcile(spark, schema, {source: table_name(source) for source in layouts})


def load_delivery(
    lines: DataFrame, staging_dir: str, schema: str, location: str | None = None
) -> DataFrame:
    """Stage and load delivered files that have a header, replacing earlier ones. Return a report by ``file_name``."""
    files_with_header = lines.filter(col("line_no") == 1).select("file_name")
    stage_lines(
        lines.join(files_with_header, "file_name", "left_semi").withColumn(
            "dataset", lit("any")
        ),
        staging_dir,
    )
    report = load_folder(
        lines.sparkSession, f"{staging_dir}/dataset=any", schema, location
    )
    sources = files_with_header.distinct().withColumn(
        "source", concat(lit("file="), safe_folder_name(col("file_name")))
    )
    return sources.join(report, "source").drop("source")


def reconcile(spark: SparkSession, schema: str, tables: Mapping[str, str]) -> DataFrame:
    """Return the type, counts and control total per ``source`` and stored column, to compare with the sender's.

    ``control_total`` sums absolute values for numbers, epoch days for dates and lengths in code points for strings.
    """

    def describe_table(name: str) -> tuple[StructType, str | None]:
        df = spark.table(quote_identifier(schema, name))
        folders = [*{unquote(file).rpartition("/")[0] for file in df.inputFiles()}]
        is_loaded = len(folders) == 1 and folders[0].endswith(f"/{TABLE_FOLDER}={name}")
        return df.schema, folders[0] if is_loaded else None

    table_info = dict(
        zip(
            tables.values(),
            run_concurrently(
                spark, *(partial(describe_table, name) for name in tables.values())
            ),
        )
    )
    columns = [
        (
            source,
            column_no,
            name,
            field.metadata.get("comment", field.name),
            field.dataType.simpleString(),
        )
        for source, name in tables.items()
        for column_no, field in enumerate(table_info[name][0], 1)
    ]
    scans = _scan_cells(spark, schema, table_info)
    stats_dir = create_scratch_dir(spark, "figures")
    while batch := list(islice(scans, SCANS_PER_JOB)):
        by_column = reduce(DataFrame.union, batch).groupBy("table_name", "column_no")
        by_column.agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("null_count"),
            count_distinct("value").alias("distinct_values"),
            F.sum("size").alias("control_total"),
        ).write.parquet(stats_dir, "append")
    stats = spark.read.schema(COLUMN_STATS_SCHEMA).parquet(stats_dir)
    column_metadata = spark.createDataFrame(columns, COLUMN_SCHEMA)
    report = column_metadata.join(stats, ["table_name", "column_no"], "left")
    return report.select(
        *column_metadata.columns,
        *(coalesce_zero(name).alias(name) for name in stats.columns[2:]),
    )


def _scan_cells(
    spark: SparkSession,
    schema: str,
    table_info: Mapping[str, tuple[StructType, str | None]],
) -> Iterator[DataFrame]:
    """Yield the tables unpivoted to one row per cell. Tables with a known folder and the same schema share a scan."""

    def unpivot(df: DataFrame, name: Column) -> DataFrame:
        cells = array(
            *(_build_cell_struct(*column) for column in enumerate(df.schema, 1))
        )
        cells_df = df.select(name.alias("table_name"), cells.alias("cells"))
        return cells_df.select("table_name", inline_outer("cells"))

    folders_by_schema = defaultdict(list)
    for name, (table_schema, folder) in table_info.items():
        if folder:
            folders_by_schema[table_schema.json()].append(escape_glob(folder))
        else:
            yield unpivot(spark.table(quote_identifier(schema, name)), lit(name))
    parent_folder = split_part(input_file_name(), lit("/"), lit(-2))
    for table_schema, folders in folders_by_schema.items():
        df = spark.read.schema(StructType.fromJson(json.loads(table_schema))).parquet(
            *folders
        )
        yield unpivot(df, substring_index(parent_folder, "=", -1))


def _build_cell_struct(position: int, field: StructField) -> Column:
    value = col(quote_identifier(field.name))
    if isinstance(field.dataType, StringType):
        control_value = length(value)
    elif isinstance(field.dataType, DateType):
        control_value = unix_date(value)
    else:
        # Adding zero normalises -0.0 to 0.0, so they count as one distinct value.
        value, control_value = value + 0, F.abs(value.cast("double"))
    column_no = lit(position).alias("column_no")
    return struct(
        column_no,
        value.cast("string").alias("value"),
        control_value.cast("double").alias("size"),
    )
