"""CSV staging, typed loading, export and type inference.

Incoming files may be malformed: lines have missing or extra fields, and numeric fields contain values like
``n/a``. Every field is therefore read as a string and cast individually, so that an invalid value becomes
null without affecting the rest of the row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    from_csv,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    split,
    struct,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from foliotrace.functions.columns import collect_in_order, coalesce_zero
from foliotrace.functions.text import safe_folder_name
from foliotrace.sources.workspace import (
    find,
    read_first_lines,
    qualify_path,
    escape_glob,
)

# Standard CSV quoting escapes a quote by doubling it. Spark's default is a backslash.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
LINES_PER_FILE = 250_000
# Disable quoting and use Unicode noncharacters as the delimiter, so that each line is read as a single field.
WHOLE_LINE_OPTIONS = {
    **CSV_OPTIONS,
    "sep": "\uffff\ufdd0",
    "quote": "",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
}

# Pattern a value must match to be cast to each type. A plain cast would also accept "NaN" or "2024-1".
CAST_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
# Pattern all values must match for a column to be inferred as each type, narrowest type first.
INFERENCE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": CAST_PATTERNS["date"],
}
TYPES_BY_NAME = {
    dtype.simpleString(): dtype
    for dtype in (IntegerType(), LongType(), DoubleType(), DateType(), StringType())
}


class CsvLayout(NamedTuple):
    """A CSV file's header fields, their type names, and whether it has any data rows."""

    headings: tuple[str, ...]
    types: tuple[str, ...]
    has_rows: bool

    def schema(self) -> StructType:
        """Build the schema, with column names and comments as described in ``read_csv_inferred``."""
        schema, used_names = StructType(), {""}
        for column_no, (heading, dtype) in enumerate(zip(self.headings, self.types), 1):
            name = heading
            while name.lower() in used_names:
                name = f"{name}_{column_no}"
            used_names.add(name.lower())
            schema.add(name, TYPES_BY_NAME[dtype], metadata={"comment": heading})
        return schema


def _cast_if_valid(text: Column, dtype: str, pattern: str | None) -> Column:
    value = text.try_cast(dtype)
    return when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    types = {field.name: field.dataType.simpleString() for field in schema}
    return df.select(
        *(
            _cast_if_valid(col(name), dtype, CAST_PATTERNS.get(dtype)).alias(name)
            for name, dtype in types.items()
        )
    )


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _is_non_blank() -> Column:
    return col("line_text").rlike(r"(?U)\S")


def _is_data_line() -> Column:
    return (col("line_no") > 1) & _is_non_blank()


def stage_lines(
    lines: DataFrame, staging_dir: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write raw lines as files under ``<staging_dir>/dataset=<name>/``, overwriting existing ones.

    Files longer than ``lines_per_file`` are split into parts, so that they can be processed in parallel.
    Readers skip the first line of each part, so parts without the header get a placeholder header.
    """
    partition_cols = ["dataset", "file", "part"]
    parts = lines.filter((col("line_no") == 1) | _is_data_line()).withColumns(
        {
            "file": safe_folder_name(col("file_name")),
            "part": floor((col("line_no") - 1) / lines_per_file),
        }
    )
    is_first_in_part = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    text = when(
        is_first_in_part & (col("line_no") > 1), concat(lit("continued\n"), "line_text")
    )
    staged_lines = parts.withColumn(
        "line_text", text.otherwise(col("line_text"))
    ).sortWithinPartitions(*partition_cols, "line_no")
    staged_lines.select(*partition_cols, "line_text").write.mode(
        "overwrite"
    ).partitionBy(*partition_cols).text(staging_dir)


def read_data_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines as ``line_text``, skipping headers and blank lines. Only LF or CRLF ends a line, not a bare CR."""
    reader = spark.read.options(**WHOLE_LINE_OPTIONS, header=True).schema(
        "line_text STRING"
    )
    lines = reader.csv(paths if isinstance(paths, str) else list(paths))
    text = col("line_text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.filter(_is_non_blank()).withColumn("line_text", text_without_cr)


def _parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    record = from_csv(
        "line_text", _to_string_schema(schema).simpleString(), CSV_OPTIONS
    )
    # The generator blocks predicate pushdown, which would otherwise parse each line twice.
    return _cast_to_schema(lines.select(inline(array(record))), schema)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with headers into a typed DataFrame, one row per non-blank line. Fields map by position.

    ``multi_line`` allows line breaks inside quoted fields, but each file is then read by a single task.
    """
    target_schema = StructType.fromDDL(schema)
    if not multi_line:
        return _parse_csv_lines(read_data_lines(spark, paths), target_schema)
    reader = spark.read.options(
        **CSV_OPTIONS,
        header=True,
        multiLine=True,
        lineSep="\n",
        recursiveFileLookup=True,
    )
    return _cast_to_schema(
        reader.schema(_to_string_schema(target_schema)).csv(
            paths if isinstance(paths, str) else list(paths)
        ),
        target_schema,
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file or directory of part files, inferring the schema with the same rules as ``infer_types``.

    Scans the data twice. Each header field becomes its column's comment and name, with the column number
    appended to empty or duplicate names. Returns None if the file has no header.
    """
    base_dir, _, source = qualify_path(spark, path).rpartition("/")
    layout = infer_layouts(spark, base_dir, [source]).get(source)
    return (
        read_with_layout(spark, base_dir, [source], layout)
        .select("row.*")
        .to(layout.schema())
        if layout
        else None
    )


def infer_layouts(
    spark: SparkSession, base_dir: str, sources: Sequence[str]
) -> dict[str, CsvLayout]:
    """Infer the layout of each file or part-file directory in a single pass, skipping those without a header."""
    first_lines = (
        line.removeprefix("\ufeff")
        for line in read_first_lines(spark, base_dir, sources)
    )
    headers = {
        source: header for source, header in zip(sources, first_lines) if header.strip()
    }
    if not headers:
        return {}
    cells = _read_fields_by_source(spark, base_dir, list(headers)).select(
        "source", posexplode("fields")
    )
    types = cells.groupBy("source", "pos").agg(
        _infer_narrowest_type(col("col")).alias("type")
    )
    headings = spark.createDataFrame(
        pa.table({"source": list(headers), "header": list(headers.values())})
    )
    headings = headings.select(
        "source", posexplode(_split_fields("header")).alias("pos", "heading")
    )
    columns_by_source = headings.join(types, ["source", "pos"], "left").groupBy(
        "source"
    )
    layouts = columns_by_source.agg(
        collect_in_order("heading", ["pos"]).alias("headings"),
        collect_in_order(coalesce("type", lit("string")), ["pos"]).alias("types"),
        (count("type") > 0).alias("has_rows"),
    )
    return {
        row["source"]: CsvLayout(
            tuple(row["headings"]), tuple(row["types"]), row["has_rows"]
        )
        for row in layouts.toArrow().to_pylist()
    }


def read_with_layout(
    spark: SparkSession, base_dir: str, sources: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Read files or subdirectories that share a layout into a ``source`` column and a typed ``row`` struct."""
    typed_cols = (
        expr(f"CAST(nullif(get(fields, {index}), '') AS {dtype})").alias(
            field.name, metadata=field.metadata
        )
        for index, (field, dtype) in enumerate(zip(layout.schema(), layout.types))
    )
    return _read_fields_by_source(spark, base_dir, sources).select(
        "source", struct(*typed_cols).alias("row")
    )


def _read_fields_by_source(
    spark: SparkSession, base_dir: str, sources: Sequence[str]
) -> DataFrame:
    """Read each data line as a ``fields`` array, tagged with its ``source`` file or subdirectory name."""
    lines = read_data_lines(
        spark, [escape_glob(f"{base_dir}/{source}") for source in sources]
    )
    depth = len(re.split("/+", qualify_path(spark, f"{base_dir}/{sources[0]}")))
    path_segment = element_at(split("_metadata.file_path", "/+"), depth)
    # Plus signs are literal in a URI path, so escape them before decoding.
    source = url_decode(replace(path_segment, lit("+"), lit("%2B"))).alias("source")
    # The generator ensures each line is split only once, however many columns are projected from it.
    return lines.select(source, "line_text").select(
        "source", explode(array(_split_fields("line_text"))).alias("fields")
    )


def read_dataset(
    spark: SparkSession, landing_dir: str, dataset: str, schema: str
) -> DataFrame:
    """Read ``<dataset>.csv`` or ``dataset=<dataset>/`` from a landing directory. The result is empty if absent."""
    paths = find(spark, landing_dir, f"{{{dataset}.csv,dataset={dataset}}}")
    return read_csv(spark, [escape_glob(path) for path in paths], schema)


def parse_lines(lines: DataFrame, dataset: str, schema: str) -> DataFrame:
    """Parse a dataset directly from its raw lines. Equivalent to staging it and reading it back."""
    return _parse_csv_lines(
        lines.filter((col("dataset") == dataset) & _is_data_line()),
        StructType.fromDDL(schema),
    )


def export_csv(
    df: DataFrame, output_dir: str, rows_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Write a flat DataFrame as CSV files with headers, overwriting ``output_dir``, and read it back.

    The round trip is lossless, except that empty strings become null.
    """
    options = {**CSV_OPTIONS, "header": "true", "lineSep": "\n"}
    df.write.mode("overwrite").options(
        **options, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(output_dir)
    return (
        df.sparkSession.read.options(**options, multiLine=True)
        .schema(df.schema)
        .csv(output_dir)
    )


def _split_fields(line: Column | str) -> Column:
    """Split a line into unquoted fields. ``from_csv`` cannot be used because column counts vary by file."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1), unquote
    )


def _fields(lines: DataFrame) -> DataFrame:
    cells = lines.select("file_name", posexplode(_split_fields("line_text")))
    return cells.selectExpr("file_name", "pos + 1 AS column_no", "col AS field")


def _infer_narrowest_type(field: Column) -> Column:
    """Return an aggregate expression for the narrowest type that fits all non-empty values.

    Each value sets the bit for its own narrowest type, so a column's types reduce to a single bitmask.
    """
    type_bits = {
        dtype: 1 << index for index, dtype in enumerate([*INFERENCE_PATTERNS, "string"])
    }
    matching_bits = (
        when(_cast_if_valid(field, dtype, pattern).isNotNull(), type_bits[dtype])
        for dtype, pattern in INFERENCE_PATTERNS.items()
    )
    value_bit = when(
        field != "",
        coalesce(
            when(field.rlike("^[-0-9]"), coalesce(*matching_bits)),
            lit(type_bits["string"]),
        ),
    )
    type_mask = bit_or(value_bit)
    return (
        when(type_mask < type_bits["bigint"], "int")
        .when(type_mask < type_bits["double"], "bigint")
        .when(type_mask < type_bits["date"], "double")
        .when(type_mask == type_bits["date"], "date")
        .otherwise("string")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each header column of each file."""
    field = col("field")
    column_stats = _fields(lines.filter(_is_data_line())).groupBy(
        "file_name", "column_no"
    )
    column_stats = column_stats.agg(
        _infer_narrowest_type(field).alias("type"),
        count_if(field != "").alias("filled"),
    )
    headers_with_stats = _fields(lines.filter(col("line_no") == 1)).join(
        column_stats, ["file_name", "column_no"], "left"
    )
    return headers_with_stats.select(
        "file_name",
        "column_no",
        field.alias("column_name"),
        coalesce("type", lit("string")).alias("inferred_type"),
        coalesce_zero("filled").alias("filled"),
    )
