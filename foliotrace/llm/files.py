"""Helpers for writing and range-reading binary files on shared storage from within Spark tasks.

Supports the paths that PyArrow can open: plain paths on a shared mount, and ``file``, ``hdfs``, ``s3`` or ``gs`` URIs.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits only the rows of
successful attempts to the directory's manifest, and readers open only the files it lists. A lost executor or a
speculative attempt can therefore leave an orphaned file, but never a missing or duplicate record.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from foliotrace.sources.workspace import escape_glob


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access with ``read_range``."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at ``offset``, or raise ``ValueError``."""
    data = file.read_at(length, offset) if offset >= 0 else b""
    if len(data) != length:
        raise ValueError(f"The file does not have {length} bytes at offset {offset}.")
    return data


def create_file(directory: str, name: str) -> pa.NativeFile:
    """Open a new file in ``directory`` for writing."""
    filesystem, fs_path = _resolve_path(directory)
    filesystem.create_dir(fs_path)
    return filesystem.open_output_stream(
        f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
    )


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def write_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Run the tasks that write the files and commit the manifest. Fails if a manifest already exists."""
    files.write.mode("errorifexists").parquet(f"{directory}/manifest")
    return read_manifest(files.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the directory's manifest, which has one row per committed file."""
    return spark.read.parquet(f"{escape_glob(directory)}/manifest")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a materialized file list into as many partitions as files, since its tiny rows are costly to process."""
    return files.repartition(max(1, files.count()))
