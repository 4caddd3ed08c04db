"""Scratch storage shared by all executors, so that intermediate results survive executor loss.

Paths are resolved through the Hadoop FileSystem API, as in Spark, so HDFS and object stores work like local paths.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliotrace-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that other libraries resolve it as Spark does."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/foliotrace-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, and also gives later steps column pruning and accurate size stats.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    This limits a multi-step job's peak disk usage to that of its largest step. Within the context,
    shuffle files are deleted as soon as their query finishes, since the materialized table replaces them.
    """
    scratch_dir = create_scratch_dir(spark, purpose)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda df: _write_and_read_back(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the context, auto-broadcast a table only if its AQE runtime size is within the session's threshold.

    Spark's static estimates use compressed file sizes and ignore explodes. A few megabytes of repetitive
    rows on disk can then expand to gigabytes on the driver when it builds the broadcast.
    """
    previous_conf = {
        key: spark.conf.get(key, None)
        for key in (BROADCAST_THRESHOLD_SETTING, AQE_BROADCAST_THRESHOLD_SETTING)
    }
    threshold = previous_conf[AQE_BROADCAST_THRESHOLD_SETTING] or spark.conf.get(
        BROADCAST_THRESHOLD_SETTING
    )
    spark.conf.set(AQE_BROADCAST_THRESHOLD_SETTING, threshold)
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, "-1")
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def read_first_lines(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> Iterator[str]:
    """Yield each named file's first line, or an empty string if none. For a directory, use its first file by name."""
    file_system, _ = _resolve_hadoop_path(spark, base_dir)
    # Resolve the JVM classes once, since a Py4J class lookup is slower than reading a line.
    java_io = spark._jvm.java.io
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    buffered_reader_cls = java_io.BufferedReader
    stream_reader_cls = java_io.InputStreamReader

    def read_first_line(status: JavaObject) -> str:
        if status.isDirectory():
            entries = {
                entry.getPath().getName(): entry
                for entry in file_system.listStatus(status.getPath())
            }
            return next(
                (
                    read_first_line(entries[name])
                    for name in sorted(entries)
                    if name[0] not in "._"
                ),
                "",
            )
        with closing(
            buffered_reader_cls(
                stream_reader_cls(file_system.open(status.getPath()), "UTF-8")
            )
        ) as reader:
            return reader.readLine() or ""

    return (
        read_first_line(file_system.getFileStatus(path_cls(f"{base_dir}/{name}")))
        for name in names
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
