"""Parquet tables with atomic commits, so that batch and streaming jobs can restart safely.

Each commit is a subdirectory that becomes visible once Spark writes its ``_SUCCESS`` marker, so readers
never see partial writes. Commits are never rewritten or deleted. A commit may carry an idempotency token,
such as a streaming batch id; writing with the same token again is a no-op. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from foliotrace.sources.workspace import estimate_size_bytes, find, escape_glob

SNAPSHOT = "snapshot"
DEFAULT_PART_NAME = "rows"
UNTIL_SEPARATOR = "-until-"
# Size ratio of existing keys to batch keys above which pre-filtering with a semi-join is worth the cost.
NARROWING_RATIO = 10
BUCKET_COLUMN = "key_bucket"


class Commit(NamedTuple):
    """A completed write, stored in the directory ``commit=<number>-<attempt>-<token>``."""

    number: int
    token: str
    folder: str


class HashBucketing(NamedTuple):
    """Partitions a table by the hash of one column, so that small key lookups scan only a few files.

    Bucket names include the bucket count. Rows written with a different count are never pruned.
    """

    column: str
    count: int = 16

    def of_row(self) -> Column:
        """Return an expression for the row's bucket name."""
        return concat(
            pmod(xxhash64(self.column), lit(self.count)), lit(f"of{self.count}")
        )

    def may_hold(self, keys: DataFrame) -> Column:
        """Return a partition filter for the buckets that may contain these keys."""
        (bucket_names,) = keys.agg(collect_set(self.of_row())).first()
        return col(BUCKET_COLUMN).isin(bucket_names) | ~col(BUCKET_COLUMN).endswith(
            f"of{self.count}"
        )


def _list_completed_commits(
    spark: SparkSession, path: str, number_glob: str = "*"
) -> list[Commit]:
    commits = []
    for marker in find(spark, path, f"commit={number_glob}-*/_SUCCESS"):
        commit_dir = marker.removesuffix("/_SUCCESS")
        number, _attempt, token = commit_dir.rpartition("/commit=")[2].split("-", 2)
        commits.append(Commit(int(number), token, commit_dir))
    return commits


class CommitTable:
    """A table that supports atomic appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        buckets: HashBucketing | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.buckets = buckets
        self.partition_by = (
            [*partition_by, BUCKET_COLUMN] if buckets else list(partition_by)
        )
        self._file_schema = (
            StructType([*self.schema]).add(BUCKET_COLUMN, "string")
            if buckets
            else self.schema
        )
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """List completed commits, oldest first. Results are cached, so later calls only check for newer commits."""
        commits = self._known or _list_completed_commits(self.spark, self.path)
        while commits and (
            new_commits := _list_completed_commits(
                self.spark, self.path, f"{commits[-1].number + 1:08d}"
            )
        ):
            commits = commits + new_commits
        self._known = commits
        return commits

    def read(self) -> DataFrame:
        """Read the current table state. Later commits do not change the returned DataFrame."""
        return self._scan(self._live_commits())

    def near(self, keys: DataFrame) -> DataFrame:
        """Read the raw stored rows, pruning buckets that cannot contain any of the keys."""
        return self._scan(self._live_commits(), keys)

    def rows_of(self, token: str) -> DataFrame | None:
        """Return the rows committed with the token, or None if there is no such commit."""
        matching_commits = [
            commit for commit in self.commits() if commit.token == token
        ]
        return self._scan(matching_commits) if matching_commits else None

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append the rows unless the token is already committed, and return that commit's rows."""
        commits = self.commits()
        commit = next((commit for commit in commits if commit.token == token), None)
        if commit is None:
            number, token = (
                commits[-1].number + 1 if commits else 1
            ), token or DEFAULT_PART_NAME
            commit = Commit(
                number,
                token,
                f"{self.path}/commit={number:08d}-{uuid.uuid4().hex[:8]}-{token}",
            )
            df = (
                df.withColumn(BUCKET_COLUMN, self.buckets.of_row())
                if self.buckets
                else df
            )
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = (
                df.hint("rebalance", *self.partition_by) if self.partition_by else df
            )
            writer = output_df.to(self._file_schema).write.partitionBy(
                *self.partition_by
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(commit.folder)
        return self._scan([commit])

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with a snapshot commit. Readers then skip all earlier commits."""
        return self.append(df, f"{SNAPSHOT}-{uuid.uuid4().hex}")

    def compact(self) -> None:
        """Compact the table into a single commit to speed up reads."""
        if len(self._live_commits()) > 1:
            self.replace(self.read())

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        start = max(
            (
                i
                for i, commit in enumerate(commits)
                if commit.token.startswith(SNAPSHOT)
            ),
            default=0,
        )
        return commits[start:]

    def _scan(
        self, commits: Sequence[Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        if not commits:
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        df = reader.parquet(*(escape_glob(commit.folder) for commit in commits))
        if self.buckets and keys is not None:
            df = df.filter(self.buckets.may_hold(keys))
        return df.select(*self.schema.names)


class KeyedLog(CommitTable):
    """An append-only table with one row per key. Rows with the same key are treated as duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        buckets: HashBucketing | None = None,
    ):
        super().__init__(spark, path, schema, partition_by, buckets)
        self.key = list(key)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return self._missing_from(self.near(df), df)

    def append_new(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Deduplicate by key, then append and return the rows whose key is new."""
        return self.append(self.unseen(df.dropDuplicates(self.key)), token)

    def _missing_from(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        existing_keys = existing_df.select(*self.key)
        batch_keys = batch_df.select(*self.key)
        if estimate_size_bytes(existing_keys) > NARROWING_RATIO * estimate_size_bytes(
            batch_keys
        ):
            # An anti-join can only broadcast its right side, so pre-filter it to avoid shuffling all existing keys.
            existing_keys = existing_keys.join(batch_keys, self.key, "left_semi")
        return batch_df.join(existing_keys, self.key, "left_anti").select(
            *batch_df.columns
        )


class DatePartitionedLog(KeyedLog):
    """A keyed log partitioned by a date column. Duplicates must have the same date as the original row.

    Each batch is deduplicated against its own date partitions only. Commit tokens end with the commit's max
    date, so older commits are skipped without listing their files. A late row only scans one day's keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        date_col: str,
    ):
        super().__init__(spark, path, schema, key, [date_col])
        self.day = date_col

    def append_new(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Deduplicate by key, then append and return the rows whose key is new."""
        (dates,) = df.agg(collect_set(self.day)).first()
        if not dates:
            return self._scan([])
        min_date = min(dates).isoformat()
        max_date = max(dates).isoformat()
        recent_commits = [
            c
            for c in self._live_commits()
            if UNTIL_SEPARATOR not in c.token
            or c.token.split(UNTIL_SEPARATOR)[-1] >= min_date
        ]
        existing_df = self._scan(recent_commits).filter(col(self.day).isin(dates))
        new_df = self._missing_from(existing_df, df.dropDuplicates(self.key))
        return self.append(
            new_df, f"{token or uuid.uuid4().hex}{UNTIL_SEPARATOR}{max_date}"
        )


class UpsertTable(CommitTable):
    """A merge-on-read table with one current row per key, where upsert cost scales with the batch size.

    ``fold`` merges any mix of old and new rows into the current ones, for example by keeping the latest
    or summing counts, and must be order-independent. An upsert writes only its own rows, which are merged
    with the rest at read time. The table is compacted every ``compact_every`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        fold: Callable[[DataFrame], DataFrame],
        compact_every: int = 256,
        buckets: HashBucketing | None = None,
    ):
        super().__init__(spark, path, schema, buckets=buckets)
        self.fold = fold
        self.compact_every = compact_every

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to ``keys`` first to avoid merging the whole table."""
        live_commits = self._live_commits()
        df = (
            self._scan(live_commits)
            if keys is None
            else self.near(keys).join(keys, keys.columns, "left_semi")
        )
        return (self.fold(df) if len(live_commits) > 1 else df).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Merge the rows into the table."""
        self.append(self.fold(df.select(*self.schema.names)), token)
        if len(self._live_commits()) >= self.compact_every:
            self.compact()


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a job's result, and read it back."""
    return CommitTable(df.sparkSession, path, df.schema).replace(df)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that ``replace_table`` wrote to ``path``."""
    commits = _list_completed_commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"No result has been stored at {path}")
    return spark.read.parquet(escape_glob(commits[-1].folder))
