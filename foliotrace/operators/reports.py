"""Deduplication, snapshot diffs and change feeds for earnings reports keyed by ``doc_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    current_timestamp,
    first,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from foliotrace.functions.columns import fingerprint
from foliotrace.operators.skew import latest_per_key, lookup_join

DETAILS = ("ticker", "company", "report_date", "indexed_doc")
REPORT_COLUMNS = ("doc_id", *DETAILS)
CHANGE_ORDER = ("commit_version", "change_id")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, dropping keys with conflicting rows.

    Comparing the min and max fingerprint allows partial aggregation, so a key may have any number of rows.
    """
    fingerprinted = reports.filter(col("doc_id").isNotNull()).withColumn(
        "print", fingerprint(*DETAILS)
    )
    grouped = fingerprinted.groupBy("doc_id").agg(
        first(struct(*DETAILS)).alias("report"),
        (F.min("print") == F.max("print")).alias("agree"),
    )
    return grouped.filter("agree").select("doc_id", "report.*")


def rejected(reports: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the distinct reports whose ``doc_id`` is not in ``indexed``, with a rejection reason."""
    unmatched = lookup_join(
        reports, indexed.select("doc_id"), ["doc_id"], "left_anti"
    ).distinct()
    reason = when(col("doc_id").isNull(), "missing_doc_id").otherwise(
        "conflicting_rows"
    )
    return unmatched.select(*REPORT_COLUMNS, reason.alias("reason"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each report's latest upsert or delete from a change feed, replacing ``change_type`` with ``deleted``."""
    effective_changes = changes.filter(
        "doc_id IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')"
    )
    is_deleted = (col("change_type") == "delete").alias("deleted")
    return latest_per_key(
        effective_changes.select(*REPORT_COLUMNS, *CHANGE_ORDER, is_deleted),
        ["doc_id"],
        CHANGE_ORDER,
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per report that differs between two snapshots, with its ``old`` and ``new`` details.

    ``change_type`` is ``delete``, ``insert`` or ``update``, or ``conflict`` if the report still exists and either
    snapshot has conflicting rows for it. Empty strings are treated as null because CSV cannot distinguish them.
    """
    is_new = col("is_new")
    in_old = col("in_old")
    in_new = col("in_new")
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    versions = (
        combined.replace("", None)
        .filter(col("doc_id").isNotNull())
        .groupBy(*REPORT_COLUMNS)
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
    )
    # Versions present in both snapshots only contribute to the counts, so unchanged text is not shuffled again.
    reports = versions.groupBy("doc_id").agg(
        count_if(in_old).alias("n_old"),
        count_if(in_new).alias("n_new"),
        F.min(when(~in_new, struct(*DETAILS))).alias("old"),
        F.min(when(~in_old, struct(*DETAILS))).alias("new"),
    )
    change_type = (
        when(col("n_new") == 0, "delete")
        .when(greatest("n_old", "n_new") > 1, "conflict")
        .when(col("n_old") == 0, "insert")
        .otherwise("update")
    )
    text_changed = when(
        change_type == "update",
        ~col("old.indexed_doc").eqNullSafe(col("new.indexed_doc")),
    )
    return reports.filter("old IS NOT NULL OR new IS NOT NULL").select(
        "doc_id",
        change_type.alias("change_type"),
        text_changed.alias("text_changed"),
        "old",
        "new",
    )


def to_change_feed(diff: DataFrame, commit_version: int) -> DataFrame:
    """Convert a snapshot diff into a single change feed commit for an index sync.

    Each update produces a preimage and a postimage row. Conflicts are included, but the sync skips them.
    """

    def build_images(*specs: tuple[str, str]) -> Column:
        return array(
            *(
                struct(lit(kind).alias("kind"), col(side).alias("report"))
                for kind, side in specs
            )
        )

    change_type = col("change_type")
    images = (
        when(
            change_type == "update",
            build_images(("update_preimage", "old"), ("update_postimage", "new")),
        )
        .when(change_type == "delete", build_images(("delete", "old")))
        .when(change_type == "insert", build_images(("insert", "new")))
        .otherwise(build_images(("conflict", "new")))
    )
    return diff.select("doc_id", inline(images)).select(
        xxhash64("doc_id", "kind", lit(commit_version)).alias("change_id"),
        lit(commit_version).cast("bigint").alias("commit_version"),
        current_timestamp().alias("committed_at"),
        col("kind").alias("change_type"),
        "doc_id",
        "report.*",
    )
