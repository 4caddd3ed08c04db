"""Persistent vector index of earnings reports, built once and updated incrementally from the change feed."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    first,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.operators import reports as report_ops
from foliotrace.operators.embedding import DEFAULT_EMBEDDER, VECTOR_TYPE, Embedder
from foliotrace.operators.reports import CHANGE_ORDER, REPORT_COLUMNS
from foliotrace.operators.skew import latest_per_key, lookup_join
from foliotrace.operators.vector_search import nearest, nearest_approx
from foliotrace.sources import schemas
from foliotrace.sources.commits import HashBucketing, CommitTable, UpsertTable
from foliotrace.sources.workspace import materialize

ENTRY_SCHEMA = (
    f"{schemas.REPORTS}, commit_version BIGINT, change_id BIGINT, deleted BOOLEAN, needs_embedding BOOLEAN, "
    f"text_hash BINARY, inherits_vector BOOLEAN, embedding {VECTOR_TYPE}"
)
BUILD_PREFIX = "build-"


def _text_hash() -> Column:
    return unhex(sha2("indexed_doc", 256))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each report's latest entry with its last computed embedding. A report has one entry per commit."""
    newest_first = Window.partitionBy("doc_id").orderBy(*map(desc, CHANGE_ORDER))
    all_versions = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    embedding = first(
        when(~col("inherits_vector"), struct("embedding")), ignorenulls=True
    ).over(all_versions)
    latest = entries.withColumns(
        {"made": embedding, "place": row_number().over(newest_first)}
    ).filter("place = 1")
    return latest.withColumns(
        {"embedding": col("made.embedding"), "inherits_vector": col("made").isNull()}
    )


class ReportIndex:
    """Vector index that stores one embedding per report alongside the report's columns.

    Each entry records the change that produced it, and deletes leave a tombstone. Late or duplicate
    changes are therefore detected, and cannot overwrite a newer change or restore a deleted report.
    Entries are hashed into ``buckets`` by key. A sync scans only the affected buckets and reads no stored
    text or vectors: if a change does not modify the text, the previous vector is carried forward at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = DEFAULT_EMBEDDER,
        buckets: int = 16,
    ):
        self.embedder = embedder
        self.rejected = CommitTable(
            spark, f"{path}/rejected", f"{schemas.REPORTS}, reason STRING"
        )
        bucketing = HashBucketing("doc_id", buckets)
        self._entries = UpsertTable(
            spark,
            f"{path}/entries",
            ENTRY_SCHEMA,
            _get_latest_entries,
            buckets=bucketing,
        )
        self._build_token = BUILD_PREFIX + quote(embedder.name, safe="").replace(
            "%", "_"
        )

    def exists(self) -> bool:
        """Return whether the index has been built. Raises ``ValueError`` if a different embedder built it."""
        builds = [
            commit.token
            for commit in self._entries.commits()
            if commit.token.startswith(BUILD_PREFIX)
        ]
        if builds and self._build_token not in builds:
            raise ValueError(
                f"The index was made by embedder {builds[0].removeprefix(BUILD_PREFIX)}; build a new one."
            )
        return bool(builds)

    def version(self) -> str:
        """Return a checksum that changes whenever a sync applies a change."""
        change_hashes = self._entries.read().select(
            xxhash64("doc_id", *CHANGE_ORDER).alias("change")
        )
        return change_hashes.agg(F.hex(coalesce_zero(bit_xor("change")))).first()[0]

    def entries(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current entries, optionally filtered to the ``doc_id`` values in ``keys``.

        ``needs_embedding`` is true if the entry's latest change introduced new text.
        """
        current = self._entries.read(keys).filter(~col("deleted"))
        return current.select(
            *REPORT_COLUMNS, "commit_version", "needs_embedding", "embedding"
        )

    def build(self, reports: DataFrame) -> None:
        """Index the reports, quarantining rows whose key is missing or ambiguous. An existing index is not rebuilt."""
        if not self.exists():
            null_change_cols = {name: lit(None).cast("bigint") for name in CHANGE_ORDER}
            flags = dict.fromkeys(
                ("deleted", "needs_embedding", "inherits_vector"), lit(False)
            )
            entries = report_ops.deduplicate_reports(reports).withColumns(
                {**null_change_cols, **flags, "text_hash": _text_hash()}
            )
            entries = entries.withColumn(
                "embedding", self.embedder.embed(col("indexed_doc"))
            )
            self._entries.append(entries, self._build_token)
        self.rejected.append(
            report_ops.rejected(reports, self._entries.rows_of(self._build_token)),
            self._build_token,
        )

    def sync(self, changes: DataFrame, token: str | None = None) -> None:
        """Apply a batch from the change feed in one commit. Only new or changed text is embedded."""
        if not self.exists():
            raise ValueError("Build the index before syncing it.")
        keys = changes.select("doc_id").distinct()
        stored = self._entries.near(keys).select(
            "doc_id", *CHANGE_ORDER, "deleted", "text_hash"
        )
        latest = latest_per_key(
            stored.join(keys, "doc_id", "left_semi"), ["doc_id"], CHANGE_ORDER
        )
        existing = latest.select(
            "doc_id", struct(*CHANGE_ORDER, "deleted", "text_hash").alias("old")
        )
        old, is_deleted = col("old"), col("deleted")
        # Missing or never-updated entries have null change columns, which sort before any change.
        is_newer = struct(*CHANGE_ORDER) > struct(
            *(old[name].alias(name) for name in CHANGE_ORDER)
        )
        has_same_text = old["deleted"].eqNullSafe(False) & old["text_hash"].eqNullSafe(
            _text_hash()
        )
        derived_cols = {
            "needs_embedding": ~is_deleted & ~has_same_text,
            "inherits_vector": ~is_deleted & has_same_text,
            "text_hash": _text_hash(),
            "embedding": self.embedder.embed(
                when(~is_deleted & ~has_same_text, col("indexed_doc"))
            ),
        }
        updates = (
            report_ops.get_latest_changes(changes)
            .join(existing, "doc_id", "left")
            .filter(is_newer)
        )
        self._entries.upsert(updates.withColumns(derived_cols), token)

    def search(
        self, queries: DataFrame, k: int = 2, approximate: bool = False
    ) -> DataFrame:
        """Return the ``k`` nearest entries for each distinct ``query_text``, with ``hit_rank`` and ``score``.

        The search is exact by default for any number of queries. ``approximate`` trades recall for near-linear cost.
        """
        texts = queries.select(col("query_text").alias("id")).distinct()
        query_vectors = materialize(
            texts.withColumn("embedding", self.embedder.embed(col("id"))), "queries"
        ).dropna()
        doc_vectors = (
            self.entries().select(col("doc_id").alias("id"), "embedding").dropna()
        )
        hits = (nearest_approx if approximate else nearest)(
            query_vectors, doc_vectors, k
        )
        hits = materialize(
            hits.withColumnsRenamed({"query_id": "query_text", "id": "doc_id"}), "hits"
        )
        results = lookup_join(hits, self.entries(hits.select("doc_id")), ["doc_id"])
        return results.select(
            "query_text", "hit_rank", *REPORT_COLUMNS, "commit_version", "score"
        )
