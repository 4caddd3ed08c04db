"""Helpers for building document row keys and filtering the source table by an operator's results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, struct, xxhash64

from foliotrace.operators.skew import repartition_across_cores

MAX_BROADCAST_KEYS = 500_000


def row_key(docs: DataFrame) -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of the text."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``row_key``, ``extra_cols`` and ``text``, replacing null text with an empty string."""
    text = coalesce(docs["text"], lit("")).alias("text")
    return repartition_across_cores(
        docs.select(row_key(docs).alias("row_key"), *extra_cols, text)
    )


def with_doc_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the standard per-document output: ``doc_id``, the given columns, then ``row_key``."""
    return df.select("row_key.doc_id", *columns, "row_key")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows; otherwise joins shuffle it.

    Expects a materialized table of fixed-width rows.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def keep_rows(docs: DataFrame, key_table: DataFrame) -> DataFrame:
    """Keep the documents whose ``row_key`` is in the materialized ``key_table``, preserving all columns."""
    return _join_on_row_key(docs, key_table, "left_semi")


def drop_rows(docs: DataFrame, key_table: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in the materialized ``key_table``, preserving all columns."""
    return _join_on_row_key(docs, key_table, "left_anti")


def _join_on_row_key(docs: DataFrame, key_table: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(key_table.select("row_key"))
    return docs.join(keys, row_key(docs) == keys["row_key"], how)
