"""Corpus-wide counts of integer keys, such as words or byte n-grams, and per-document sums of their values.

Both steps cover every key of every document without shuffling one row per occurrence: counts are pre-aggregated
within each task, and frequent keys are resolved with a map-side broadcast lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    cache_per_worker,
    iter_text_slices,
)
from foliotrace.llm.hashing import run_starts
from foliotrace.sources.workspace import Materializer

COUNT_SLICE_BYTES = 1 << 20
MAX_KEYS_PER_TASK = 1 << 20
MAX_BROADCAST_KEYS = 1 << 18

# Maps a batch of texts to (keys, bounds). Keys must be below 2 ** 62, and every text must have at least one.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
KeyCounts = tuple[np.ndarray, np.ndarray]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``seen``) and in those where ``train`` is true (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[KeyCounts] = []
        for batch, batch_texts in iter_text_slices(batches, COUNT_SLICE_BYTES):
            keys, bounds = extract_keys(batch_texts)
            flagged_keys = keys << 1 | np.repeat(
                batch["train"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            flagged_keys.sort()
            starts = np.flatnonzero(run_starts(flagged_keys))
            buffer.append(
                (flagged_keys[starts], np.diff(starts, append=len(flagged_keys)))
            )
            if (
                sum(len(buffered_keys) for buffered_keys, _ in buffer[1:])
                > MAX_KEYS_PER_TASK // 2
            ):
                buffer = [_add_up(buffer)]
            if len(buffer[0][0]) > MAX_KEYS_PER_TASK:
                yield _unpack_flagged_counts(_add_up(buffer))
                buffer = []
        if buffer:
            yield _unpack_flagged_counts(_add_up(buffer))

    partial_counts = map_batches(
        texts.select("train", "text"),
        count_partition,
        "key BIGINT, seen BIGINT, count BIGINT",
    )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("count")
    )


def _add_up(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    keys, counts = (np.concatenate(arrays) for arrays in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    starts = np.flatnonzero(run_starts(keys))
    return keys[starts], np.add.reduceat(counts.take(order), starts)


def _unpack_flagged_counts(key_counts: KeyCounts) -> Columns:
    flagged_keys, counts = key_counts
    starts = np.flatnonzero(run_starts(flagged_keys >> 1))
    return [
        flagged_keys[starts] >> 1,
        np.add.reduceat(counts, starts),
        np.add.reduceat(counts * (flagged_keys & 1), starts),
    ]


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    value_cols: Sequence[str],
    store: Materializer,
    broadcast_keys: int,
) -> DataFrame:
    """Return each text's ``row_key``, ``n_keys``, and the sum of each of ``value_cols`` over its keys.

    ``table`` is a materialized lookup table with ``key``, ``seen`` and ``value_cols`` for every key in the texts.
    Up to ``broadcast_keys`` of the most frequent keys are broadcast and the rest are joined, so hot keys are never
    shuffled.
    """
    freq_bucket = floor(8 * log2("seen"))
    histogram = (
        table.groupBy(freq_bucket.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    rare_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > broadcast_keys
    ]
    is_frequent = freq_bucket > int(rare_buckets.max(initial=-1))
    frequent = table.where(is_frequent).select("key", *value_cols).toArrow()
    # Append a zero so that missing keys, which get index -1, add nothing to the sums.
    columns = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]
    get_lookup = cache_per_worker(
        texts.sparkSession,
        lambda keys, arrays: (pd.Index(keys), arrays),
        frequent["key"].to_numpy(),
        columns,
    )

    def sum_frequent_values(batch_texts: list[bytes]) -> Columns:
        (keys, bounds), (index, value_arrays) = extract_keys(batch_texts), get_lookup()
        positions = index.get_indexer(keys)
        misses = np.flatnonzero(positions < 0)
        sums = [
            np.add.reduceat(column.take(positions), bounds[:-1])
            for column in value_arrays
        ]
        return [
            np.diff(bounds),
            to_list_array(keys[misses], np.searchsorted(misses, bounds)),
            *sums,
        ]

    schema = ", ".join(
        [
            "n_keys BIGINT, rare ARRAY<BIGINT>",
            *(f"{name} DOUBLE" for name in value_cols),
        ]
    )
    partial_sums = store(
        map_texts(texts, sum_frequent_values, schema).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    rare_values = partial_sums.select("row_no", explode("rare").alias("key")).join(
        table.where(~is_frequent), "key", "left"
    )
    rare_sums = rare_values.groupBy("row_no").agg(
        struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest")
    )
    totals = (
        (col(name) + coalesce_zero(col("rest")[name])).alias(name)
        for name in value_cols
    )
    return partial_sums.join(rare_sums, "row_no", "left").select(
        "row_key", "n_keys", *totals
    )
