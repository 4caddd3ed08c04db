"""Join and ranking helpers that preserve parallelism when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from foliotrace.sources.workspace import estimate_size_bytes, materialize

# Thresholds, in stored bytes per core, up to which a shuffle is cheaper than an extra job or idle cores.
CHEAPER_THAN_A_JOB = 512 << 10
CHEAPER_THAN_IDLING = 4 << 20
MIN_BYTES_PER_TASK = 16 << 10
MAX_BROADCAST_BYTES = 128 << 20


def _get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal INT and BIGINT keys produce the same hash.
    return xxhash64(*(col(key).cast("string") for key in keys))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join facts to a lookup with few rows per key, so that adaptive query execution (AQE) can handle skew.

    AQE broadcasts ``lookup`` if its runtime size allows, and otherwise splits the skewed partitions of
    ``facts``. Splitting requires both sides to come directly from the join's own shuffle, which Spark omits
    for a side just aggregated by the same key. Adding a derived hash column to the join keys forces that shuffle.
    """
    key_hash = _key_hash(join_keys)
    facts = facts.withColumn("_key_hash", key_hash)
    lookup = lookup.withColumn("_key_hash", key_hash)
    return facts.join(lookup, ["_key_hash", *join_keys], how).drop("_key_hash")


def lookup_exploded(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform an inner ``lookup_join`` on exploded facts without broadcasting them.

    Spark's size estimate ignores the explode, so it may broadcast millions of rows. It never broadcasts the
    left side of a left join, and a null-safe filter comparing both sides prevents a rewrite to an inner join.
    """
    key_hash = _key_hash(join_keys)
    joined = lookup_join(
        facts, lookup.withColumn("_match", key_hash), join_keys, "left"
    )
    return joined.filter(col("_match").eqNullSafe(key_hash)).drop("_match")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which must have only the key columns and may contain duplicates.

    If ``df`` is large, the distinct keys are materialized first. Spark then knows their size before it
    shuffles ``df``, and broadcasts the keys instead if they are small enough.
    """
    distinct_keys = keys_df.distinct()
    if estimate_size_bytes(df) > _get_parallelism(df) * CHEAPER_THAN_A_JOB:
        distinct_keys = materialize(distinct_keys, "keys")
    return lookup_join(df, distinct_keys, keys_df.columns, "left_semi")


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` for broadcasting, or return None if it exceeds ``max_rows`` or ``MAX_BROADCAST_BYTES``.

    The limits are checked in Spark, so oversized data is never collected to the driver.
    """
    candidates = df.limit(max_rows + 1).select(struct("*").alias("row"))
    global_window = Window.partitionBy(col("row").isNull())
    count_ok = count("*").over(global_window) <= max_rows
    size_ok = (
        F.sum(octet_length(to_json("row"))).over(global_window) <= MAX_BROADCAST_BYTES
    )
    checked = candidates.select(
        (count_ok & size_ok).alias("_fits"),
        when(count_ok & size_ok, col("row")).alias("row"),
    )
    arrow_table = checked.select("_fits", "row.*").toArrow()
    return (
        arrow_table.drop_columns("_fits")
        if all(arrow_table["_fits"][:1].to_pylist())
        else None
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies this limit within each input partition (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so few rows of a hot group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank last."""
    return top_k(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table, which Spark reads with few tasks, to spread expensive per-row work across cores."""
    if (
        df.isStreaming
        or estimate_size_bytes(df) > _get_parallelism(df) * CHEAPER_THAN_IDLING
    ):
        return df
    n_partitions = min(
        _get_parallelism(df), estimate_size_bytes(df) // MIN_BYTES_PER_TASK
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def num_partitions_for_calls(df: DataFrame, n_rows: int, rows_per_task: float) -> int:
    """Return a partition count for slow calls on ``n_rows`` rows that uses all cores and respects ``rows_per_task``."""
    return max(1, min(n_rows, _get_parallelism(df)), math.ceil(n_rows / rows_per_task))
