"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task. To avoid skew, the input is sampled and hot groups are
range-partitioned into slices. The window is evaluated per slice, then combined with the aggregates of the
preceding slices. Sampling affects only how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    last,
    lit,
    max_by,
    rand,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from foliotrace.functions.columns import let

ROWS_PER_SLICE_SETTING = "spark.foliotrace.rowsPerSlice"
ROWS_PER_SLICE = 20_000
MAX_SPLIT_POINTS = 4_096
MIN_SPLIT_POINTS_PER_HOT_GROUP = 4
UNSPLIT_SLICE_ID = -1

NamedColumns = Mapping[str, Column]


class _SplitPoints(NamedTuple):
    """Split points sampled from hot groups. ``points`` is a sorted constant array of (key hash, sort columns...)."""

    points: Column
    count: int
    has_repeats: bool


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: NamedColumns | None = None,
    least: NamedColumns | None = None,
    previous: NamedColumns | None = None,
    distinct: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per group, sorted ascending by ``order_by``, which must be unique within a group.

    ``sums`` and ``least`` include the current row; ``previous`` is the last non-null value before it. With
    ``distinct``, rows are deduplicated first. ``sample_from`` is a DataFrame that is cheaper to sample than
    ``df``; it only needs the leading columns of ``keys`` and of ``order_by``.
    """
    agg_specs = (sums or {}, least or {}, previous or {})
    source = df if sample_from is None else sample_from
    sample_keys, sample_order = (
        [name for name in names if name in source.columns] for names in (keys, order_by)
    )
    sort_key = struct(xxhash64(*sample_keys).alias("_group"), *sample_order)
    splits = _sample_split_points(source, sort_key)
    if not splits.count:
        # Repartition by key so that deduplication and the window share one shuffle.
        df = df.repartition(*keys).distinct() if distinct else df
        return df.withColumns(_build_window_exprs(keys, order_by, *agg_specs))

    # Duplicate rows cannot be split across slices, so deduplicate before repartitioning if the sample found any.
    df = df.distinct() if distinct and splits.has_repeats else df
    df = df.withColumn(
        "_slice",
        struct(
            struct(*keys).alias("group"),
            _find_slice_id(sort_key, splits).alias("number"),
        ),
    )
    return _compute_running_values_by_slice(
        df.repartition("_slice").distinct() if distinct else df, order_by, *agg_specs
    )


def _build_window_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: NamedColumns,
    least: NamedColumns,
    previous: NamedColumns,
    up_to: int = 0,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (up_to, -1)
    )
    return {
        **{name: F.sum(value).over(running_window) for name, value in sums.items()},
        **{name: F.min(value).over(running_window) for name, value in least.items()},
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
    }


def _compute_running_values_by_slice(
    df: DataFrame,
    order_by: Sequence[str],
    sums: NamedColumns,
    least: NamedColumns,
    previous: NamedColumns,
) -> DataFrame:
    sort_key = struct(*order_by)
    slice_aggregates = (
        df.filter(col("_slice.number") != UNSPLIT_SLICE_ID)
        .groupBy("_slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.min(value).alias(name) for name, value in least.items()),
            *(
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    slice_specs = (
        {name: col(name) for name in spec} for spec in (sums, least, previous)
    )
    carry_exprs = _build_window_exprs(
        ["_slice.group"], ["_slice.number"], *slice_specs, up_to=-1
    )
    carry_by_slice = slice_aggregates.withColumns(carry_exprs).select(
        "_slice", struct(*carry_exprs).alias("_carry")
    )

    carry = col("_carry")
    merge_exprs = {
        **{name: coalesce(col(name) + carry[name], name, carry[name]) for name in sums},
        **{name: F.least(name, carry[name]) for name in least},
        **{name: coalesce(name, carry[name]) for name in previous},
    }
    partial_results = df.withColumns(
        _build_window_exprs(["_slice"], order_by, sums, least, previous)
    )
    return (
        partial_results.join(carry_by_slice, "_slice", "left")
        .withColumns(merge_exprs)
        .drop("_slice", "_carry")
    )


def _sample_split_points(source: DataFrame, sort_key: Column) -> _SplitPoints:
    """Sample split points for hot groups, capped at ``MAX_SPLIT_POINTS`` so they fit in the plan as a literal."""
    rows_per_slice = int(
        source.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE))
    )
    sample = source.sample(1 / rows_per_slice, seed=0).select(
        sort_key.alias("point"), rand(1).alias("draw")
    )
    groups = (
        sample.orderBy("draw")
        .limit(MAX_SPLIT_POINTS)
        .groupBy("point._group")
        .agg(collect_list("point").alias("own"))
    )
    hot_points = flatten(
        collect_list(when(size("own") >= MIN_SPLIT_POINTS_PER_HOT_GROUP, col("own")))
    )
    points_json, n_points, n_distinct = groups.agg(
        to_json(hot_points), size(hot_points), size(array_distinct(hot_points))
    ).first()
    points = sort_array(
        from_json(lit(points_json), ArrayType(sample.schema["point"].dataType))
    )
    return _SplitPoints(points, n_points, n_distinct < n_points)


def _find_slice_id(sort_key: Column, splits: _SplitPoints) -> Column:
    """Count split points <= ``sort_key`` by binary search, or return ``UNSPLIT_SLICE_ID`` if its group has none."""
    steps = lit([2**power for power in reversed(range(splits.count.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(splits.points, index + step - 1) <= target, index + step
            ).otherwise(index)

        def to_slice_id(index: Column) -> Column:
            adjacent_groups = (
                get(splits.points, index + offset)["_group"] for offset in (-1, 0)
            )
            return when(target["_group"].isin(*adjacent_groups), index).otherwise(
                UNSPLIT_SLICE_ID
            )

        return aggregate(steps, lit(0), advance, to_slice_id)

    return let(sort_key, binary_search)
