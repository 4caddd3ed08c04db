"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from foliotrace.functions.quoting import sql_string


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(F.array(value), lambda x: body(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add,
        (when(condition, 1).otherwise(0) for condition in conditions),
        lit(0),
    )


def strings(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")


def coalesce_array(array: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(array, F.array())


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def size_or_zero(array: Column | str) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce_zero(array_size(array))


def entries(array: Column | str) -> Column:
    """Return the distinct non-null elements in order of first occurrence, or an empty array for null input."""
    return array_distinct(array_compact(coalesce_array(array)))


def array_value_counts(array: Column | str) -> Column:
    """Count occurrences of each non-null element in a row's array, returning ``array<struct<value, count>>``."""

    def run_length_encode(sorted_array: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            run_length = end - coalesce(get(ends, i - 1), lit(-1))
            return struct(
                get(sorted_array, end).alias("value"), run_length.alias("count")
            )

        run_ends = transform(
            sorted_array,
            lambda value, i: when(~value.eqNullSafe(get(sorted_array, i + 1)), i),
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return let(sort_array(array_compact(array)), run_length_encode)


def collect_in_order(
    value: Column | str, order_by: Iterable[Column | str], where: Column | None = None
) -> Column:
    """Aggregate each group's values into an array sorted by ``order_by``. Intended for list-valued results."""
    value = col(value) if isinstance(value, str) else value
    item = struct(*order_by, value.alias("_value"))
    return sort_array(collect_list(item if where is None else when(where, item)))[
        "_value"
    ]


def fingerprint(*columns: Column | str) -> Column:
    """Hash the named values with SHA-256, distinguishing null from empty and preserving column boundaries."""
    return sha2(to_json(struct(*columns)), 256)
