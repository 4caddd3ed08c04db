"""Column expressions over arrays of half-open spans, ``struct<start, end>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from foliotrace.functions.columns import let


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_boundaries(boundaries: Column) -> Column:
        # With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    boundaries = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(boundaries, merge_boundaries)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
