"""Resolve each span's position in its trace's call tree, at any depth.

Ancestors are resolved by pointer doubling. Each span holds a segment of its ancestor path and a pointer to
the next ancestor; prepending that ancestor's segment doubles the length, so a depth of d takes about
log2(d) iterations. A typical trace is resolved within one row, after a single shuffle. A trace too large
for one row runs the same algorithm as distributed joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    ceil,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    lit,
    log2,
    size,
    struct,
    transform,
    when,
)

from foliotrace.operators.skew import lookup_join
from foliotrace.operators.spans import STEP_SEPARATOR
from foliotrace.sources.workspace import materialize

MAX_SPANS_PER_ROW = 2_000


def span_tree(
    spans: DataFrame, max_spans_in_a_row: int = MAX_SPANS_PER_ROW
) -> DataFrame:
    """Return the topmost ancestor, depth and call path of every span.

    ``link_state`` is ``rooted`` if the path ends at a true root, ``orphaned`` if it ends at a span whose parent
    is missing, and ``cycle`` if the parent links loop, in which case the other three columns are null.
    """
    links = spans.select(
        "trace_id", struct("span_id", "parent_span_id", "span_name").alias("span")
    )
    large_traces = (
        links.groupBy("trace_id")
        .count()
        .filter(col("count") > max_spans_in_a_row)
        .select("trace_id")
    )
    if large_traces.isEmpty():
        return _format_paths(_resolve_in_arrays(links))
    large_traces = materialize(large_traces, "large-traces")
    small_links, large_links = (
        lookup_join(links, large_traces, ["trace_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _format_paths(_resolve_in_arrays(small_links)).unionByName(
        _format_paths(_resolve_by_joins(large_links))
    )


def _format_paths(paths: DataFrame) -> DataFrame:
    path = col("path")
    is_resolved = path["above"].isNull()
    return paths.select(
        "trace_id",
        "path.span_id",
        *(
            when(is_resolved, path[name]).alias(name)
            for name in ("top_span_id", "depth", "call_path")
        ),
        when(~is_resolved, "cycle")
        .when(path["rooted"], "rooted")
        .otherwise("orphaned")
        .alias("link_state"),
    )


def _initial_path(span: Column, parent_pointer: Column) -> Column:
    """Build the path segment that contains only the span itself."""
    return struct(
        span["span_id"].alias("span_id"),
        parent_pointer.alias("above"),
        span["span_id"].alias("top_span_id"),
        lit(0).alias("depth"),
        span["span_name"].alias("call_path"),
        span["parent_span_id"].isNull().alias("rooted"),
    )


def _prepend_ancestor_path(path: Column, ancestor_path: Column) -> Column:
    """Prepend the next ancestor's path segment to ``path``."""
    return struct(
        path["span_id"].alias("span_id"),
        ancestor_path["above"].alias("above"),
        ancestor_path["top_span_id"].alias("top_span_id"),
        (ancestor_path["depth"] + 1 + path["depth"]).alias("depth"),
        concat_ws(STEP_SEPARATOR, ancestor_path["call_path"], path["call_path"]).alias(
            "call_path"
        ),
        ancestor_path["rooted"].alias("rooted"),
    )


def _resolve_in_arrays(links: DataFrame) -> DataFrame:
    """Resolve paths for traces that fit in one row. Here ``above`` is a 1-based index into the trace's array."""

    def init_path(span: Column) -> Column:
        parent_position = array_position("ids", span["parent_span_id"]).cast("int")
        return _initial_path(span, when(parent_position > 0, parent_position))

    def extend_paths(paths: Column, _step: Column) -> Column:
        return transform(
            paths,
            lambda p: when(p["above"].isNull(), p).otherwise(
                _prepend_ancestor_path(p, element_at(paths, p["above"]))
            ),
        )

    traces = links.groupBy("trace_id").agg(collect_set("span").alias("spans"))
    traces = traces.withColumn("ids", col("spans.span_id"))
    steps = array_repeat(lit(0), ceil(log2(size("ids") + 1)).cast("int"))
    return traces.select(
        "trace_id",
        explode(aggregate(steps, transform("spans", init_path), extend_paths)).alias(
            "path"
        ),
    )


def _resolve_by_joins(links: DataFrame) -> DataFrame:
    """Resolve paths for traces of any size with self-joins. Here ``above`` is the id of a possibly missing span."""
    span = col("span")
    path = col("path")
    ancestor_path = col("upper")
    initial_paths = links.distinct().select(
        "trace_id", _initial_path(span, span["parent_span_id"]).alias("path")
    )
    paths = materialize(initial_paths, "span-paths")
    is_unresolved = path["above"].isNotNull()
    previous_unresolved_count = None
    while True:
        # Each iteration resolves at least the shallowest unresolved path, so no progress means only cycles remain.
        unresolved_count = paths.filter(is_unresolved).count()
        if unresolved_count in (0, previous_unresolved_count):
            return paths
        previous_unresolved_count = unresolved_count
        unresolved = paths.filter(is_unresolved).withColumn("link", path["above"])
        ancestors = paths.select(
            "trace_id", path["span_id"].alias("link"), path.alias("upper")
        )
        orphaned = path.withField("above", lit(None).cast("string"))
        extended = lookup_join(
            unresolved, ancestors, ["trace_id", "link"], "left"
        ).select(
            "trace_id",
            when(ancestor_path.isNull(), orphaned)
            .otherwise(_prepend_ancestor_path(path, ancestor_path))
            .alias("path"),
        )
        paths = materialize(
            paths.filter(~is_unresolved).unionByName(extended), "span-paths"
        )
