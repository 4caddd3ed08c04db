"""Exact substring deduplication of a corpus, by merging the Burrows-Wheeler transforms (BWTs) of shards.

A single corpus-wide merge would shuffle every suffix in every pass. Instead, Spark first partitions the text so
that identical windows are colocated, and each merge (see ``bwt_merge``) runs within one task:

1. Each window is anchored at its minimum-hash substring (winnowing). Identical windows have identical anchors,
   so a window whose anchor occurs only once is not repeated.
2. A rare anchor is grouped by the lowest region id it occurs in, which keeps a copied passage in one piece.
   A frequent anchor forms its own group. Identical pieces are deduplicated and counted, and a group that still
   has too many distinct pieces is split using progressively longer anchors.
3. Each task distributes its groups' pieces round-robin across shards, computes and merges their BWTs, and finds
   the repeated windows from the intervals with long common prefixes.

Hashes only determine how text is partitioned. Repeats are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from foliotrace.functions.columns import coalesce_array
from foliotrace.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    map_texts,
    chunk_by_size,
    extend_schema,
    to_struct_array,
)
from foliotrace.llm.bwt_merge import find_repeat_starts
from foliotrace.llm.documents import broadcast_if_small, select_keyed_texts, with_doc_id
from foliotrace.llm.hashing import sizes_to_bounds, run_starts, winnow
from foliotrace.llm.spans import total_span_length, merge_spans, span
from foliotrace.operators.skew import lookup_exploded, lookup_join
from foliotrace.sources.workspace import Materializer, materialize, scratch_tables

ANCHOR_BYTES = 64
MAX_RARE_OCCURRENCES = 64
REGION_BITS = 11
# Width of the range of anchor offsets that may share a group, for each successive split of a skewed group.
BAND_WIDTHS = (16, 1)
N_SHARDS = 4
MERGE_BYTES = 96 << 10
PIECE_BATCH_BYTES = 2 << 20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_group_pieces: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences
    in the original input are removed. ``max_group_pieces`` controls the merge size and does not affect the result.

    Returns ``n_bytes``, ``n_removed``, the maximal removed byte ``spans`` and the ``kept`` bytes, which may be cut
    mid-character. Null texts are treated as empty. Duplicate rows count as repeats of each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "repeats") as checkpoint:
        pieces = _find_candidate_pieces(texts, min_bytes, checkpoint).withColumn(
            "copies", lit(1)
        )
        repeats = _find_repeated_spans(
            pieces, min_bytes, max_group_pieces, BAND_WIDTHS, checkpoint
        ).groupBy("row_key")
        doc_spans = repeats.agg(
            collect_set(span(col("start"), col("end"))).alias("spans")
        )
        spans = materialize(
            doc_spans.withColumn("spans", merge_spans(col("spans"))), "repeats"
        )

    with_spans = texts.join(spans, "row_key", "left").withColumn(
        "spans", coalesce_array("spans")
    )
    deduped = map_batches(
        with_spans,
        _remove_spans,
        extend_schema(with_spans, ["row_key", "spans"], "kept BINARY"),
    )
    n_removed = total_span_length(col("spans"))
    return with_doc_id(
        deduped,
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        "spans",
        "kept",
    )


def _find_candidate_pieces(
    texts: DataFrame, window: int, checkpoint: Materializer
) -> DataFrame:
    """Return the pieces of text whose windows may be repeated. Each candidate window is in exactly one piece.

    For pieces with a frequent anchor, ``lead`` is the anchor's byte offset in the piece; otherwise it is null.
    """

    def find_anchors(batch: list[bytes]) -> Columns:
        bounds = sizes_to_bounds([len(text) for text in batch])
        byte_values = np.frombuffer(b"".join(batch), np.uint8).astype(np.uint64)
        anchors = winnow(
            byte_values, bounds, min(ANCHOR_BYTES, (window + 2) // 3), window
        )
        base = bounds[anchors.owner]
        runs = to_struct_array(
            anchor=anchors.hashes,
            first=anchors.first - base,
            last=anchors.last - base,
            at=anchors.position - base,
        )
        return [
            to_list_array(
                runs, np.searchsorted(anchors.owner, np.arange(len(batch) + 1))
            )
        ]

    anchored = map_texts(
        texts,
        find_anchors,
        "runs ARRAY<STRUCT<anchor: BIGINT, first: INT, last: INT, at: INT>>",
        32 << 10,
    )
    with scratch_tables(texts.sparkSession, "anchors") as checkpoint_temp:
        runs = checkpoint_temp(anchored).select("row_key", inline("runs"))
        region = shiftleft(xxhash64("row_key"), 31 - REGION_BITS) + shiftright(
            "at", REGION_BITS
        )
        counts = (
            runs.groupBy("anchor")
            .agg(count("*").alias("n"), F.min(region).alias("region"))
            .filter("n > 1")
        )
        repeated_anchors = counts.select(
            "anchor",
            when(col("n") <= MAX_RARE_OCCURRENCES, col("region")).alias("region"),
        )
        anchor_offset = when(
            col("region").isNull(), col("at") - col("first")
        ).otherwise(-1)
        route = struct(
            "first",
            "last",
            coalesce("region", "anchor").alias("group"),
            anchor_offset.alias("lead"),
        )
        runs_by_doc = lookup_exploded(runs, repeated_anchors, ["anchor"]).groupBy(
            "row_key"
        )
        routed = texts.join(
            checkpoint_temp(
                runs_by_doc.agg(sort_array(collect_set(route)).alias("routes"))
            ),
            "row_key",
        )
        schema = extend_schema(
            routed, ["row_key"], "offset INT, group BIGINT, lead INT, piece BINARY"
        )
        return checkpoint(
            _with_digest(
                map_batches(
                    routed, lambda batches: _extract_pieces(batches, window), schema
                )
            )
        )


def _with_digest(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("digest", unhex(sha2("piece", 256)))


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Extract a piece for each run of windows, merging adjacent runs assigned to the same region."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        row = batch["routes"].value_parent_indices().to_numpy()
        first, last, group, anchor_offset = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        is_piece_start = run_starts(row) | run_starts(group) | (anchor_offset >= 0)
        is_piece_start[1:] |= first[1:] != last[:-1]
        row, start, group, anchor_offset = (
            values[is_piece_start] for values in (row, first, group, anchor_offset)
        )
        end = last[np.roll(is_piece_start, -1)] + window - 1
        for a, b in chunk_by_size(end - start, PIECE_BATCH_BYTES):
            pieces = [
                texts[i][s:e]
                for i, s, e in zip(
                    row[a:b].tolist(), start[a:b].tolist(), end[a:b].tolist()
                )
            ]
            nullable_offsets = pa.array(anchor_offset[a:b], mask=anchor_offset[a:b] < 0)
            yield [
                batch["row_key"].take(row[a:b]),
                start[a:b],
                group[a:b],
                nullable_offsets,
                pieces,
            ]


def _find_repeated_spans(
    pieces: DataFrame,
    window: int,
    max_pieces: int,
    band_widths: Sequence[int],
    checkpoint: Materializer,
) -> DataFrame:
    """Return one row per piece and repeated span, with ``start`` and ``end`` shifted by the piece's ``offset``.

    If a frequent anchor's group has more than ``max_pieces`` distinct pieces, they are split and processed recursively.
    """
    distinct = checkpoint(
        pieces.groupBy("group", "lead", "digest", "piece").agg(
            F.sum("copies").alias("copies")
        )
    )
    group_sizes = distinct.filter(col("lead").isNotNull()).groupBy("group").count()
    skewed = (
        checkpoint(group_sizes.filter(col("count") > max_pieces).select("group"))
        if band_widths
        else None
    )
    if skewed is None or skewed.isEmpty():
        spans = _merge_groups(distinct, window)
    else:
        skewed = broadcast_if_small(skewed)
        splits = checkpoint(
            _widen_anchors(
                distinct.join(skewed, "group", "left_semi"),
                window,
                min(band_widths[0], window),
            )
        )
        split_spans = _find_repeated_spans(
            splits, window, max_pieces, band_widths[1:], checkpoint
        ).select("whole", "start", "end")
        spans = _merge_groups(
            distinct.join(skewed, "group", "left_anti"), window
        ).union(split_spans)
    shifted_bounds = {bound: col("offset") + col(bound) for bound in ("start", "end")}
    return lookup_join(pieces, spans, ["digest"]).withColumns(shifted_bounds)


def _widen_anchors(pieces: DataFrame, window: int, band_width: int) -> DataFrame:
    """Bucket windows by anchor offset into bands of ``band_width``, and regroup by the bytes each band's windows share.

    Identical windows have the same anchor offset, so they stay together. At width 1 a group holds only identical windows.
    """

    def slice_piece(start: Column, length: Column) -> Column:
        return substring("piece", start + 1, length)

    anchor_offset = col("lead")
    min_offset = col("lead") - (F.length("piece") - window)
    band = col("band")
    high = least(anchor_offset, band + band_width - 1)
    low = greatest(min_offset, band)
    banded = pieces.withColumn(
        "band",
        explode(
            sequence(
                min_offset - min_offset % band_width, anchor_offset, lit(band_width)
            )
        ),
    )
    return _with_digest(
        banded.select(
            col("digest").alias("whole"),
            "copies",
            (anchor_offset - high).alias("offset"),
            xxhash64(
                slice_piece(anchor_offset - band, lit(window - band_width + 1))
            ).alias("group"),
            high.alias("lead"),
            slice_piece(anchor_offset - high, high - low + window).alias("piece"),
        )
    )


def _merge_groups(distinct_pieces: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans of each distinct piece, with offsets relative to the piece."""

    def find_spans(batch: pa.RecordBatch) -> Columns:
        # Spread similar pieces across shards, so that few suffixes within a shard share a long prefix.
        shards = [
            np.arange(shard_id, len(batch), N_SHARDS)
            for shard_id in range(min(N_SHARDS, len(batch)))
        ]
        strings = [batch["piece"].take(rows).to_pylist() for rows in shards]
        rows = np.concatenate(shards)
        is_repeat_start = find_repeat_starts(
            strings, batch["copies"].to_numpy()[rows], window
        )
        run_bounds = np.flatnonzero(np.diff(is_repeat_start, prepend=False))
        piece_bounds = sizes_to_bounds(
            [len(string) + 1 for shard in strings for string in shard]
        )
        piece_ids = np.searchsorted(piece_bounds, run_bounds[::2], side="right") - 1
        first = run_bounds[::2] - piece_bounds[piece_ids]
        last = run_bounds[1::2] - piece_bounds[piece_ids]
        return [batch["digest"].take(rows[piece_ids]), first, last + window - 1]

    return map_groups(
        distinct_pieces,
        "group",
        find_spans,
        "digest BINARY, start INT, end INT",
        MERGE_BYTES,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(byte_span[bound] for byte_span in spans for bound in ("start", "end")),
            len(text),
        ]
        return b"".join(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )

    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield [
            batch["row_key"],
            batch["spans"],
            list(map(strip_spans, texts, batch["spans"].to_pylist())),
        ]
