"""Detection of benchmark contamination in training documents, using winnowing.

For both documents and benchmark items, the minimum k-gram hash of every word window is kept as a fingerprint,
along with its surrounding words. The two sides are joined on fingerprint, and each candidate match is extended
left and right by comparing the actual words. Identical windows always share a fingerprint, so there are no false
negatives, and the word comparison rules out false positives from hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    split,
    transform,
)

from foliotrace.functions.columns import coalesce_array
from foliotrace.llm.batches import Columns, to_list_array, map_texts, to_struct_array
from foliotrace.llm.documents import drop_rows, select_keyed_texts, with_doc_id
from foliotrace.llm.hashing import (
    ALPHANUMERIC_ALPHABET,
    WindowMinima,
    Words,
    split_words,
    winnow,
)
from foliotrace.llm.spans import total_span_length, merge_spans, span
from foliotrace.operators.skew import lookup_exploded
from foliotrace.sources.workspace import materialize

FILTER_WORDS = 1 << 20
FINGERPRINT_SCHEMA = "n_words BIGINT, prints ARRAY<STRUCT<fingerprint: BIGINT, width: INT, position: INT, lead: INT, context: STRING>>"

FingerprintFilter = Callable[[Words, WindowMinima, int], np.ndarray]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each item is split into
    sliding windows of ``window`` words; a shorter item forms one window, and an item without words forms none.
    A document word is a hit if it falls within an occurrence of a window. ``gram`` only affects performance.

    Returns ``n_words``, ``n_hit``, the sorted ``item_ids`` of matching items, the ``spans`` of hits, and
    ``contaminated``: there is at least one hit, and hits make up at least ``min_percent`` percent of the words.
    Items that share an id are listed once. An item with a null id produces hits but is not listed. A null or empty
    document is never contaminated, and duplicate rows get identical results.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window.")
    item_fingerprints = _fingerprint_benchmark(benchmark, window, gram)
    widths = item_fingerprints.select("width").distinct().toArrow()[
        "width"
    ].to_pylist() or [window]
    fingerprinted = materialize(
        _compute_fingerprints(
            select_keyed_texts(docs),
            widths,
            gram,
            _build_bloom_filter(item_fingerprints),
        ),
        "fingerprints",
    )

    doc_fingerprints = fingerprinted.select("row_key", inline("prints"))
    candidates = lookup_exploded(
        doc_fingerprints, item_fingerprints, ["fingerprint", "width"]
    )
    hits_by_doc = _extend_matches(candidates, window).groupBy("row_key")
    matches = hits_by_doc.agg(
        collect_set("hit").alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matches = matches.withColumn("spans", merge_spans(col("spans")))

    overlap = fingerprinted.join(matches, "row_key", "left").withColumns(
        {
            "spans": coalesce_array("spans"),
            "item_ids": coalesce_array("item_ids"),
            "n_hit": total_span_length(coalesce_array("spans")),
        }
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return with_doc_id(
        overlap,
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        benchmark_overlap(docs, benchmark, **options)
        .filter("contaminated")
        .select("row_key")
    )
    return drop_rows(docs, materialize(contaminated_keys, "contaminated"))


def _compute_fingerprints(
    df: DataFrame,
    widths: Sequence[int],
    gram: int,
    fingerprint_filter: FingerprintFilter,
) -> DataFrame:
    """Winnow each text once per window width, keeping the fingerprints that pass ``fingerprint_filter``.

    ``position`` is the fingerprint's word offset. Its ``context`` covers every window that can contain it, and
    starts ``lead`` words earlier.
    """

    def fingerprint_batch(texts: list[bytes]) -> Columns:
        words = split_words(texts, ALPHANUMERIC_ALPHABET)
        text_ids_by_width, fingerprints = [], []
        for width in widths:
            k = min(gram, width)
            minima = winnow(words.hashes, words.bounds, k, width)
            mask = fingerprint_filter(words, minima, width)
            text_ids = minima.owner[mask]
            positions = minima.position[mask]
            first = np.maximum(positions - (width - k), words.bounds[text_ids])
            last = np.minimum(positions + width, words.bounds[text_ids + 1]) - 1
            contexts = [
                words.data[start:end]
                for start, end in zip(
                    words.starts[first].tolist(), words.ends[last].tolist()
                )
            ]
            text_ids_by_width.append(text_ids)
            fingerprints.append(
                to_struct_array(
                    fingerprint=minima.hashes[mask],
                    width=np.full(len(text_ids), width),
                    position=positions - words.bounds[text_ids],
                    lead=positions - first,
                    # Latin-1 maps each byte to one character, so even invalid UTF-8 is compared byte for byte.
                    context=pa.array(
                        [context.decode("latin-1") for context in contexts], pa.string()
                    ),
                )
            )
        text_ids = np.concatenate(text_ids_by_width)
        order = np.argsort(text_ids, kind="stable")
        bounds = np.searchsorted(text_ids[order], np.arange(len(texts) + 1))
        return [
            np.diff(words.bounds),
            to_list_array(pa.concat_arrays(fingerprints).take(order), bounds),
        ]

    return map_texts(df, fingerprint_batch, FINGERPRINT_SCHEMA)


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def matches_item_width(
        words: Words, minima: WindowMinima, width: int
    ) -> np.ndarray:
        return np.minimum(np.diff(words.bounds), window)[minima.owner] == width

    items = benchmark.select("item_id", "text").filter(col("text").isNotNull())
    exploded = _compute_fingerprints(
        items, range(1, window + 1), gram, matches_item_width
    ).select("item_id", inline("prints"))
    item_fingerprints = exploded.select(
        "item_id",
        "fingerprint",
        "width",
        col("lead").alias("item_lead"),
        _split_context("context").alias("item_words"),
    )
    return materialize(item_fingerprints.distinct(), "benchmark")


def _build_bloom_filter(item_fingerprints: DataFrame) -> FingerprintFilter:
    """Build and broadcast a Bloom filter of the benchmark fingerprints to avoid shuffling uncontaminated text.

    The filter has a fixed size of ``FILTER_WORDS`` 64-bit words (8 MB), regardless of benchmark size.
    """
    word_index = shiftright("fingerprint", 6).bitwiseAND(FILTER_WORDS - 1).alias("word")
    nonzero_words = (
        item_fingerprints.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, INT(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_bc = item_fingerprints.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(words: Words, minima: WindowMinima, width: int) -> np.ndarray:
        return (
            (
                bitset_bc.value[(minima.hashes >> 6) & (FILTER_WORDS - 1)]
                >> (minima.hashes & 63)
            )
            & 1
        ).astype(bool)

    return might_contain


def _split_context(col_name: str) -> Column:
    return split(col_name, " +")


def _extend_matches(candidates: DataFrame, window: int) -> DataFrame:
    """Extend each fingerprint match into a run of matching words, and keep the runs that cover a full window."""

    def match_length(offsets: range) -> Column:
        def matches_at(offset: Column) -> Column:
            doc_word = get("words", col("lead") + offset)
            item_word = get("item_words", col("item_lead") + offset)
            return coalesce(doc_word == item_word, lit(False))

        return (
            array_position(transform(lit(list(offsets)), matches_at), False) - 1
        ).cast("int")

    runs = candidates.withColumn("words", _split_context("context")).withColumns(
        {
            "behind": match_length(range(-1, -window - 1, -1)),
            "ahead": match_length(range(window + 1)),
        }
    )
    hit = span(col("position") - col("behind"), col("position") + col("ahead"))
    return runs.filter(col("behind") + col("ahead") >= col("width")).select(
        "row_key", "item_id", hit.alias("hit")
    )
