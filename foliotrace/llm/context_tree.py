"""Document scoring with context-tree weighting (CTW; Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision uses a separate tree, selected by the byte's
earlier bits, whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node's weighted probability is the
mean of its Krichevsky-Trofimov (KT) estimate and the product over its children, so a prediction mixes all depths,
weighted by how well each fits the training text.

These probabilities depend only on (context, byte) n-gram counts. Spark counts the n-grams and weights the
subtrees below the last two context bytes in parallel. The top two levels are computed on the driver from a table
of at most 65,536 rows. This yields a code length per n-gram, which is then summed per document.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, log2, shiftright

from foliotrace.llm.batches import Columns, to_list_array, map_groups
from foliotrace.llm.corpus_counts import MAX_BROADCAST_KEYS, count_keys, sum_values
from foliotrace.llm.documents import select_keyed_texts, with_doc_id
from foliotrace.llm.hashing import (
    LEADING_BYTE_MASKS,
    sizes_to_bounds,
    sliding_uint64_view,
    run_starts,
)
from foliotrace.sources.workspace import Materializer, materialize, scratch_tables

# This byte never occurs in UTF-8. It serves as the end-of-text marker and pads the context before a text starts.
BOUNDARY = b"\xff"
BITS = 8
SPLIT_DEPTH = 2
MAX_DEPTH = 6
BUNDLE_BYTES = 1 << 20


class Mixture(NamedTuple):
    """Partial CTW mixture over a range of tree levels, per n-gram (rows) and bit (columns).

    The bit's probability is ``own + passed_on * (prediction of the deeper levels)``. Summing ``evidence`` over the
    n-grams of a top-level node gives that node's log weighted probability.
    """

    own: np.ndarray
    passed_on: np.ndarray
    evidence: np.ndarray


def score(
    docs: DataFrame,
    train: Column,
    depth: int = 4,
    fold_case: bool = False,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each document in full with a model trained on the rows where ``train`` is true; null counts as false.

    The model is fixed during scoring, so identical texts get identical scores. ``fold_case`` lower-cases A-Z first.
    A task holds the distinct n-grams of one two-byte context, at most ``256 ** (depth - 1)`` for any corpus.

    Returns ``n_bytes``, ``code_bits`` for the UTF-8 bytes plus one end marker, ``bits_per_byte`` over both, and
    ``log10_probability``. A null or empty text costs only the end marker. Without training text a byte costs 8 bits.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SPLIT_DEPTH} and {MAX_DEPTH}.")
    texts = select_keyed_texts(docs, coalesce(train, lit(False)).alias("train"))
    extract_keys = partial(_extract_gram_keys, depth=depth, fold_case=fold_case)
    code_bits = col("code_bits")
    with scratch_tables(docs.sparkSession, "context-tree") as store:
        code_lengths = store(
            _compute_code_lengths(count_keys(texts, extract_keys), depth, store)
        )
        result = with_doc_id(
            sum_values(
                texts, extract_keys, code_lengths, ["code_bits"], store, broadcast_keys
            ),
            (col("n_keys") - 1).alias("n_bytes"),
            code_bits,
            (code_bits / col("n_keys")).alias("bits_per_byte"),
            (-code_bits * math.log10(2)).alias("log10_probability"),
        )
        return materialize(result, "context-tree")


def _extract_gram_keys(
    texts: list[bytes], depth: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram key per byte and end marker, along with the bounds of each text.

    A key packs the context, with its most recent byte highest, above the predicted byte.
    """
    data = (BOUNDARY * depth).join([b"", *texts, bytes(8)])
    data = data.lower() if fold_case else data
    sizes = np.array([len(text) + 1 for text in texts])
    is_gram = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack((sizes, 0 * sizes + depth - 1)).ravel(),
    )
    keys = sliding_uint64_view(data)[: len(is_gram)] & LEADING_BYTE_MASKS[depth]
    keys <<= np.uint64(8)
    keys |= np.frombuffer(data, np.uint8, len(is_gram), depth)
    return keys.view(np.int64)[is_gram], sizes_to_bounds(sizes)


def _compute_code_lengths(
    counts: DataFrame, depth: int, store: Materializer
) -> DataFrame:
    """Compute the code length (``code_bits``) of every n-gram."""

    def mix_subtrees(batch: pa.RecordBatch) -> Columns:
        grams = batch.sort_by("key")
        mixture = _mix_levels(
            grams["key"].to_numpy(),
            grams["count"].to_numpy(),
            None,
            depth - SPLIT_DEPTH + 1,
        )
        return [
            grams["key"],
            grams["seen"],
            grams["count"],
            _to_per_bit_lists(mixture.own),
            _to_per_bit_lists(mixture.evidence),
        ]

    by_subtree = counts.withColumn(
        "subtree", shiftright("key", 8 * (depth - SPLIT_DEPTH + 1))
    )
    schema = "key BIGINT, seen BIGINT, count BIGINT, deep ARRAY<DOUBLE>, evidence ARRAY<DOUBLE>"
    weighted = store(
        map_groups(by_subtree, "subtree", mix_subtrees, schema, BUNDLE_BYTES)
    )
    weighted = weighted.withColumn(
        "pair", shiftright("key", 8 * depth) * 256 + col("key") % 256
    )

    evidence = array(*(F.sum(col("evidence")[bit]) for bit in range(BITS))).alias(
        "evidence"
    )
    pairs = (
        weighted.groupBy("pair")
        .agg(F.sum("count").alias("count"), evidence)
        .toArrow()
        .sort_by("pair")
    )
    subtree_evidence = (
        pairs["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, BITS)
    )
    top = _mix_levels(
        pairs["pair"].to_numpy(),
        pairs["count"].to_numpy(),
        subtree_evidence,
        SPLIT_DEPTH,
    )
    coefficients = pa.table(
        {
            "pair": pairs["pair"],
            "own": _to_per_bit_lists(top.own),
            "passed_on": _to_per_bit_lists(top.passed_on),
        }
    )

    bit_probs = (
        col("own")[bit] + col("passed_on")[bit] * col("deep")[bit]
        for bit in range(BITS)
    )
    joined = weighted.join(
        broadcast(counts.sparkSession.createDataFrame(coefficients)), "pair"
    )
    return joined.select(
        "key", "seen", (-reduce(add, map(log2, bit_probs))).alias("code_bits")
    )


def _to_per_bit_lists(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), np.arange(0, values.size + 1, BITS))


def _mix_levels(
    keys: np.ndarray, counts: np.ndarray, evidence: np.ndarray | None, n_levels: int
) -> Mixture:
    """Mix ``n_levels`` tree levels bottom-up, starting at the contexts of ``keys`` (sorted ascending).

    If ``evidence`` is None, those contexts are leaves.
    """
    mixture = Mixture(*(np.empty((len(keys), BITS)) for _ in Mixture._fields))
    for bit in range(BITS):
        tree_ids = ((keys & 255) >> (BITS - bit)).astype(np.uint8)
        order = np.argsort(tree_ids, kind="stable")
        is_tree_start = run_starts(tree_ids[order])
        context = keys[order] >> 8
        count = counts[order]
        is_one = (keys[order] >> (BITS - 1 - bit)) & 1
        child_evidence = None if evidence is None else evidence[order, bit]
        partial_prob = np.zeros(len(keys))
        residual_weight = np.ones(len(keys))
        for level in range(n_levels):
            is_node_start = is_tree_start | run_starts(context >> 8 * level)
            node_ids = np.cumsum(is_node_start) - 1
            total = np.bincount(node_ids, count)
            ones = np.bincount(node_ids, count * is_one)
            log_kt = _log_kt_estimate(total - ones, ones)
            log_split = (
                np.full(len(log_kt), -np.inf)
                if child_evidence is None
                else np.bincount(node_ids, child_evidence)
            )
            log_weighted = (
                log_kt
                if child_evidence is None
                else np.logaddexp(log_kt, log_split) - math.log(2)
            )
            kt_weight = np.exp(-np.logaddexp(0, log_split - log_kt))[node_ids]
            kt_prob = (
                np.where(is_one, ones[node_ids], (total - ones)[node_ids]) + 0.5
            ) / (total[node_ids] + 1)
            partial_prob = kt_weight * kt_prob + (1 - kt_weight) * partial_prob
            residual_weight = (1 - kt_weight) * residual_weight
            child_evidence = log_weighted[node_ids] * is_node_start
        for field, values in zip(
            mixture, (partial_prob, residual_weight, child_evidence)
        ):
            field[order, bit] = values
    return mixture


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a binary sequence with the given counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
