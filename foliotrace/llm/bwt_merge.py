"""Compute and merge Burrows-Wheeler transforms (BWTs) of string shards within a single task.

Suffixes are sorted only within a shard. The merge reads only the BWTs: it iteratively refines the interleave,
which defines the merged row order (Holt and McMillan, 2014), and derives the longest common prefix (LCP) array
from the blocks of rows that remain tied after each pass (Egidi and Manzini, 2017). This implementation doubles
the sorted prefix length on each pass instead of adding one symbol, so depth 256 takes eight passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foliotrace.llm.hashing import sizes_to_bounds, run_starts

END = 0


class Shard(NamedTuple):
    """A shard's BWT and suffix array: ``bwt[i]`` precedes the ``i``-th smallest suffix, which starts at ``places[i]``.

    Symbols are byte values plus one. Each string is terminated by ``END``, and terminators sort in string order.
    """

    bwt: np.ndarray
    places: np.ndarray


class MergeResult(NamedTuple):
    """The merged order and LCP array. ``interleave`` holds indices into the concatenated shards, in merged order.

    ``common[i]`` is the length of the longest common prefix of merged rows ``i - 1`` and ``i``.
    """

    interleave: np.ndarray
    common: np.ndarray


def transform(strings: Sequence[bytes]) -> Shard:
    """Build a shard's BWT and suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    ends = sizes_to_bounds([len(string) + 1 for string in strings])[1:] - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[ends] = END
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))

    symbol_bits = (len(ends) + 256).bit_length()
    depth, keys = 63 // symbol_bits, rank.copy()
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys[:-offset] |= rank[offset:]
    suffix_array = np.arange(len(rank))
    tied = np.arange(len(rank))
    while len(tied):
        order = np.argsort(keys)
        suffixes = suffix_array.take(tied).take(order)
        is_block_start = run_starts(keys.take(order))
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_block_start)
        still_tied = np.flatnonzero(
            ~(is_block_start & np.append(is_block_start[1:], True))
        )
        tied = tied.take(still_tied)
        suffixes = suffixes.take(still_tied)
        keys = rank.take(suffixes) << 32 | rank.take(suffixes + depth)
        depth = 2 * depth
    return Shard(symbols[suffix_array - 1], suffix_array)


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergeResult:
    """Merge the BWT rows in order of their first ``depth`` symbols. LCP values are also capped at ``depth``."""
    block_ids, successors = _first_symbols_and_successors(bwts)
    passes = []
    for _ in range(depth.bit_length()):
        passes.append((block_ids, successors))
        # Each shard's rows are already sorted by these keys, so the stable sort only has to merge a few runs.
        keys = np.left_shift(block_ids, 32, dtype=np.int64) | block_ids.take(successors)
        interleave = np.argsort(keys, kind="stable")
        is_block_start = run_starts(keys.take(interleave))
        block_ids = np.empty_like(block_ids)
        block_ids[interleave] = np.cumsum(is_block_start, dtype=block_ids.dtype)
        successors = successors.take(successors)

    # Compute LCPs at block boundaries by binary lifting: advance both rows by the depth of each pass that tied them.
    starts = np.flatnonzero(is_block_start)[1:]
    left = interleave.take(starts - 1)
    right = interleave.take(starts)
    lengths = np.zeros(len(starts), np.int32)
    for power, (block_ids, successors) in reversed(list(enumerate(passes))):
        tied = np.flatnonzero(block_ids.take(left) == block_ids.take(right))
        left[tied], right[tied] = successors.take(left.take(tied)), successors.take(
            right.take(tied)
        )
        lengths[tied] += 1 << power
    lcp = np.full(len(interleave), depth, np.int32)
    lcp[:1], lcp[starts] = 0, np.minimum(lengths, depth)
    return MergeResult(interleave, lcp)


def _first_symbols_and_successors(
    bwts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first-symbol rank and the row of the suffix one symbol later. Terminators get unique ranks."""
    first_symbols, shard_successors = [], []
    for offset, bwt in zip(sizes_to_bounds([len(bwt) for bwt in bwts]), bwts):
        # Inverse LF mapping: the k-th row starting with a symbol maps to that symbol's k-th occurrence in the BWT.
        inverse_lf = np.argsort(bwt, kind="stable")
        first_symbols.append(bwt.take(inverse_lf))
        shard_successors.append(offset + inverse_lf)
    ranks = np.concatenate(first_symbols).astype(np.int32)
    successors = np.concatenate(shard_successors)
    ends = np.flatnonzero(ranks == END)
    ranks += len(ends)
    ranks[ends], successors[ends] = np.arange(len(ends)), ends
    return ranks, successors


def find_repeat_starts(
    shards: Sequence[Sequence[bytes]], counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions that start a repeated ``length``-byte substring, weighting strings by ``counts``.

    Positions index into the concatenated strings, with one extra position for each terminator.
    """
    transformed = [transform(strings) for strings in shards]
    merged = merge([shard.bwt for shard in transformed], length)
    offsets = sizes_to_bounds([len(shard.bwt) for shard in transformed])
    suffix_array = np.concatenate(
        [offset + shard.places for offset, shard in zip(offsets, transformed)]
    )
    suffix_array = suffix_array.take(merged.interleave)

    sizes = np.array([len(string) + 1 for strings in shards for string in strings])
    n_windows = np.maximum(sizes - length, 0)
    string_weights = np.column_stack(
        (np.minimum(counts, 2), np.zeros_like(counts))
    ).astype(np.int32)
    position_weights = np.repeat(
        string_weights.ravel(), np.column_stack((n_windows, sizes - n_windows)).ravel()
    )
    interval_starts = np.flatnonzero(merged.common < length)
    occurrences = np.add.reduceat(position_weights.take(suffix_array), interval_starts)
    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(suffix_array))
    )
    return is_repeated
