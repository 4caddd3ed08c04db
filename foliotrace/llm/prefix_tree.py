"""Similarity join of two blocks of sorted token sets using a prefix tree. Runs within a single task.

One block is indexed in a compressed trie. The other block's sets probe it as a batch, each tracking its running
overlap, so a prefix shared by several indexed sets is compared only once. A probe is pruned as soon as the
remaining tokens, in the probe or in the subtree, are too few to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foliotrace.llm.hashing import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    run_starts,
    sorted_unique,
)


class Block(NamedTuple):
    """Sets stored as ascending ``tokens``. Their ``sizes`` include tokens omitted because they have no matches."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


class Node(NamedTuple):
    """A trie node: the tokens on its incoming edge, the sets in its subtree, and the bounds used for pruning."""

    label: np.ndarray
    members: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list


def build_trie(block: Block) -> Node:
    """Build the block's trie and return its root. Each set ends in its own leaf, whose label may be empty."""
    order = np.array(
        sorted(
            range(len(block.sizes)),
            key=lambda i: block.tokens[i].astype(">i8").tobytes(),
        )
    )
    paths = [block.tokens[i] for i in order]
    lengths = np.array([len(path) for path in paths])
    lcp = np.array([_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64)
    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, first, last, depth = stack.pop()
        members = order[first:last]
        subtree_lcp = lcp[first : last - 1]
        end = subtree_lcp.min() if len(subtree_lcp) else lengths[first]
        node = Node(
            paths[first][depth:end],
            members,
            lengths[first:last].max() - end,
            block.sizes[members].min(),
            [],
        )
        siblings.append(node)
        if len(subtree_lcp):
            child_bounds = [
                first,
                *(first + 1 + np.flatnonzero(subtree_lcp == end)).tolist(),
                last,
            ]
            stack.extend(
                (node.children, low, high, end) for low, high in pairwise(child_bounds)
            )
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _to_sparse_bitmap(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending tokens as a sparse bitmap: the indices of the nonzero 64-bit words and their bits."""
    word_starts = np.flatnonzero(run_starts(tokens >> 6))
    return tokens[word_starts] >> 6, np.bitwise_or.reduceat(
        (1 << (tokens & 63)).view(np.uint64), word_starts
    )


def _to_dense_bitmap(tokens: np.ndarray, n_words: int) -> np.ndarray:
    bitmap = np.zeros(n_words, np.uint64)
    words, bits = _to_sparse_bitmap(tokens)
    bitmap[words] = bits
    return bitmap


class ProbeBitmaps:
    """Probe sets stored as bitmap rows, for vectorised intersection with an edge label."""

    def __init__(
        self, tokens: Sequence[np.ndarray], owned_tokens: np.ndarray, n_tokens: int
    ) -> None:
        n_words = n_tokens // 64 + 1
        self.row_bits = 64 * n_words
        self.bounds = sizes_to_bounds([len(token_set) for token_set in tokens])
        self.cells = bounds_to_segment_ids(
            self.bounds
        ) * self.row_bits + np.concatenate(tokens)
        self.rows = _to_dense_bitmap(self.cells, len(tokens) * n_words).reshape(
            len(tokens), n_words
        )
        self.openers = _to_dense_bitmap(owned_tokens, n_words)

    def meet(
        self, active: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each active probe's overlap with the label, and whether this task owns the first shared token."""
        words, bits = _to_sparse_bitmap(label)
        common = self.rows[active[:, None], words] & bits
        first = (common != 0).argmax(axis=1)
        word = common[np.arange(len(active)), first]
        return (
            np.bitwise_count(common).sum(axis=1, dtype=np.int64),
            (word & -word & self.openers[words[first]]) != 0,
        )

    def remaining(self, active: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens greater than ``token`` in each active probe."""
        return self.bounds[active + 1] - np.searchsorted(
            self.cells, active * self.row_bits + token, side="right"
        )


def find_similar_sets(
    build_side: Block,
    probes: Block | None,
    owned_tokens: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(build-side index, probe indices)`` for sets whose Jaccard similarity is at least ``threshold``.

    Only pairs whose first common token is in ``owned_tokens`` are emitted; other tasks handle the rest.
    If ``probes`` is None, the block is self-joined and each pair is emitted once.
    """
    vocabulary = sorted_unique(
        np.concatenate([*build_side.tokens, *(probes.tokens if probes else ())])
    )

    def to_dense_ids(block: Block) -> Block:
        return Block(
            [np.searchsorted(vocabulary, tokens) for tokens in block.tokens],
            block.sizes,
        )

    build_side = to_dense_ids(build_side)
    probe_side = to_dense_ids(probes) if probes else build_side
    bitmaps = ProbeBitmaps(
        probe_side.tokens,
        np.searchsorted(vocabulary, sorted_unique(owned_tokens)),
        len(vocabulary),
    )
    numerator = threshold.numerator
    total = threshold.numerator + threshold.denominator
    stack = [
        (
            build_trie(build_side),
            np.arange(len(probe_side.sizes)),
            np.zeros(len(probe_side.sizes), np.int64),
        )
    ]
    while stack:
        node, active, overlap = stack.pop()
        if probes is None:
            has_lower_index = active < node.members.max()
            active, overlap = active[has_lower_index], overlap[has_lower_index]
        in_scope, max_gain = True, 0
        if len(node.label) and len(active):
            edge_overlap, owns_first_match = bitmaps.meet(active, node.label)
            in_scope, overlap = (overlap > 0) | (
                edge_overlap == 0
            ) | owns_first_match, overlap + edge_overlap
        if node.children:
            n_remaining = bitmaps.remaining(
                active, node.label[-1] if len(node.label) else -1
            )
            max_gain = np.minimum(n_remaining, node.longest_rest)
        is_candidate = in_scope & (
            (overlap + max_gain) * total
            >= numerator * (probe_side.sizes[active] + node.smallest_size)
        )
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active) and node.children:
            stack.extend((child, active, overlap) for child in node.children)
        elif len(active):
            yield node.members[0], active
