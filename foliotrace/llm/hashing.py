"""Vectorized NumPy tokenization, k-gram hashing and winnowing for batches of texts.

The texts in a batch are concatenated. ``bounds`` arrays hold their offsets: the items of text ``i`` are
``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_translation_table(separator: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps bytes matching ``separator`` to spaces."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


NON_WHITESPACE_ALPHABET = build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_ALPHABET = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and only spaces separate words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class WindowMinima(NamedTuple):
    """Winnowing output: runs of windows ``first:last`` in text ``owner`` that select the k-gram at ``position``."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    position: np.ndarray
    hashes: np.ndarray


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(FIRST_MIXER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(SECOND_MIXER)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return a view whose item ``i`` is ``data[i:i + 8]`` interpreted as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Tokenize the texts into words and compute a 64-bit hash of each word."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]

    # Hash each word in 8-byte chunks, salting each chunk with the number of bytes remaining in the word.
    chunk_bounds = sizes_to_bounds((ends - starts + 7) >> 3)
    word_ids = bounds_to_segment_ids(chunk_bounds)
    offsets = (starts - 8 * chunk_bounds[:-1])[word_ids] + np.arange(
        0, 8 * len(word_ids), 8
    )
    remaining = ends[word_ids] - offsets
    chunks = (
        sliding_uint64_view(data)[offsets]
        & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64)), chunk_bounds[:-1]
    )
    return Words(
        data,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, sizes_to_bounds([len(text) + 1 for text in texts])),
    )


def gram_hashes(tokens: np.ndarray, k: int) -> np.ndarray:
    """Compute a polynomial hash of every k-gram, doubling the hashed width for each binary digit of ``k``."""
    hashes, width = tokens, 1
    for digit in f"{k:b}"[1:]:
        combined = hashes[:-width] * np.uint64(pow(GOLDEN, width, 1 << 64))
        combined += hashes[width:]
        hashes, width = combined, 2 * width
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN) + tokens[width:]
            width = width + 1
    return mix64(hashes)


def winnow(tokens: np.ndarray, bounds: np.ndarray, k: int, window: int) -> WindowMinima:
    """Select the k-gram with the minimum hash, leftmost on ties, in every ``window`` consecutive tokens of a text.

    The selection depends only on the window's contents, so identical windows select the same k-gram regardless of
    position (Schleimer, Wilkerson and Aiken, 2003).
    """
    hashes = gram_hashes(tokens, k)
    minima = hashes & ~LOW_32_BITS_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, window - k + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    run_bounds = sorted_unique(
        np.concatenate((np.flatnonzero(run_starts(minima)), bounds, window_ends))
    )
    text_ids = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
    within_text = run_bounds[:-1] < window_ends[text_ids]
    starts = run_bounds[:-1][within_text]
    ends = run_bounds[1:][within_text]
    positions = (minima[starts] & LOW_32_BITS_MASK).view(np.int64)
    return WindowMinima(
        text_ids[within_text], starts, ends, positions, hashes[positions].view(np.int64)
    )
