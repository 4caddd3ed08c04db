"""Tests that the NumPy array helpers match plain Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrace.llm.batches import chunk_by_size
from foliotrace.llm.hashing import (
    ALPHANUMERIC_ALPHABET,
    sizes_to_bounds,
    gram_hashes,
    split_words,
    winnow,
)

examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(
    st.lists(st.text("aB1 .é\x00", max_size=40).map(str.encode), min_size=1, max_size=5)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    result = split_words(texts, ALPHANUMERIC_ALPHABET)
    words = [result.data[start:end] for start, end in zip(result.starts, result.ends)]
    expected = [re.findall(rb"[a-z0-9\x80-\xff]+", text.lower()) for text in texts]
    assert [words[a:b] for a, b in zip(result.bounds, result.bounds[1:])] == expected
    assert (
        len(set(words))
        == len(set(result.hashes))
        == len(set(zip(words, result.hashes)))
    )


@examples
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4),
    st.integers(1, 5),
    st.integers(0, 6),
)
def test_winnow_selects_leftmost_minimum_hash_per_window(texts, k, slack):
    units = np.array(sum(texts, []), np.uint64)
    bounds = sizes_to_bounds([len(text) for text in texts])
    fingerprints = winnow(units, bounds, k, k + slack)
    actual = [
        (text_idx, start, pos)
        for text_idx, first, stop, pos, _ in zip(*fingerprints)
        for start in range(first, stop)
    ]
    expected = [
        (
            text_idx,
            start,
            min(
                range(start, start + slack + 1),
                key=lambda pos: gram_hashes(units[pos : pos + k], k)[0] >> 32,
            ),
        )
        for text_idx in range(len(texts))
        for start in range(bounds[text_idx], bounds[text_idx + 1] - k - slack + 1)
    ]
    assert actual == expected


def test_chunks_cover_all_items_and_stay_near_size_limit():
    assert chunk_by_size(np.array([3, 3, 3, 50, 1, 1]), 5) == [
        (0, 2),
        (2, 4),
        (4, 5),
        (5, 6),
    ]
    assert chunk_by_size(np.array([], int), 5) == []
