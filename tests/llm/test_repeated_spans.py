"""Test the BWT merge against a naive suffix sort, and span removal against brute-force sliding-window counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrace.llm import bwt_merge
from foliotrace.llm.repeated_spans import remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows

COLUMNS = ("doc_id", "n_bytes", "n_removed", "spans", "kept")
byte_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes)


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(text), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=3), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms = [bwt_merge.transform(shard) for shard in shards]
    all_suffixes = []
    for shard, transform in zip(shards, transforms):
        suffixes = [
            string[start:] for string in shard for start in range(len(string) + 1)
        ]
        all_suffixes += [suffixes[position] for position in transform.places]
        assert all_suffixes[-len(suffixes) :] == sorted(suffixes)
    merged = bwt_merge.merge([transform.bwt for transform in transforms], depth)
    prefixes = [all_suffixes[index][:depth] for index in merged.interleave]
    assert prefixes == sorted(suffix[:depth] for suffix in all_suffixes)
    assert merged.common.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_duplicate_strings_count_as_occurrences():
    is_repeat_start = bwt_merge.find_repeat_starts(
        [[b"abcd", b"xy"], [b"wxyz", b"bcde"]], np.array([1, 5, 2, 1]), 3
    )
    assert np.flatnonzero(is_repeat_start).tolist() == [1, 8, 9, 13]


def test_matches_brute_force_on_sample_synthetic_and_edge_case_rows(spark, data_root):
    passage = generate_text("passage", 60)
    base_text = generate_text("base", 400)
    digits = "".join(random.Random(0).choices("012", k=600))
    rows = load_sample_rows(data_root) + EDGE_CASE_ROWS
    rows += [
        (1000 + n, f"{generate_text(n, n % 40)} {passage} {generate_text(-n - 1, 30)}")
        for n in range(150)
    ]
    rows += [(1200 + n, edited(base_text, n, 6)) for n in range(5)]
    rows += [
        (1300, f"<{digits[:199]}>"),
        (1301, f"[{digits[:199]}]"),
        (1302, digits[200:400]),
        (1303, digits[199:401]),
    ]
    rows += [
        (1304, digits[400:500]),
        (1305, digits[500:]),
        (1306, digits[400:]),
        (1307, f"{generate_text(7, 50)}!" * 2),
    ]
    result_df = remove_repeats(documents(spark, rows), max_group_pieces=10)
    assert_rows(result_df, brute_force(rows, 200), *COLUMNS)


@pytest.mark.parametrize(("window", "max_group_pieces"), [(12, 1_000), (30, 3)])
def test_matches_brute_force_on_binary_alphabet(spark, window, max_group_pieces):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", [window // 6, 2], k=rng.randint(0, 300))))
        for n in range(window * 3)
    ]
    result_df = remove_repeats(
        documents(spark, rows + [(-1, "ab" * 300)]), window, max_group_pieces
    )
    assert_rows(result_df, brute_force(rows + [(-1, "ab" * 300)], window), *COLUMNS)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
