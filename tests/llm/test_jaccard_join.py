"""Test the prefix-tree Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrace.llm import jaccard_join
from foliotrace.llm.components import roots
from foliotrace.llm.jaccard_join import drop_near_duplicates, near_duplicates
from foliotrace.llm.prefix_tree import (
    Block,
    ProbeBitmaps,
    build_trie,
    find_similar_sets,
)
from foliotrace.sources.workspace import scratch_tables
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_rows, make_df, to_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
token_sets = st.lists(
    st.sets(st.sampled_from(range(0, 400, 40)), min_size=1), min_size=1, max_size=12
)


def brute_force(rows, threshold=Fraction(3, 4), shingle_words=5):
    def to_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = [to_shingles(text) for _, text in rows]
    labels, link_counts = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == labels[index] and row[0] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(
            member_ids, default=None
        ), link_counts[index]


def crowd(seed, size, n_words=120):
    """Generate distinct near-duplicates, each with two words replaced. Each replacement also occurs in other texts."""
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    edits = rng.sample(list(combinations(range(0, n_words, 3), 2)), size)
    return [
        " ".join("changed" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]


def make_block(sets):
    return Block(
        [np.array(sorted(tokens)) for tokens in sets],
        np.array([len(tokens) for tokens in sets]),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    token_sets,
    st.none() | token_sets,
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_trie_finds_similar_pairs_by_first_common_token(
    indexed_sets, probe_sets, threshold
):
    prefix_tokens = sorted(set().union(*indexed_sets))[::2]
    actual = find_similar_sets(
        make_block(indexed_sets),
        probe_sets and make_block(probe_sets),
        np.array(prefix_tokens),
        threshold,
    )
    expected = [
        (i, j)
        for i, left in enumerate(indexed_sets)
        for j, right in enumerate(probe_sets or indexed_sets[:i])
        if len(left & right) >= threshold * len(left | right)
        and min(left & right) in prefix_tokens
    ]
    assert sorted((i, j) for i, matches in actual for j in matches) == expected


def test_shared_prefix_is_visited_once_and_subtree_is_pruned(monkeypatch):
    indexed_block = make_block([{*range(100), 1000 + n} for n in range(50)])
    root = build_trie(indexed_block)
    assert len(root.label) == 100 and len(root.children) == 50
    visited_labels = []
    original_meet = ProbeBitmaps.meet
    monkeypatch.setattr(
        ProbeBitmaps,
        "meet",
        lambda self, candidates, label: visited_labels.append(label)
        or original_meet(self, candidates, label),
    )
    assert not list(
        find_similar_sets(
            indexed_block,
            make_block([set(range(50, 150))]),
            np.arange(100),
            Fraction(3, 4),
        )
    )
    assert len(visited_labels) == 1


def test_matches_brute_force_on_sample_synthetic_and_edge_case_rows(spark, data_root):
    base_text = generate_text("base", 120)
    chain_words = generate_text("drift", 200).split()
    rows = (
        load_sample_rows(data_root)
        + EDGE_CASE_ROWS
        + [(None, base_text), (1000, base_text.replace("ba", "BA").replace(" ", "\n "))]
    )
    rows += [(1100 + n, edited(base_text, n, n % 5)) for n in range(60)]
    rows += [(1200 + n, f"{generate_text('template', 50)} page{n}") for n in range(20)]
    rows += [
        (1300 + n, f"{generate_text('loose', 44)} {generate_text(n, 10)}")
        for n in range(5)
    ]
    rows += [
        (1400 + 7 * n % 12, " ".join(chain_words[8 * n : 8 * n + 70]))
        for n in range(12)
    ]
    rows += [
        (1500, "a b c d e f g"),
        (1501, "a b c d e f g h"),
        (1502, "a b c d e f"),
        (1503, "ONE"),
        (1504, "a b"),
    ]
    assert_rows(
        near_duplicates(documents(spark, rows), block_sets=8),
        brute_force(rows),
        *COLUMNS,
    )


def test_dense_overlaps_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 14)))) for n in range(150)
    ]
    result_df = near_duplicates(
        documents(spark, rows), threshold=0.55, shingle_words=2, block_sets=16
    )
    assert_rows(result_df, brute_force(rows, Fraction(55, 100), 2), *COLUMNS)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text("text", 80)
    other_text = generate_text("other", 80)
    rows = [
        (None, text),
        (5, edited(text, 5, 1)),
        (7, text),
        (8, other_text),
        (8, other_text),
        (9, ""),
        (10, ""),
        (7, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df, [rows[1], rows[3], *rows[5:]], "doc_id", "text")


def test_skipping_connected_nodes_preserves_components(spark):
    """Cover two clusters that share a passage, a chain of overlapping texts extending from one, and random matches."""
    rng = random.Random(2)
    passage = generate_text("passage", 60)
    chain_words = f"{generate_text('a', 120)} {generate_text('on', 200)}".split()
    texts = [f"{passage} {text}" for text in (*crowd("a", 60), *crowd("b", 40))]
    texts += [
        f"{passage} {' '.join(chain_words[start : start + 120])}"
        for start in range(40, 200, 40)
    ]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(200)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in brute_force(rows, Fraction(55, 100), 2)
    }
    deduped_df = drop_near_duplicates(
        documents(spark, rows), threshold=0.55, shingle_words=2, block_sets=4
    )
    assert_rows(deduped_df, expected_ids, "doc_id")


def test_deduplicates_large_cluster_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    def spy_tiles(assignments_df, nodes, original_tiles=jaccard_join._tiles):
        pass_stats.append(
            (
                *assignments_df.selectExpr("count(*)", "sum(n_blocks)").first(),
                original_tiles(assignments_df, nodes).count(),
            )
        )
        return original_tiles(assignments_df, nodes)

    pass_stats = []
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    deduped_df = drop_near_duplicates(
        documents(spark, list(enumerate(crowd("crowd", 700)))), block_sets=16
    )
    assert to_sorted_tuples(deduped_df, "doc_id") == [(0,)]
    (n_assignments, n_all_pairs_rows, _), n_tile_rows = pass_stats[0], sum(
        count for _, _, count in pass_stats
    )
    assert n_tile_rows < 2.5 * n_assignments and n_tile_rows < n_all_pairs_rows / 5


def test_empty_input_and_invalid_threshold(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(documents(spark, []), threshold=0)


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = make_df(
        spark,
        "a BIGINT, b BIGINT",
        [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60)],
    )
    with scratch_tables(spark, "test") as store:
        assert to_sorted_tuples(roots(edges_df, store)) == [
            *((node, 0) for node in range(1, 40)),
            (51, 50),
        ]
