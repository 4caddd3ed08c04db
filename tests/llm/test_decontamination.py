"""Tests that winnowing-based decontamination matches a brute-force n-gram search."""

import random
import re

import pytest

from foliotrace.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, load_sample_rows
from tests.support import assert_rows, make_df, to_sorted_tuples

ITEM_SCHEMA = "item_id BIGINT, text STRING"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_overlap_matches_brute_force_on_sample_and_edge_case_rows(spark, data_root):
    passage = generate_text("passage", 30).split()
    items = load_sample_rows(data_root, "benchmark", ("item_id", "text")) + [
        (100, " ".join(passage)),
        (100, " ".join(passage)),
        (101, " ".join(passage[5:20])),
        (102, "One"),
        (103, "three SHORT words"),
        (None, generate_text("twice", 20)),
        (104, None),
        (105, "?!"),
    ]
    rows = load_sample_rows(data_root) + EDGE_CASE_ROWS
    rows += [
        (1000 + n, f"{generate_text(n, 9)} {', '.join(passage[3 : 3 + n])}")
        for n in (12, 13, 14, 27)
    ]
    rows += [
        (1100, "Three, short. Words three short"),
        (1101, " ".join(passage[:7])),
        (1102, " ".join(passage[7:14])),
    ]
    expected = list(brute_force(rows, items))
    assert sum(row[-1] for row in expected) > 6
    assert_rows(
        benchmark_overlap(documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)),
        expected,
        *COLUMNS,
    )


@pytest.mark.parametrize("gram", [1, 4])
def test_repetitive_text_with_tied_hashes(spark, gram):
    rng = random.Random(gram)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)
    ] + [(60, "a " * 50)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(6, 14)))) for n in range(12)
    ] + [(12, "a " * 20)]
    overlap_df = benchmark_overlap(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), window=9, gram=gram
    )
    assert_rows(overlap_df, brute_force(rows, items, 9), *COLUMNS)


def test_exactly_five_percent_overlap_is_contaminated(spark):
    item = generate_text("item", 13)
    docs = documents(
        spark,
        [(n, f"{item} {generate_text(n, n - 13)}") for n in (260, 261)]
        + [(None, item), (None, None)],
    )
    clean_df = drop_contaminated(docs, make_df(spark, ITEM_SCHEMA, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df.selectExpr("doc_id", "text IS NULL")) == [
        (None, True),
        (261, False),
    ]


def test_empty_tables(spark):
    assert benchmark_overlap(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a b")])
    ).isEmpty()
    overlap_df = benchmark_overlap(
        documents(spark, [(1, "a b")]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert_rows(overlap_df, [(1, 2, 0, [], False)], *COLUMNS)
