"""Test context-tree weighting against an exact-arithmetic reference, and the unigram baseline against token counts."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from foliotrace.llm import context_tree, unigram
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, to_sorted_tuples


def to_bit_events(text, depth):
    """Yield ``(bit prefix, context with the latest byte first, bit)`` for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def weighted_probability(events, depth):
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return estimate
    return (
        estimate
        + math.prod(
            weighted_probability(child_events, depth - 1)
            for child_events in children.values()
        )
    ) / 2


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 20)])
def test_code_lengths_match_reference(spark, depth, broadcast_keys):
    rows = [
        (0, "abab abba"),
        (2, "bébé a b"),
        (2, "bébé a b"),
        (4, None),
        (6, generate_text(0, 6)),
    ]
    rows += [(1, "abab"), (3, "Zebra 🙂"), (5, ""), (None, "a b a")]
    events_by_prefix = defaultdict(list)
    for _, text in rows[:5]:
        for prefix, context, bit in to_bit_events(text, depth):
            events_by_prefix[prefix].append((context, bit))

    @cache
    def compute_code_length(prefix, context, bit):
        joint_probability = weighted_probability(
            [*events_by_prefix[prefix], (context, bit)], depth
        )
        return -math.log2(
            joint_probability / weighted_probability(events_by_prefix[prefix], depth)
        )

    scores_df = context_tree.score(
        documents(spark, rows),
        col("doc_id") % 2 == 0,
        depth,
        broadcast_keys=broadcast_keys,
    )
    code_lengths = [
        (
            doc_id,
            len((text or "").encode()),
            sum(compute_code_length(*event) for event in to_bit_events(text, depth)),
        )
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            code_bits,
            code_bits / (n_bytes + 1),
            -code_bits * math.log10(2),
        )
        for doc_id, n_bytes, code_bits in code_lengths
    ]
    assert_rows(
        scores_df,
        expected,
        "doc_id",
        "n_bytes",
        "code_bits",
        "bits_per_byte",
        "log10_probability",
    )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    text = generate_text("held out", 300)
    # Shuffle the characters to create synthetic low-quality text.
    rows = EDGE_CASE_ROWS + [
        (1, text),
        (2, "".join(random.Random(0).sample(text, len(text)))),
        (3, text.replace("b", "B")),
    ]
    scores_df = context_tree.score(
        documents(spark, rows), col("doc_id") > 3, fold_case=True
    )
    rates = to_sorted_tuples(scores_df, "doc_id", "bits_per_byte")
    assert len(rates) == len(rows) and all(0 < rate < math.inf for _, rate in rates)
    assert (
        dict(rates)[3] == pytest.approx(dict(rates)[1])
        and dict(rates)[1] < 2 < 6 < dict(rates)[2]
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    assert_rows(
        context_tree.score(documents(spark, [(1, "abc")]), lit(False)),
        [(32.0,)],
        "code_bits",
    )


@pytest.mark.parametrize("broadcast_keys", [50, 100_000])
def test_unigram_counts_and_scores_match_reference(spark, broadcast_keys):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 50).title()) for n in range(30)]
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if doc_id is not None and doc_id % 2 == 0
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        for tokens in tokenized_docs
    ]
    expected = [
        (doc_id, len(tokens), sum(token in counts for token in tokens), total, score)
        for (doc_id, _), tokens, score in zip(rows, tokenized_docs, scores)
    ]
    scores_df = unigram.score(
        documents(spark, rows), col("doc_id") % 2 == 0, broadcast_keys
    )
    assert_rows(
        scores_df,
        expected,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "log10_probability",
    )


@pytest.mark.parametrize("model", [context_tree, unigram])
def test_empty_input(spark, model):
    assert model.score(documents(spark, []), lit(True)).isEmpty()
