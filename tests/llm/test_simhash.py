"""Test SimHash fingerprints against a Python reference, and the hash table search against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, struct

from foliotrace.llm import simhash
from tests.llm.support import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import assert_rows, executed_plan, make_df, to_sorted_tuples

SPARK_SEED = 42


def to_signed_int64(value):
    return value - (1 << 64) if value >> 63 else value


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_simhash(text, shingle_words=1):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    terms = {b" ".join(words[start : start + shingle_words]) for start in starts}
    weights = {
        xxhash.xxh64_intdigest(term, SPARK_SEED): min(len(term.decode()), 8)
        for term in terms
    }
    bit_sums = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weights.items()
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)
    ), sum(weights.values())


def generate_nearby_fingerprints(rng, centre, count, max_flips):
    flips = (rng.sample(range(64), rng.randint(3, max_flips)) for _ in range(count))
    return [to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips]


def make_fingerprints_df(spark, rows, id_type="BIGINT"):
    fingerprints_df = make_df(spark, f"doc_id {id_type}, fingerprint BIGINT", rows)
    return fingerprints_df.withColumns({"weight": lit(1), "row_key": struct("doc_id")})


def max_operator_row_count(df):
    def iter_row_counts(node):
        for name in ("numOutputRows", "pythonNumRowsReceived"):
            if node.metrics().contains(name):
                yield node.metrics().apply(name).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_edge_case_fingerprints_match_reference(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "a b c d e f"),
        (2, "spam and eggs " * 40 + generate_text(2, 50)),
    ]
    result_df = simhash.fingerprints(documents(spark, rows))
    assert_rows(
        result_df,
        [(doc_id, *reference_simhash(text)) for doc_id, text in rows],
        "doc_id",
        "fingerprint",
        "weight",
    )
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_shingle_fingerprints_match_reference(spark):
    result_df = simhash.fingerprints(documents(spark, EDGE_CASE_ROWS), shingle_words=5)
    assert_rows(
        result_df,
        [(doc_id, *reference_simhash(text, 5)) for doc_id, text in EDGE_CASE_ROWS],
        "doc_id",
        "fingerprint",
        "weight",
    )


def test_matches_near_duplicates_but_not_unrelated_texts(spark):
    def to_shingles(text):
        words = text.split()
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    texts = [generate_text(n, 300) for n in range(100)]
    edited_texts = [edited(text, n, 8) for n, text in enumerate(texts)]
    for left, right in zip(map(to_shingles, texts), map(to_shingles, edited_texts)):
        assert 0.75 <= len(left & right) / len(left | right) < 0.9
    result_df = simhash.near_documents(
        simhash.fingerprints(documents(spark, list(enumerate(texts + edited_texts))))
    )
    rows = to_sorted_tuples(result_df, "doc_id", "n_near", "first_near_id")
    assert sum(first_near_id == doc_id - 100 for doc_id, _, first_near_id in rows) >= 90
    assert all(
        n_near <= 1 and first_near_id % 100 == doc_id % 100
        for doc_id, n_near, first_near_id in rows
    )


def test_small_edits_flip_few_bits(spark):
    text = generate_text("text", 2_000)
    rows = [(0, text), (1, edited(text, 1, 1)), (2, generate_text("other", 2_000))]
    original_hash, edited_hash, unrelated_hash = (
        row[1]
        for row in to_sorted_tuples(
            simhash.fingerprints(documents(spark, rows)), "doc_id", "fingerprint"
        )
    )
    assert (
        hamming_distance(original_hash, edited_hash) <= 4
        and hamming_distance(original_hash, unrelated_hash) > 20
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(3, 6), (5, 7), (0, 1), (1, 64), (10, None)]
)
def test_search_finds_all_neighbours_within_radius(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    max_flips = max(4, radius - 1)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(200)
    ]
    values = [rng.choice(centres) ^ mask for mask in flip_masks]
    rows = [(n, to_signed_int64(value), 1) for n, value in enumerate(values)] + [
        (200, 0, 0),
        (201, 0, 0),
        (202, 0, 1),
    ]
    fingerprints_df = make_df(
        spark, "doc_id BIGINT, fingerprint BIGINT, weight BIGINT", rows
    )
    fingerprints_df = fingerprints_df.withColumn("row_key", struct("doc_id"))

    distinct_values = sorted({value for _, value, weight in rows if weight})
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(distinct_values, 2)
        if hamming_distance(a, b) <= radius
    ]
    assert_rows(simhash.near_pairs(fingerprints_df, radius, blocks, tile_size=8), pairs)

    def make_expected_row(doc_id, fingerprint, weight):
        neighbour_ids = [
            n
            for n, other, other_weight in rows
            if weight
            and other_weight
            and hamming_distance(fingerprint, other) <= radius
        ] or [doc_id]
        return doc_id, len(neighbour_ids) - 1, min(neighbour_ids)

    result_df = simhash.near_documents(fingerprints_df, radius, blocks, tile_size=8)
    assert_rows(
        result_df,
        [make_expected_row(*row) for row in rows],
        "doc_id",
        "n_near",
        "first_near_id",
    )


@pytest.mark.parametrize("search", [simhash.near_pairs, simhash.near_documents])
def test_fingerprint_comparison_uses_whole_stage_codegen(spark, search):
    result_df = search(
        simhash.fingerprints(
            documents(
                spark, [(n, edited(generate_text(0, 300), n, 2)) for n in range(5)]
            )
        )
    )
    comparisons = [
        line for line in executed_plan(result_df).splitlines() if "bit_count" in line
    ]
    assert comparisons and all(
        "*(" in line and "lambda" not in line for line in comparisons
    )


@pytest.mark.parametrize("search", [simhash.near_pairs, simhash.near_documents])
def test_search_runs_without_python_workers(spark, search):
    cluster = generate_nearby_fingerprints(random.Random(0), 0, 800, 12)
    plan = executed_plan(search(make_fingerprints_df(spark, enumerate(cluster))))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    comparisons = [line for line in plan.splitlines() if "bit_count" in line]
    assert len(comparisons) > 1 and all(
        "*(" in line and "lambda" not in line for line in comparisons
    )


@pytest.mark.parametrize(
    ("most_flips", "tile_size"),
    [(None, simhash.TILE_SIZE), (12, simhash.TILE_SIZE), (5, 16)],
)
def test_intermediate_row_count_scales_linearly(spark, most_flips, tile_size):
    def measure_peak_row_count(count):
        rng = random.Random(count)
        random_values = [to_signed_int64(rng.getrandbits(64)) for _ in range(count)]
        values = (
            generate_nearby_fingerprints(rng, rng.getrandbits(64), count, most_flips)
            if most_flips
            else random_values
        )
        return max_operator_row_count(
            simhash.near_documents(
                make_fingerprints_df(spark, enumerate(values)), tile_size=tile_size
            )
        )

    assert measure_peak_row_count(3_000) <= 5.5 * measure_peak_row_count(600)


def test_random_fingerprints_have_low_bucket_collision_probability():
    assert (
        sum(
            0.5 ** hamming_distance(mask, 0)
            for mask in simhash.table_masks(simhash.RADIUS)
        )
        < 1 / 700
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 5, 6, 10, 12, 20, 63])
def test_at_least_one_table_mask_excludes_all_differing_bits(radius):
    rng = random.Random(radius)
    masks = simhash.table_masks(radius)
    for _ in range(5_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("id_type", "as_id", "tile_size"),
    [("BIGINT", int, simhash.TILE_SIZE), ("STRING", str, 40)],
)
def test_finds_all_neighbours_in_overlapping_clusters(spark, id_type, as_id, tile_size):
    rng = random.Random(tile_size)
    values = [
        value
        for centre in (0, 0xFF, 2**64 - 1)
        for value in generate_nearby_fingerprints(rng, centre, 200, 12)
    ]
    values += generate_nearby_fingerprints(rng, 0, 300, 4) + values[::7] + [0, -1]
    rows = [
        (as_id(2**60 + rng.randrange(2_000)) if n % 5 else None, value)
        for n, value in enumerate(values)
    ]
    fingerprints_df = make_fingerprints_df(spark, rows, id_type)

    def make_expected_row(doc_id, fingerprint):
        neighbour_ids = [
            n
            for n, other in rows
            if hamming_distance(fingerprint, other) <= simhash.RADIUS
        ]
        return (
            doc_id,
            fingerprint,
            len(neighbour_ids) - 1,
            min((n for n in neighbour_ids if n is not None), default=None),
        )

    result_df = simhash.near_documents(fingerprints_df, tile_size=tile_size)
    assert_rows(
        result_df,
        [make_expected_row(*row) for row in rows],
        "doc_id",
        "fingerprint",
        "n_near",
        "first_near_id",
    )
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(values)), 2)
    )
    assert_rows(
        simhash.near_pairs(fingerprints_df, tile_size=tile_size),
        [pair for pair in pairs if pair[2] <= simhash.RADIUS],
    )


def test_finds_all_neighbours_in_large_unclustered_buckets(spark):
    rng = random.Random(0)
    rows = list(enumerate(rng.getrandbits(32) for _ in range(400)))

    def make_expected_row(doc_id, fingerprint):
        neighbour_ids = [
            n
            for n, other in rows
            if hamming_distance(fingerprint, other) <= simhash.RADIUS
        ]
        return doc_id, len(neighbour_ids) - 1, min(neighbour_ids)

    result_df = simhash.near_documents(make_fingerprints_df(spark, rows), tile_size=100)
    assert_rows(
        result_df,
        [make_expected_row(*row) for row in rows],
        "doc_id",
        "n_near",
        "first_near_id",
    )


def test_empty_input(spark):
    assert simhash.near_documents(simhash.fingerprints(documents(spark, []))).isEmpty()
