"""Tests that the backtracking encoder matches tiktoken and that decoding restores the input."""

import struct
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrace.llm import byte_bpe
from foliotrace.llm.queries import BYTE_VOCABULARY
from foliotrace.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, documents, load_sample_rows
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def encoder(path):
    return byte_bpe.BacktrackingEncoder(
        byte_bpe.parse_ranks(read_vocabulary(path)), byte_bpe.SPLIT_PATTERN
    )


@pytest.fixture(scope="module")
def expected(encoder):
    return build_reference_encoder(encoder.ranks)


def build_reference_encoder(ranks):
    mergeable = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    encoding = tiktoken.Encoding(
        "own",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=mergeable,
        special_tokens={},
    )
    return encoding.encode_ordinary


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(text=st.text() | st.text("aeth n'sé.-\n0", max_size=60))
def test_encode_matches_tiktoken(encoder, expected, text):
    assert encoder.encode([text])[0].tolist() == expected(text)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=30),
)
def test_encode_handles_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    token_ids, _ = byte_bpe.BacktrackingEncoder(ranks, byte_bpe.SPLIT_PATTERN).encode(
        [text]
    )
    assert token_ids.tolist() == build_reference_encoder(ranks)(text)


def test_encodes_long_pretoken_in_linear_time(encoder):
    def time_encode(text):
        start_time = time.thread_time()
        encoder.encode([text])
        return time.thread_time() - start_time

    assert time_encode("ab" * 200_000) < 40 * time_encode("ab" * 20_000) + 1


@pytest.mark.parametrize("form", [list, packed])
def test_round_trips_sample_and_edge_case_rows(spark, data_root, path, expected, form):
    rows = load_sample_rows(data_root) + EDGE_CASE_ROWS
    result_df = byte_bpe.encode(
        documents(spark, rows), path, packed=form is packed, round_trip=True
    )
    reference_rows = [
        (doc_id, expected(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    expected_rows = [
        (doc_id, len(ids), form(ids), text) for doc_id, ids, text in reference_rows
    ]
    for decoded_df in (result_df, byte_bpe.decode(result_df.drop("decoded"), path)):
        assert_rows(
            decoded_df, expected_rows, "doc_id", "n_tokens", "token_ids", "decoded"
        )


def test_decode_handles_null_and_empty_input_and_rejects_unknown_ids(spark, path):
    schema = "token_ids ARRAY<INT>, decoded STRING"
    assert_rows(
        byte_bpe.decode(make_df(spark, schema, [(None, "old")]), path), [(None, b"")]
    )
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, []), path), path).isEmpty()
    with pytest.raises(Exception, match="out of bounds"):
        byte_bpe.decode(make_df(spark, schema, [([10**6],)]), path).collect()
