"""Test token store round trips against the tokenizers library."""

import struct
import zlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliotrace.llm import piece_cache, queries, token_store
from foliotrace.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, load_sample_rows
from tests.support import assert_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def serializers(path):
    return [
        token_store.TokenIdSerializer(read_vocabulary(path).decode(), 2, by_word)
        for by_word in (True, False)
    ]


def reference_token_ids(path, rows, end_id):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("aAΣ's,\x00 ~\t\n\x0b\x1c\x85́ <|>1."),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(serializers, texts):
    per_word_output, full_text_output = (
        serializer.serialize([text.encode() for text in texts])
        for serializer in serializers
    )
    assert per_word_output == full_text_output


def test_per_word_tokenization_handles_added_tokens_long_words_and_full_cache(
    serializers, monkeypatch
):
    monkeypatch.setattr(piece_cache, "MAX_REMEMBERED_IDS", 20)
    # The last text is intentionally invalid UTF-8.
    texts = [
        b"a<|endoftext|>b",
        b"<|ENDOFTEXT|>",
        *(b"ab" * 11 + b"c" * n for n in range(6)),
        b"a\xff a \xc3 \xa9.",
    ]
    texts.insert(0, "J\u030c".encode())
    for _ in range(3):
        assert serializers[0].serialize(texts) == serializers[1].serialize(texts)


def test_per_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        token_store.TokenIdSerializer(
            read_vocabulary(vocabulary_path("byte_bpe_50k.json")).decode(),
            2,
            by_word=True,
        )


def test_round_trip_query_reports_offsets_and_checksums(spark, data_root, path):
    rows = sorted(load_sample_rows(data_root))
    tokenized_docs = reference_token_ids(path, rows, queries.END_ID)
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, _), token_ids, start in zip(
            rows, tokenized_docs, accumulate(map(len, tokenized_docs), initial=0)
        )
    ]
    assert_rows(
        queries.token_store_round_trip(spark, str(data_root / "sf0.001")), expected
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.WORD_VOCABULARY, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, tmp_path, name, end_id
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 20)) for n in range(40)]
    path = vocabulary_path(name)
    options = {"by_word": name == queries.WORD_VOCABULARY, "shard_bytes": 200}
    assert (
        token_store.write_tokens(
            documents(spark, rows), str(tmp_path), path, end_id, **options
        ).count()
        > 3
    )
    actual = to_sorted_tuples(
        token_store.read_tokens(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )
    expected = [
        (doc_id, token_ids)
        for (doc_id, _), token_ids in zip(rows, reference_token_ids(path, rows, end_id))
    ]
    assert sorted((row[1:] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[0] for row in actual] == [
        *accumulate((len(row[2]) for row in actual), initial=0)
    ][:-1]
    subset_df = token_store.read_tokens(
        spark, str(tmp_path), doc_ids=[0, 17, 9005, 12345]
    )
    assert to_sorted_tuples(subset_df, "start", "doc_id", "token_ids") == [
        row for row in actual if row[1] in (0, 17, 9005)
    ]


def test_compression_dictionary_shrinks_short_documents_and_is_validated_on_read(
    spark, tmp_path, path
):
    docs_df = documents(
        spark,
        [(n, f"{generate_text(n % 7, 30)} {generate_text(n, 5)}") for n in range(600)],
    )
    sizes = []
    for sample_docs in (0, 600):
        output_dir = tmp_path / str(sample_docs)
        token_store.write_tokens(
            docs_df,
            str(output_dir),
            path,
            2,
            sample_docs=sample_docs,
            dictionary_bytes=4_096,
        )
        sizes.append(sum(file.stat().st_size for file in output_dir.glob("*.tokens")))
    assert sizes[1] < sizes[0] / 2
    # Overwrite the dictionary to trigger a validation error on read.
    next(output_dir.glob("*.zdict")).write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="not the one"):
        token_store.read_tokens(spark, str(output_dir)).collect()


def test_empty_input(spark, tmp_path, path):
    assert token_store.write_tokens(
        documents(spark, []), str(tmp_path), path, 2
    ).isEmpty()
    assert token_store.read_tokens(spark, str(tmp_path)).isEmpty()
