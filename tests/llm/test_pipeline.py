"""Test the pipeline on a synthetic corpus that exercises every stage."""

import hashlib

import pytest

import corpus_pipeline
from foliotrace.sources.workspace import materialize
from tests.llm.support import documents, edited, generate_text
from tests.support import assert_rows, make_df, to_sorted_tuples

EXTRA_COLUMNS_DDL = ", lang STRING, source STRING, n_chars BIGINT"
BENCHMARK_ITEM = generate_text("item", 30)
# Fake credential, used only for testing.
TEXT_WITH_SECRET = (
    f'{generate_text("leak", 40)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
)
MASKED_TEXT = f'{generate_text("leak", 40)} token = "[SECRET]"'
CLEAN_ROWS = [(n, generate_text(n, 80), "aa") for n in range(20)] + [
    (n, generate_text(n, 80, "xy zq wh".split()), "bb") for n in (20, 21)
]
CLEAN_ROWS += [
    (None, generate_text("no id", 80), None),
    (22, generate_text("long", 30_000), "aa"),
]
NO_LANGUAGE_ROWS = [(30, None, "aa"), (31, "", None), (32, "1234 5678", "aa")]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (40, CLEAN_ROWS[1][1], "aa"),
    (41, edited(CLEAN_ROWS[2][1], 41, 1), "aa"),
]
CONTAMINATED_ROWS = [(50, f"{generate_text(50, 60)} {BENCHMARK_ITEM}", "aa")]
ROWS = [
    *CLEAN_ROWS,
    (60, TEXT_WITH_SECRET, "aa"),
    *CONTAMINATED_ROWS,
    *DUPLICATE_ROWS,
    *NO_LANGUAGE_ROWS,
]


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, folder):
    docs_df = input_df = documents(spark, ROWS, EXTRA_COLUMNS_DDL)
    final_rows = [*CLEAN_ROWS, (60, MASKED_TEXT, "aa")]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, [ROWS[:-3], ROWS[:-6], ROWS[:-7], final_rows]
    ):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df, expected, "doc_id", "text", "lang")
    assert to_sorted_tuples(docs_df.filter("doc_id = 60"), "n_chars") == [
        (len(MASKED_TEXT),)
    ]
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in final_rows
    ]
    assert_rows(
        corpus_pipeline.tokenize(spark, docs_df, folder),
        digests,
        "doc_id",
        "decoded_sha256",
    )


def test_empty_input(spark, folder):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result_df.isEmpty()
    )
