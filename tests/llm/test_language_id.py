"""Test language identification on held-out documents in synthetic languages."""

import numpy as np
import pytest

from foliotrace.llm import language_id, queries
from foliotrace.llm.language_id import Training
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_rows, to_sorted_tuples

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ba de sch ung ei ck rö tz lo".split(),
    "cc": "ри ко ст ва ны же".split(),
    "dd": "ki mu wh ough ea th so".split(),
}
LABELLED = [
    (n, generate_text(n, 80, LANGUAGES[lang]), lang)
    for n, lang in enumerate([*LANGUAGES] * 60 + ["aa"] * 300)
]
TRAINING_CONFIG = Training(max_examples=200, steps=4_000, bucket_bits=14)


def make_labelled_df(spark, rows):
    return documents(spark, rows, ", lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(
        make_labelled_df(
            spark, [*LABELLED, (1, None, "zz"), (2, "123", "zz"), (3, "abc", None)]
        ),
        TRAINING_CONFIG,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = to_sorted_tuples(
        predictions_df.join(queries.read_corpus_table(spark, sample_dir), "doc_id"),
        "lang",
        "lang_pred",
        "rejected",
    )
    assert len(rows) > 250
    assert (
        np.mean(
            [lang == predicted and not rejected for lang, predicted, rejected in rows]
        )
        > 0.98
    )


def test_model_is_independent_of_row_order(spark, model):
    retrained_model = language_id.fit(
        make_labelled_df(spark, LABELLED[::-1]).repartition(5), TRAINING_CONFIG
    )
    assert retrained_model.languages == model.languages == tuple(LANGUAGES)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_single_word_scores_are_calibrated(spark, model):
    rows = [
        (n, generate_text(f"word {n}", 1, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 250)
    ]
    predictions = to_sorted_tuples(
        language_id.identify_languages(make_labelled_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )
    is_correct = np.array(
        [predicted == rows[n][2] for n, predicted, _, _ in predictions]
    )
    scores = np.array([row[2] for row in predictions])
    is_rejected = np.array([row[3] for row in predictions])
    assert abs(scores.mean() - is_correct.mean()) < 0.1
    assert (
        is_correct[~is_rejected].mean() > 0.9 and is_correct[is_rejected].mean() < 0.75
    )


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, model):
    mostly_bb_text = (
        f"{generate_text(0, 2_000)} {generate_text(0, 30_000, LANGUAGES['bb'])}"
    )
    rows = [
        (1, mostly_bb_text, "aa"),
        (2, "これは日本語の文章です" * 20, "aa"),
        (3, "12 + 3", "aa"),
        (None, None, None),
    ]
    docs_df = make_labelled_df(spark, rows)
    assert to_sorted_tuples(
        language_id.identify_languages(docs_df, model).filter("doc_id = 1"), "lang_pred"
    ) == [("bb",)]
    accepted_df = language_id.drop_rejected(docs_df, model)
    assert accepted_df.columns == docs_df.columns and to_sorted_tuples(
        accepted_df, "doc_id"
    ) == [(1,)]


def test_edge_case_rows(spark, model):
    predictions = to_sorted_tuples(
        language_id.identify_languages(documents(spark, EDGE_CASE_ROWS), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert [doc_id for doc_id, lang, _ in predictions if lang == "und"] == [
        None,
        9001,
        9002,
        9003,
    ]
    assert len({row for row in predictions if row[0] == 9005}) == 1


def test_empty_or_single_language_training_set(spark):
    docs_df = make_labelled_df(spark, [(1, "abc", "aa"), (2, "", "aa")])
    empty_model = language_id.fit(docs_df.limit(0))
    assert language_id.identify_languages(docs_df.limit(0), empty_model).isEmpty()
    columns = ("lang_pred", "score", "rejected")
    assert_rows(
        language_id.identify_languages(docs_df, empty_model),
        [("und", 0.0, False), ("und", 0.0, True)],
        *columns,
    )
    single_language_df = language_id.identify_languages(
        docs_df, language_id.fit(docs_df, TRAINING_CONFIG)
    )
    assert_rows(single_language_df, [("aa", 1.0, False), ("und", 0.0, True)], *columns)
