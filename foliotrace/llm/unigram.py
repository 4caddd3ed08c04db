"""A smoothed unigram model, used as a baseline for language model scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from foliotrace.functions.columns import coalesce_zero
from foliotrace.llm.corpus_counts import MAX_BROADCAST_KEYS, count_keys, sum_values
from foliotrace.llm.documents import select_keyed_texts, with_doc_id
from foliotrace.llm.hashing import NON_WHITESPACE_ALPHABET, split_words
from foliotrace.sources.workspace import materialize, scratch_tables

END_KEY = 0


def score(
    docs: DataFrame, is_train: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score every document using token counts from the rows where ``is_train`` is true (null is treated as false).

    Texts are split on ASCII whitespace, with A-Z lower-cased and words identified by 62-bit hashes, and an end
    token is appended. A null or empty text has only the end token. With N training tokens, V of them distinct,
    a token seen c times has probability (c + 0.5) / (N + 0.5 * (V + 1)).

    Returns ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and ``log10_probability``.
    """
    texts = select_keyed_texts(docs, coalesce(is_train, lit(False)).alias("train"))
    count = col("count")
    with scratch_tables(docs.sparkSession, "unigram") as store:
        counts = store(count_keys(texts, _tokenize))
        train_tokens, vocab_size = counts.agg(
            coalesce_zero(F.sum(count)), count_if(count > 0)
        ).first()
        probability = (count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        token_scores = counts.withColumns(
            {
                "known": (count > 0).cast("double"),
                "log10_probability": log10(probability),
            }
        )
        doc_scores = sum_values(
            texts,
            _tokenize,
            token_scores,
            ["known", "log10_probability"],
            store,
            broadcast_keys,
        )
        result = with_doc_id(
            doc_scores,
            col("n_keys").alias("n_tokens"),
            col("known").cast("long").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            "log10_probability",
        )
        return materialize(result, "unigram")


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NON_WHITESPACE_ALPHABET)
    keys = np.maximum(words.hashes >> 2, END_KEY + 1).view(np.int64)
    return np.insert(keys, words.bounds[1:], END_KEY), words.bounds + np.arange(
        len(words.bounds)
    )
