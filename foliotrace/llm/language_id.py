"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Subwords are byte n-grams hashed into a fixed number of buckets. The model is trained with stochastic gradient
descent on a bounded sample, then applied to each full text in a map-only stage with no shuffle. Part of the
sample is held out to calibrate the probabilities with length-dependent temperature scaling. A score therefore
estimates the probability that the prediction is correct, and low-confidence texts are rejected (Chow, 1970).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from foliotrace.llm.batches import Columns, map_texts, cache_per_worker
from foliotrace.llm.documents import drop_rows, select_keyed_texts, with_doc_id
from foliotrace.llm.hashing import (
    GOLDEN,
    LEADING_BYTE_MASKS,
    sizes_to_bounds,
    sliding_uint64_view,
    build_translation_table,
)
from foliotrace.operators.skew import top_k
from foliotrace.sources.workspace import materialize

UNDETERMINED = "und"
LETTER_ALPHABET = build_translation_table(rb"[^a-z\x80-\xff]")
SUBWORD_BYTES = (2, 3, 5)
MAX_LANGUAGES = 500
MIN_SNIPPET_BYTES = 4
CALIBRATION_SNIPPETS = 4
CALIBRATION_INTERVAL = 5
MIN_CALIBRATION_ERRORS = 10
SAMPLING_HASH_RANGE = 1 << 30


@dataclass(frozen=True)
class Training:
    """Training configuration. At most ``max_examples`` excerpts of up to ``max_characters`` are collected."""

    max_examples: int = 4_000
    max_characters: int = 2_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 30_000
    learning_rate: float = 0.2
    seed: int = 0


class LanguageModel(NamedTuple):
    """A fitted model. The softmax temperature for a text of ``n`` bytes is ``temperature * sqrt(1 + doubt / n)``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.7


def fit(docs: DataFrame, config: Training = Training()) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, with an equal sampling quota per language.

    Rows with no label or no letters are skipped; if none remain, the model has no languages.
    The result is independent of row order and partitioning.
    """
    sample = _sample_excerpts(docs, config)
    languages = tuple(sorted({lang for lang, _ in sample}))
    examples = [(_normalise_text(text), languages.index(lang)) for lang, text in sample]
    ranks = [
        rank
        for _, group in itertools.groupby(sample, lambda row: row[0])
        for rank, _ in enumerate(group, 1)
    ]
    rng = np.random.default_rng(config.seed)
    train_set = [
        example for example, rank in zip(examples, ranks) if rank % CALIBRATION_INTERVAL
    ]
    calibration_set = [
        example
        for example, rank in zip(examples, ranks)
        if not rank % CALIBRATION_INTERVAL
    ]
    model = _fit_sgd(train_set, languages, config, rng)
    return _calibrate(model, calibration_set, rng) if calibration_set else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang_pred``, its probability ``score`` and ``rejected`` for each document, using only its full text.

    A text is rejected if its score is below the model's threshold. It is still assigned the most likely language,
    with ties broken alphabetically. Null texts and texts with no letters are labelled ``und``, score 0 and are
    rejected. A model with no languages also labels all other texts ``und``, but does not reject them.
    """
    # The output layer is linear, so logits can be precomputed per bucket and then averaged.
    bucket_logits = cache_per_worker(
        docs.sparkSession, np.matmul, model.weights.T, model.embeddings.T
    )
    languages = np.array(model.languages, object)
    temperature = model.temperature
    length_scale = model.doubt

    def predict_batch(texts: list[bytes]) -> Columns:
        if not len(languages):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        normalised = [_normalise_text(text) for text in texts]
        probs = _probabilities(
            _mean_logits(normalised, bucket_logits()),
            _text_lengths(normalised),
            temperature,
            length_scale,
        )
        return [languages[probs.argmax(axis=1)], probs.max(axis=1)]

    texts = select_keyed_texts(docs).withColumn("has_letter", _has_letter())
    scored = map_texts(texts, predict_batch, "likeliest STRING, chance DOUBLE")
    has_letter = col("has_letter")
    is_low_confidence = col("chance") < (model.threshold if model.languages else 0.0)
    return with_doc_id(
        scored,
        when(has_letter, col("likeliest")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, col("chance")).otherwise(0.0).alias("score"),
        (~has_letter | is_low_confidence).alias("rejected"),
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out documents rejected by ``identify_languages``, preserving all columns."""
    return drop_rows(
        docs,
        materialize(
            identify_languages(docs, model).filter("rejected").select("row_key"),
            "rejected",
        ),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, config: Training) -> list[tuple[str, bytes]]:
    """Sample distinct excerpts by text hash, stratified by language."""
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    hashed = labelled.withColumn(
        "draw", pmod(xxhash64("text"), lit(SAMPLING_HASH_RANGE))
    )
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw").alias("texts"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > min(MAX_LANGUAGES, config.max_examples):
        raise ValueError(
            "The column lang has too many different values to be a language label."
        )
    if not len(counts):
        return []
    quota = config.max_examples // len(counts)
    # Prefilter by hash to about twice the quota, which leaves a safety margin while ranking few extra rows.
    cutoffs = [
        lit(value)
        for row in counts.to_pylist()
        for value in (row["lang"], SAMPLING_HASH_RANGE * 2 * quota / row["texts"])
    ]
    n_offsets = greatest(F.length("text") - config.max_characters, lit(0)) + 1
    excerpt = substring(
        "text", (col("draw") % n_offsets + 1).cast("int"), config.max_characters
    ).cast("binary")
    candidates = hashed.filter(col("draw") < create_map(*cutoffs)[col("lang")])
    sampled = top_k(
        candidates.withColumn("text", excerpt).distinct(),
        ["lang"],
        ["draw", "text"],
        quota,
        "place",
    )
    rows = sorted(
        sampled.toArrow().to_pylist(), key=lambda row: (row["lang"], row["place"])
    )
    return [(row["lang"], row["text"]) for row in rows]


def _normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters, replace other ASCII runs with a single space, and pad both ends with a space."""
    return b" %b " % b" ".join(text.translate(LETTER_ALPHABET).split())


def _text_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.array([len(text) for text in texts])


def _hash_subwords(data: bytes, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of the subword at each byte offset, with one row per subword length."""
    subwords = (
        sliding_uint64_view(data + bytes(7)) & LEADING_BYTE_MASKS[SUBWORD_BYTES, None]
    )
    subwords *= np.uint64(GOLDEN)
    subwords >>= np.uint64(65 - n_buckets.bit_length())
    return subwords.view(np.int64)


def _mean_logits(texts: Sequence[bytes], bucket_logits: np.ndarray) -> np.ndarray:
    """Return the mean subword logits of each text, with one column per language."""
    separator = bytes(max(SUBWORD_BYTES))
    lengths = _text_lengths(texts)
    buckets = _hash_subwords(separator.join([*texts, b""]), bucket_logits.shape[1])
    starts = sizes_to_bounds(lengths + len(separator))[:-1]
    bounds = np.column_stack((starts, starts + lengths)).ravel()
    sums = [
        np.add.reduceat(logits.take(buckets).sum(axis=0), bounds)[::2]
        for logits in bucket_logits
    ]
    return np.column_stack(sums) / (len(SUBWORD_BYTES) * lengths[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _probabilities(
    logits: np.ndarray, lengths: np.ndarray, temperature: float, length_scale: float
) -> np.ndarray:
    return _softmax(
        logits / (temperature * np.sqrt(1 + length_scale / lengths))[:, None]
    )


def _sample_snippet(text: bytes, rng: np.random.Generator) -> bytes:
    """Sample a substring of log-uniform length, so the model also sees short, ambiguous texts."""
    if len(text) <= MIN_SNIPPET_BYTES:
        return text
    length = int(MIN_SNIPPET_BYTES * (len(text) / MIN_SNIPPET_BYTES) ** rng.random())
    start = int((len(text) - length + 1) * rng.random())
    return text[start : start + length]


def _fit_sgd(
    examples: list[tuple[bytes, int]],
    languages: tuple[str, ...],
    config: Training,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy with SGD, one snippet per step, decaying the learning rate linearly to zero."""
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    for step in range(config.steps if examples else 0):
        text, label = examples[rng.integers(len(examples))]
        buckets = _hash_subwords(_sample_snippet(text, rng), len(embeddings)).ravel()
        learning_rate = config.learning_rate * (1 - step / config.steps)
        subword_embeddings = embeddings.take(buckets, axis=0)
        hidden = (
            np.full(len(buckets), 1 / len(buckets), np.float32) @ subword_embeddings
        )
        error = _softmax(hidden @ weights)
        error[label] -= 1
        # Apply the full update to each subword, so the step size of the mean is independent of snippet length.
        embeddings[buckets] = subword_embeddings - learning_rate * (weights @ error)
        weights -= learning_rate / config.dimensions * np.outer(hidden, error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list[tuple[bytes, int]], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the temperature parameters to minimise log loss on snippets of the held-out examples.

    With too few misclassifications, this would make the model overconfident, so the temperature stays at 1.
    """
    snippets = [
        _sample_snippet(text, rng) for text, _ in examples * CALIBRATION_SNIPPETS
    ]
    labels = np.array([label for _, label in examples * CALIBRATION_SNIPPETS])
    logits = _mean_logits(snippets, model.weights.T @ model.embeddings.T)
    lengths = _text_lengths(snippets)
    if np.count_nonzero(logits.argmax(axis=1) != labels) < MIN_CALIBRATION_ERRORS:
        return model

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            _probabilities(logits, lengths, *params)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    param_grid = itertools.product(
        np.geomspace(0.25, 4, 17).tolist(), [0.0, *np.geomspace(4, 256, 7).tolist()]
    )
    temperature, length_scale = min(param_grid, key=log_loss)
    return model._replace(temperature=temperature, doubt=length_scale)
