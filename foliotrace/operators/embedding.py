"""Embed text as unit vectors, using an offline default or a caller-supplied model."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    size,
    transform,
    when,
    xxhash64,
)

from foliotrace.functions.text import has_words, lower_words, words
from foliotrace.operators.skew import collect_if_small, repartition_across_cores

VECTOR_TYPE = "array<float>"
MAX_MODEL_WORDS = 500_000

# Encodes a batch of texts into one vector per text, all of the same dimension.
Encoder = Callable[[list[str]], Sequence[Sequence[float]]]


@dataclass(frozen=True)
class Embedder:
    """Maps a text column to unit vectors, and text without words to null.

    An index records ``name`` so that it never mixes vectors from different embedders.
    """

    name: str
    embed: Callable[[Column], Column]


def usable(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to rows whose ``embedding`` is a nonzero vector of exactly ``dimension`` finite elements."""
    is_finite = forall("embedding", lambda element: F.abs(element) < math.inf)
    return vectors.filter(
        (size("embedding") == dimension)
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length, non-null vectors to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array.

    If ``valid_mask`` is given, the rows fill the positions where it is true and the other positions are null.
    """
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. An all-zero row has no direction, so it is treated as a row of ones."""
    matrix = np.where(matrix.any(axis=1, keepdims=True), matrix, 1.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _word_hashes(text: Column) -> Column:
    """Return a 64-bit hash of each lowercased word."""
    return transform(lower_words(text), lambda word: xxhash64(word))


def hashing_embedder(dimension: int = 256) -> Embedder:
    """Create an embedder that uses signed feature hashing (Weinberger et al., 2009). It needs no model or fitting.

    Each word's hash determines a vector index and a sign. The cosine similarity of two vectors approximates
    that of the texts' word counts, with an error of about ``1 / sqrt(dimension)``.
    """

    def vectorize(hashes: pa.Array) -> pa.Array:
        valid_mask = pc.list_value_length(hashes).to_numpy() > 0
        texts = hashes.filter(valid_mask)
        flat_hashes = pc.list_flatten(texts).to_numpy()
        flat_indices = (
            pc.list_parent_indices(texts).to_numpy() * dimension
            + flat_hashes % dimension
        )
        sums = np.bincount(
            flat_indices, np.sign(flat_hashes), minlength=len(texts) * dimension
        ).reshape(len(texts), dimension)
        return to_list_array(normalize_rows(sums).astype(np.float32), valid_mask)

    return Embedder(
        f"hashing{dimension}",
        lambda text: arrow_udf(vectorize, VECTOR_TYPE)(_word_hashes(text)),
    )


def word_vector_embedder(word_vectors: DataFrame, dimension: int) -> Embedder:
    """Create an embedder that mean-pools static word vectors, given as ``(word, embedding)`` rows.

    Words are lowercased, and those without a ``usable`` vector are skipped; a text with none left maps to null.
    The model is broadcast, so it is limited to ``MAX_MODEL_WORDS`` words. Use ``model_embedder`` for larger models.
    """
    model = collect_if_small(
        usable(word_vectors, dimension).select("word", "embedding").dropna(),
        MAX_MODEL_WORDS,
    )
    if model is None:
        raise ValueError(
            "These word vectors are too large to broadcast; load them with model_embedder."
        )
    model = model.sort_by("word")
    matrix = (
        pc.list_flatten(model["embedding"]).to_numpy().reshape(len(model), dimension)
    )
    checksum = zlib.crc32(
        matrix.tobytes(), zlib.crc32(" ".join(model["word"].to_pylist()).encode())
    )
    broadcast_model = word_vectors.sparkSession.sparkContext.broadcast(
        (model["word"].combine_chunks(), matrix.T.copy())
    )

    def vectorize(texts: pa.Array) -> pa.Array:
        vocabulary, components = broadcast_model.value
        tokens = pa.table(
            {
                "text": pc.list_parent_indices(texts),
                "word": pc.index_in(texts.flatten(), vocabulary),
            }
        )
        text_indices, word_indices = (
            column.to_numpy() for column in tokens.drop_null().columns
        )
        sums = np.column_stack(
            [
                np.bincount(text_indices, component[word_indices], len(texts))
                for component in components
            ]
        )
        valid_mask = sums.any(axis=1)
        return to_list_array(
            normalize_rows(sums[valid_mask]).astype(np.float32), valid_mask
        )

    return Embedder(
        f"words{checksum:08x}",
        lambda text: arrow_udf(vectorize, VECTOR_TYPE)(lower_words(text)),
    )


def model_embedder(
    name: str, load_encoder: Callable[[], Encoder], batch_size: int = 64
) -> Embedder:
    """Create an embedder that loads the caller's model once per task and encodes ``batch_size`` texts at a time."""

    def vectorize(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for column in columns:
            texts = column.drop_null().to_pylist()
            vectors = [
                encode(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            matrix = (
                np.vstack(vectors).astype(np.float64) if vectors else np.empty((0, 1))
            )
            yield to_list_array(
                normalize_rows(matrix).astype(np.float32),
                column.is_valid().to_numpy(zero_copy_only=False),
            )

    def embed(text: Column) -> Column:
        # Mark the UDF as non-deterministic so the optimizer does not re-evaluate it in a downstream filter.
        return arrow_udf(vectorize, VECTOR_TYPE).asNondeterministic()(
            when(has_words(text), text)
        )

    return Embedder(name, embed)


DEFAULT_EMBEDDER = hashing_embedder()


def embed_texts(
    df: DataFrame, text_col: str, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Add ``n_words`` and ``embedding`` columns computed from ``text_col``."""
    return repartition_across_cores(df).withColumns(
        {"n_words": size(words(text_col)), "embedding": embedder.embed(col(text_col))}
    )
