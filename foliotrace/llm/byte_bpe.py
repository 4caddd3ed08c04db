"""Byte-level BPE that finds the merged tokens directly, using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: running BPE on
the pair's bytes alone yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore picks
the longest token that is compatible with the previous one, and backtracks if there is none. Failed positions are
never retried, so the running time is linear in the length of the text.

Encoding and decoding are row-wise transformations and require no shuffle.
"""

from __future__ import annotations

import base64
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from foliotrace.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    cache_per_worker,
    extend_schema,
)
from foliotrace.llm.documents import select_keyed_texts, with_doc_id
from foliotrace.llm.piece_cache import PieceCache
from foliotrace.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PACKED_ID = np.dtype("<u4")
MAX_CACHED_PAIRS = 1_000_000


def parse_ranks(content: bytes) -> dict[str, int]:
    """Parse ``<base64 token> <rank>`` lines into a token-to-rank map, with token bytes decoded as Latin-1."""
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in entries
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


class BacktrackingEncoder:
    """BPE encoder for a single Python worker. Its two caches are bounded and affect only performance."""

    def __init__(self, ranks: dict[str, int], pattern: str) -> None:
        self.ranks = ranks
        self.splitter = regex.compile(pattern)
        self.pieces = PieceCache(PACKED_ID)
        self.may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0
        # The automaton reports match end positions, so store the tokens reversed to get their start positions.
        self.automaton = ahocorasick.Automaton()
        interned = {token: token for token in ranks}
        for token in ranks:
            prefixes = (token[:length] for length in range(len(token), 0, -1))
            self.automaton.add_word(
                token[::-1],
                tuple(interned[prefix] for prefix in prefixes if prefix in interned),
            )
        self.automaton.make_automaton()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokenized = [self.splitter.findall(text, concurrent=False) for text in texts]
        pieces = pa.array(pretokenized, pa.large_list(pa.large_string()))
        _, offset_buffer, data = pieces.values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(pieces.values) + 1)
        ids, bounds = self.pieces.ids(
            data.to_pybytes(), offsets[:-1], offsets[1:], self._encode_pieces
        )
        return ids, bounds[pieces.offsets.to_numpy()]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.n_pairs > MAX_CACHED_PAIRS:
            self.may_follow, self.n_pairs = defaultdict(dict), 0
        latin1_pieces = (piece.decode("latin-1") for piece in pieces)
        encoded = [
            [piece] if piece in self.ranks else self.tokens(piece)
            for piece in latin1_pieces
        ]
        ids = np.fromiter(
            map(self.ranks.__getitem__, chain.from_iterable(encoded)), PACKED_ID
        )
        return ids, np.fromiter(map(len, encoded), np.int64)

    def tokens(self, piece: str) -> list[str]:
        """Return the BPE tokens of ``piece``. Positions are tracked as the number of bytes remaining."""
        # The longest match at a position is reported first, and its value includes all shorter matches.
        matches = dict(reversed(list(self.automaton.iter(piece[::-1]))))
        remaining = len(piece)
        token_stack = [""]
        candidate_stack = [iter(matches.get(remaining - 1, ()))]
        dead_ends = set()
        while remaining:
            pair_cache = self.may_follow[token_stack[-1]]
            for token in candidate_stack[-1]:
                is_compatible = pair_cache.get(token)
                if is_compatible is None:
                    is_compatible = pair_cache[token] = self._compatible(
                        token_stack[-1], token
                    )
                if is_compatible and remaining - len(token) not in dead_ends:
                    token_stack.append(token)
                    remaining -= len(token)
                    candidate_stack.append(iter(matches.get(remaining - 1, ())))
                    break
            else:
                dead_ends.add(remaining)
                remaining += len(token_stack.pop())
                candidate_stack.pop()
        return token_stack[1:]

    def _compatible(self, first: str, second: str) -> bool:
        """Check whether BPE on the pair's bytes yields the same tokens. An empty ``first`` marks a piece's start."""
        get_rank = self.ranks.get
        parts = list(first + second)
        ranks = [get_rank(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < math.inf:
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for pair_idx in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))
            ):
                ranks[pair_idx] = get_rank(
                    parts[pair_idx] + parts[pair_idx + 1], math.inf
                )
        self.n_pairs += 1
        return parts == ([first, second] if first else [second])


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Compute ``n_tokens`` and ``token_ids`` for each document using the merge ranks in a ``.tiktoken`` file.

    Each match of ``pattern`` is encoded independently, and a match that is already a token is not split. There are
    no special tokens. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    Ids are returned as an array or, with ``packed``, as one binary value of little-endian unsigned 32-bit integers.
    ``round_trip`` also adds the output of ``decode``, without requiring a second Python worker per task.
    """
    if regex.compile(pattern).groups:
        raise ValueError("The split pattern must not have capturing groups.")
    ranks = parse_ranks(read_vocabulary(ranks_path))
    get_encoder = cache_per_worker(
        docs.sparkSession, BacktrackingEncoder, ranks, pattern
    )
    get_vocab = (
        cache_per_worker(docs.sparkSession, _tokens_by_id, ranks)
        if round_trip
        else None
    )

    def encode_texts(texts: list[bytes]) -> Columns:
        ids, bounds = get_encoder().encode(
            [text.decode(errors="replace") for text in texts]
        )
        arrays = np.split(ids, bounds[1:-1])
        columns = [
            np.diff(bounds),
            (
                [array.tobytes() for array in arrays]
                if packed
                else to_list_array(ids, bounds)
            ),
        ]
        return (
            [*columns, [_decode_to_bytes(array, get_vocab()) for array in arrays]]
            if round_trip
            else columns
        )

    fields = {"n_tokens": "BIGINT", "token_ids": "BINARY" if packed else "ARRAY<INT>"}
    fields |= {"decoded": "BINARY"} if round_trip else {}
    return with_doc_id(
        map_texts(
            select_keyed_texts(docs),
            encode_texts,
            ", ".join(map(" ".join, fields.items())),
        ),
        *fields,
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode array or packed ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    packed = isinstance(df.schema["token_ids"].dataType, BinaryType)
    get_vocab = cache_per_worker(
        df.sparkSession, _tokens_by_id, parse_ranks(read_vocabulary(ranks_path))
    )

    def extract_ids(cell: pa.Scalar) -> np.ndarray:
        if not cell.is_valid:
            return np.empty(0, PACKED_ID)
        return (
            np.frombuffer(cell.as_buffer(), PACKED_ID)
            if packed
            else cell.values.drop_null().to_numpy()
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns,
                [
                    _decode_to_bytes(extract_ids(cell), get_vocab())
                    for cell in batch["token_ids"]
                ],
            ]

    df = df.drop(col("decoded"))
    return map_batches(
        df, decode_batches, extend_schema(df, df.columns, "decoded BINARY")
    )


def _tokens_by_id(ranks: dict[str, int]) -> pa.Array:
    id_to_token = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_to_bytes(ids: np.ndarray, vocabulary: pa.Array) -> bytes:
    tokens = vocabulary.take(ids)
    if tokens.null_count:
        raise ValueError("The ids are not all in this vocabulary.")
    # take() returns a new array whose values are contiguous in its data buffer.
    return (
        tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        if len(tokens)
        else b""
    )
