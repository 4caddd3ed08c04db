"""Sharded binary storage for tokenised documents, with random access by document.

Each document's token ids are stored as one zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialized token id arrays. A store's folder contains:

- ``<SHA-256>.zdict``, the compression dictionary;
- ``*.tokens``, the shards: frames in ascending ``doc_id`` order, then one ``INDEX_ENTRY_DTYPE`` entry per frame,
  then a footer (``FOOTER_FORMAT``) that references the dictionary by its hash;
- ``manifest``, a Parquet table of the shards with their order, id ranges and token counts.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, left, lit, pmod, xxhash64
from tokenizers import Tokenizer

from foliotrace.functions.columns import coalesce_zero
from foliotrace.llm import files
from foliotrace.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    chunk_by_size,
    cache_per_worker,
    iter_text_slices,
)
from foliotrace.llm.hashing import NON_WHITESPACE_ALPHABET, SPACE, sizes_to_bounds
from foliotrace.llm.piece_cache import PieceCache
from foliotrace.llm.vocabularies import read_vocabulary
from foliotrace.sources.workspace import qualify_path

MAGIC = b"TOKZSTD1"
# Index offset, document count, bytes per token id, SHA-256 of the dictionary, MAGIC.
FOOTER_FORMAT = "<QQB32s8s"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("length", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
MANIFEST_SCHEMA = "part INT, piece INT, file STRING, first_id BIGINT, last_id BIGINT, n_docs BIGINT, n_tokens BIGINT"

READ_BYTES = 1 << 20
MAX_DOCS_PER_SHARD = 250_000
SAMPLE_CHARACTERS = 2_000
WORDS_PER_CALL = 500
WORD_SEPARATOR = b"~"
# The first UTF-8 byte of U+0300 to U+033F.
COMBINING_ACCENT = b"\xcc"
PROBE_TEXT = "Tokenizers differ,\tas  ONE\nsentence shows. It's 12,5% café...".encode()


class Document(NamedTuple):
    """A tokenised, compressed document ready to be written to a shard."""

    doc_id: int | None
    n_tokens: int
    frame: bytes


class TokenIdSerializer:
    """Serializes texts as little-endian token id arrays: uint16 if the vocabulary fits, otherwise uint32."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self.end = np.array([end_id], self.dtype).tobytes()
        self.divider = self._whole(WORD_SEPARATOR)
        added_tokens = [
            token.content.encode().lower()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.case_matters_near = [COMBINING_ACCENT, *added_tokens]
        self.words = PieceCache(self.dtype) if by_word else None
        if by_word and not np.array_equal(
            self._by_word([PROBE_TEXT])[0], self._whole(PROBE_TEXT)
        ):
            raise ValueError("This tokenizer cannot be applied word by word.")

    def serialize(self, texts: list[bytes]) -> list[bytes]:
        """Return the serialized token ids of each text, with the end token appended."""
        id_arrays = self._by_word(texts) if self.words else map(self._whole, texts)
        return [ids.tobytes() + self.end for ids in id_arrays]

    def _whole(self, text: bytes) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode lower-cased words, splitting at whitespace and between an ASCII letter and a full stop or comma."""
        texts = [text.replace(b"\xff", "\ufffd".encode()) for text in texts]
        data = b" ".join([b"", *texts, b""]).translate(NON_WHITESPACE_ALPHABET)
        before = np.frombuffer(data, np.uint8)[:-1]
        after = np.frombuffer(data, np.uint8)[1:]
        punctuation_breaks = (before - ord("a") < 26) & (
            (after == ord(".")) | (after == ord(","))
        )
        starts = (
            np.flatnonzero(punctuation_breaks | (before == SPACE) & (after != SPACE))
            + 1
        )
        ends = (
            np.flatnonzero(punctuation_breaks | (before != SPACE) & (after == SPACE))
            + 1
        )
        ids, bounds = self.words.ids(data, starts, ends, self._each_word)
        id_arrays = np.split(
            ids,
            bounds[
                np.searchsorted(
                    starts, sizes_to_bounds([len(text) + 1 for text in texts[:-1]])[1:]
                )
            ],
        )
        # Added-token matching and accent composition precede lower-casing, so such texts need full-text encoding.
        needs_fallback = (
            any(marker in text for marker in self.case_matters_near)
            for text in map(bytes.lower, texts)
        )
        return [
            self._whole(text) if fallback else text_ids
            for text, fallback, text_ids in zip(texts, needs_fallback, id_arrays)
        ]

    def _each_word(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word. Words of only lower-case ASCII letters can skip normalisation and pre-tokenisation."""
        tokenize = self.tokenizer.model.tokenize
        non_alpha = [word for word in words if not word.isalpha()]
        batches = (
            self._together(non_alpha[i : i + WORDS_PER_CALL])
            for i in range(0, len(non_alpha), WORDS_PER_CALL)
        )
        non_alpha_ids = itertools.chain.from_iterable(batches)
        encoded = [
            (
                [token.id for token in tokenize(word.decode())]
                if word.isalpha()
                else next(non_alpha_ids)
            )
            for word in words
        ]
        return np.fromiter(
            itertools.chain.from_iterable(encoded), self.dtype
        ), np.fromiter(map(len, encoded), np.int64)

    def _together(self, words: list[bytes]) -> list[list[int]]:
        """Encode words in one call, or individually if the separator id does not delimit them unambiguously."""
        ids = self._whole((b" %b " % WORD_SEPARATOR).join(words))
        separator_positions = (
            np.flatnonzero(ids == self.divider).tolist()
            if len(self.divider) == 1
            else []
        )
        if len(separator_positions) != len(words) - 1:
            return [self._whole(word).tolist() for word in words]
        ids = ids.tolist()
        return [
            ids[start + 1 : end]
            for start, end in zip(
                [-1, *separator_positions], [*separator_positions, len(ids)]
            )
        ]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    by_word: bool = False,
    sample_docs: int = 1_000,
    dictionary_bytes: int = 32 << 10,
    shard_bytes: int = 128 << 20,
    level: int = 3,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, write them in ``doc_id`` order and return the manifest.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. If the tokenizer lower-cases,
    drops whitespace and splits letters from punctuation, ``by_word`` produces the same ids several times faster
    by caching each word's encoding. A tokenizer that fails a spot check for this raises ``ValueError``.
    The dictionary is trained on the first ``SAMPLE_CHARACTERS`` characters of at most ``sample_docs`` documents
    and only affects file size. A sample too small to train on produces an empty dictionary.

    A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
    stored, ordered by text hash. An empty input produces a store with no shards.
    """
    folder, tokenizer_json = (
        qualify_path(docs.sparkSession, folder),
        read_vocabulary(tokenizer_path).decode(),
    )
    get_serializer = cache_per_worker(
        docs.sparkSession, TokenIdSerializer, tokenizer_json, end_id, by_word
    )
    texts = docs.select(
        docs["doc_id"].cast("long"), coalesce(docs["text"], lit("")).alias("text")
    )
    dictionary = _train_dictionary(texts, get_serializer, sample_docs, dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    with files.create_file(folder, _dictionary_name(digest)) as out:
        out.write(dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bytes_per_id = get_serializer().dtype.itemsize
        compressor = zstandard.ZstdCompressor(
            level,
            _load_zstd_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        documents = (
            Document(
                doc_id,
                len(token_bytes) // bytes_per_id,
                compressor.compress(token_bytes),
            )
            for batch, batch_texts in iter_text_slices(batches)
            for doc_id, token_bytes in zip(
                batch["doc_id"].to_pylist(), get_serializer().serialize(batch_texts)
            )
        )
        for shard_number, first_doc in enumerate(documents):
            name = files.unique_file_name(".tokens")
            with files.create_file(folder, name) as out:
                index = _write_shard(
                    out,
                    itertools.chain([first_doc], documents),
                    bytes_per_id,
                    digest,
                    shard_bytes,
                )
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            row = (
                TaskContext.get().partitionId(),
                shard_number,
                name,
                doc_ids[0],
                doc_ids[-1],
                len(index),
                index["n_tokens"].sum(),
            )
            yield [[value] for value in row]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return files.write_manifest(
        map_batches(sorted_texts, write_partition, MANIFEST_SCHEMA), folder
    )


def read_tokens(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids`` is given, only the matching shards and frames are read. ``token_ids`` is an array or, with
    ``packed``, a binary value of little-endian unsigned 32-bit integers. A corrupt file raises an error.
    """
    folder = qualify_path(spark, folder)
    # An unpartitioned window is fine here: there is only one row per shard.
    preceding_window = Window.orderBy("part", "piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = files.read_manifest(spark, folder).withColumn(
        "start", coalesce_zero(F.sum("n_tokens").over(preceding_window))
    )
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        ids_col = lit(requested_ids).cast("array<bigint>")
        shards = shards.filter(
            exists(
                ids_col, lambda doc_id: doc_id.between(col("first_id"), col("last_id"))
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with files.open_random_access(f"{folder}/{shard['file']}") as file:
                yield from _read_shard(
                    file, folder, shard["start"], requested_ids, packed
                )

    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return map_batches(
        files.repartition_by_file(shards.select("file", "start")),
        read_partition,
        schema,
    )


def _dictionary_name(digest: bytes) -> str:
    return f"{digest.hex()}.zdict"


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _train_dictionary(
    texts: DataFrame,
    get_serializer: Callable[[], TokenIdSerializer],
    sample_docs: int,
    size: int,
) -> bytes:
    excerpts = texts.select(
        xxhash64("doc_id").alias("draw"),
        left("text", lit(SAMPLE_CHARACTERS)).alias("text"),
    )
    # Pre-filter by hash so only about twice the sample size is sorted, regardless of the number of tasks.
    candidates = excerpts.filter(
        pmod("draw", lit(max(1, texts.count()))) < 2 * sample_docs
    )
    sample = candidates.orderBy("draw", "text").limit(sample_docs).select("text")
    id_arrays = (
        map_texts(
            sample, lambda batch: [get_serializer().serialize(batch)], "ids BINARY"
        )
        .toArrow()["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(size, id_arrays, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    out: pa.NativeFile,
    documents: Iterable[Document],
    bytes_per_id: int,
    digest: bytes,
    target_bytes: int,
) -> np.ndarray:
    """Write documents until the shard is full, append the index and footer, and return the index."""
    entries, offset = [], 0
    for doc_id, n_tokens, frame in documents:
        entries.append((doc_id or 0, doc_id is not None, offset, len(frame), n_tokens))
        offset += out.write(frame)
        if offset >= target_bytes or len(entries) == MAX_DOCS_PER_SHARD:
            break
    index = np.array(entries, INDEX_ENTRY_DTYPE)
    out.write(
        index.tobytes()
        + struct.pack(FOOTER_FORMAT, offset, len(index), bytes_per_id, digest, MAGIC)
    )
    return index


def _read_shard(
    file: pa.NativeFile,
    folder: str,
    shard_start: int,
    requested_ids: list[int] | None,
    packed: bool,
) -> Iterator[Columns]:
    footer = files.read_range(
        file,
        file.size() - struct.calcsize(FOOTER_FORMAT),
        struct.calcsize(FOOTER_FORMAT),
    )
    index_offset, n_docs, bytes_per_id, digest, magic = struct.unpack(
        FOOTER_FORMAT, footer
    )
    if magic != MAGIC:
        raise ValueError("The file is not a token shard, or is cut short.")
    decompressor = zstandard.ZstdDecompressor(
        _load_zstd_dictionary(_read_dictionary(folder, digest))
    )
    index = np.frombuffer(
        files.read_range(file, index_offset, n_docs * INDEX_ENTRY_DTYPE.itemsize),
        INDEX_ENTRY_DTYPE,
    )
    doc_starts = shard_start + sizes_to_bounds(index["n_tokens"])

    if requested_ids is None:
        entry_ranges = chunk_by_size(
            index["n_tokens"].astype(np.int64) * bytes_per_id, READ_BYTES
        )
    else:
        entry_ranges = [
            (i, i + 1)
            for i in np.flatnonzero(
                index["has_id"] & np.isin(index["doc_id"], requested_ids)
            )
        ]
    for start, end in entry_ranges:
        entries = index[start:end]
        frame_bounds, token_bounds = sizes_to_bounds(
            entries["length"]
        ).tolist(), sizes_to_bounds(entries["n_tokens"])
        frames = files.read_range(file, int(entries["offset"][0]), frame_bounds[-1])
        data = b"".join(
            [
                decompressor.decompress(frames[a:b])
                for a, b in itertools.pairwise(frame_bounds)
            ]
        )
        ids = np.frombuffer(data, f"<u{bytes_per_id}").astype("<u4")
        if len(ids) != token_bounds[-1]:
            raise ValueError("The shard's frames do not agree with its index.")
        id_arrays = (
            [ids[a:b].tobytes() for a, b in itertools.pairwise(token_bounds.tolist())]
            if packed
            else to_list_array(ids, token_bounds)
        )
        yield [
            pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            doc_starts[start:end],
            np.diff(token_bounds),
            id_arrays,
        ]


def _read_dictionary(folder: str, digest: bytes) -> bytes:
    with files.open_random_access(f"{folder}/{_dictionary_name(digest)}") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(
            "The dictionary is not the one that the shard was written with."
        )
    return dictionary
