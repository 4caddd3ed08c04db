"""Token id cache for short pieces of text, so that each worker encodes a frequent word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from foliotrace.llm.hashing import GOLDEN, sizes_to_bounds, mix64

KEY_BYTES = 24
SLOT_BITS = 21
MAX_REMEMBERED_IDS = 8 << 20
# Masks, indexed by piece length, that pad the rest of a key with 0xFF, which never occurs in UTF-8.
BEYOND_LENGTH = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

# Takes distinct pieces and returns their concatenated token ids and the token count of each piece.
Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """A fixed-size, direct-mapped cache with vectorised lookups. Full keys are compared, so results are exact.

    Each slot stores a piece's bytes and the offset of its ids in a pool. A collision evicts the existing entry.
    """

    def __init__(self, dtype: np.dtype) -> None:
        self.slots = np.zeros((1 << SLOT_BITS, KEY_BYTES // 8 + 1), np.uint64)
        # Offset 0 is reserved so that a zero entry marks an empty slot.
        self.pool, self.used = np.zeros(1, dtype), 1

    def ids(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, encode: Encode
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their bounds for the pieces ``data[start:end]`` of valid UTF-8."""
        if self.used > MAX_REMEMBERED_IDS:
            self.slots[:], self.used = 0, 1
        lengths = ends - starts
        windows = np.ndarray(
            len(data) + 1, f"V{KEY_BYTES}", data + bytes(KEY_BYTES), strides=(1,)
        )
        keys = windows[starts].view(np.uint64).reshape(-1, KEY_BYTES // 8)
        keys |= BEYOND_LENGTH.take(lengths, axis=0, mode="clip")
        slot = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            slot = slot * np.uint64(GOLDEN) + mix64(key_part)
        slot = (slot >> np.uint64(64 - SLOT_BITS)).view(np.int64)

        *cached_parts, entries = self.slots.take(slot, axis=0).T
        is_miss = (entries == 0) | (lengths > KEY_BYTES)
        for key_part, cached_part in zip(keys.T, cached_parts):
            is_miss |= key_part != cached_part
        misses = np.flatnonzero(is_miss)
        if len(misses):
            pieces = [
                data[start:end]
                for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
            ]
            entries[misses] = self._add(pieces, encode)
            cacheable = misses[lengths[misses] <= KEY_BYTES]
            to_insert = cacheable[np.unique(slot[cacheable], return_index=True)[1]]
            self.slots[slot[to_insert]] = np.column_stack(
                (keys[to_insert], entries[to_insert])
            )

        offsets = (entries >> 32).view(np.int64)
        counts = (entries & 0xFFFFFFFF).view(np.int64)
        bounds = sizes_to_bounds(counts)
        return (
            self.pool.take(
                np.repeat(offsets - bounds[:-1], counts) + np.arange(bounds[-1])
            ),
            bounds,
        )

    def _add(self, pieces: list[bytes], encode: Encode) -> np.ndarray:
        """Encode the pieces into the pool and return one entry per piece, packed as ``offset << 32 | count``."""
        distinct = pa.array(pieces, pa.large_binary()).dictionary_encode()
        ids, counts = encode(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = self.used + sizes_to_bounds(counts)
        self.used = offsets[-1]
        if self.used > len(self.pool):
            self.pool = np.concatenate(
                (self.pool, np.zeros(self.used, self.pool.dtype))
            )
        self.pool[offsets[0] : self.used] = ids
        return (offsets[:-1] << 32 | counts).take(distinct.indices.to_numpy())
