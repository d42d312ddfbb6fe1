"""Array-backed cache of token ids per word, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from loanflow.llm.batches import unflatten_bytes, concat_ranges

# A key is a word's zero-padded bytes followed by its length. Words that do not fit are not cached.
_KEY_PARTS = 3
_MAX_WORD_BYTES = 8 * _KEY_PARTS - 1
_BYTE_MASKS = np.tri(_MAX_WORD_BYTES + 2, _MAX_WORD_BYTES + 1, -1, np.uint8) * np.uint8(
    0xFF
)
_PART_MASKS = _BYTE_MASKS.view("<u8").T.copy()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any existing entry.

    A slot stores the full key, ruling out false hits, and the location of the word's ids in a pool.
    The cache is cleared once the pool reaches ``max_ids``. The defaults use about 100 MB.
    """

    def __init__(self, slot_bits: int = 21, max_ids: int = 1 << 23) -> None:
        self.slot_bits, self.max_ids = slot_bits, max_ids
        self.slots = np.zeros((1 << slot_bits, _KEY_PARTS + 1), np.uint64)
        self.pool = np.empty(max_ids, np.int32)
        self.n_ids = 0

    def ids_of(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[bytes], list[int]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word counts for the non-empty words at ``offsets``."""
        if self.n_ids >= self.max_ids:
            self.slots[:], self.n_ids = 0, 0
        lengths = np.minimum(np.diff(offsets), _MAX_WORD_BYTES + 1)
        key = _build_key_parts(data, offsets[:-1], lengths)
        slot = self._slot_of(key)
        *stored_key, spans = self.slots.take(slot, axis=0).T
        misses = np.flatnonzero(
            np.any([a != b for a, b in zip(key, stored_key)], axis=0)
        )

        words = unflatten_bytes(data, offsets).take(misses).dictionary_encode()
        encoded = pa.array(
            map(encode, words.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        spans[misses] = self._append(encoded)[words.indices.to_numpy()]
        to_insert = misses[lengths[misses] <= _MAX_WORD_BYTES]
        to_insert = to_insert[np.unique(slot[to_insert], return_index=True)[1]]
        self.slots[slot[to_insert]] = np.column_stack(
            [part[to_insert] for part in (*key, spans)]
        )

        starts = (spans >> 32).view(np.int64)
        counts = (spans & 0xFFFFFFFF).view(np.int64)
        return self.pool.take(concat_ranges(starts, counts)), counts

    def _slot_of(self, key: list[np.ndarray]) -> np.ndarray:
        hashes = np.zeros_like(key[0])
        for part in key:
            hashes += part
            hashes *= _HASH_MULTIPLIER
        return (hashes >> 64 - self.slot_bits).view(np.int64)

    def _append(self, encoded: pa.ListArray) -> np.ndarray:
        """Append id lists to the pool and return each list's start and length packed as uint64."""
        offsets = encoded.offsets.to_numpy().astype(np.uint64) + self.n_ids
        start, self.n_ids = self.n_ids, int(offsets[-1])
        if self.n_ids > len(self.pool):
            self.pool = np.pad(self.pool, (0, self.n_ids - len(self.pool)))
        self.pool[start : self.n_ids] = encoded.values.to_numpy()
        return offsets[:-1] << 32 | np.diff(offsets)


def _build_key_parts(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    padded = np.pad(data, (0, 8 * _KEY_PARTS))
    windows = np.ndarray(len(data), f"V{8 * _KEY_PARTS}", padded, strides=(1,))
    parts = windows[starts].view("<u8").reshape(-1, _KEY_PARTS).T
    key = [part & masks.take(lengths) for part, masks in zip(parts, _PART_MASKS)]
    key[-1] |= lengths.view(np.uint64) << 56
    return key
