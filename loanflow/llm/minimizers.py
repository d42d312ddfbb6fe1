"""Minimizer shuffle keys that co-locate identical byte windows and group adjacent ones.

A window's *minimizer* is its short substring with the lowest hash, the leftmost on a tie (Roberts
et al. 2004). It depends only on the window's bytes, so identical windows have the same minimizer at
the same offset. Dozens of consecutive windows usually share a minimizer and form a *run*.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from loanflow.llm.suffix_sort import WORD_BYTES, as_word_view

# Windows per block, small enough for their hashes to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of ``n_windows`` from ``start``, with minimizer hash ``key`` and offset ``lead``."""

    key: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray

    def pick(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(field[selector] for field in self))

    @staticmethod
    def join(parts: Iterable["Runs"]) -> "Runs":
        """Concatenate multiple batches of runs."""
        return Runs(*map(np.concatenate, zip(*parts)))


def iter_minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, minimizer_len: int
) -> Iterator[Runs]:
    """Yield runs covering each window once, in order, skipping windows that cross ``bounds``."""
    words = as_word_view(data)
    breaks = np.sort(np.concatenate([bounds, bounds - window + 1]))
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        n_windows = min(_BLOCK_SIZE, len(data) - window + 1 - block_start)
        block = words[
            block_start : block_start + n_windows + window - WORD_BYTES
        ].astype(np.uint64)
        hashes = _rolling_hashes(block, minimizer_len)
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, window - minimizer_len + 1)

        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        in_block = slice(
            *np.searchsorted(breaks, [block_start, block_start + n_windows])
        )
        is_run_start[breaks[in_block] - block_start] = True
        offset = np.flatnonzero(is_run_start)
        minimizer_pos = (minimizers[offset] & _POSITION_MASK).astype(np.int64)
        start = block_start + offset
        runs = Runs(
            hashes[minimizer_pos].view(np.int64),
            start,
            np.diff(offset, append=n_windows),
            minimizer_pos - offset,
        )
        yield runs.pick(
            start + window <= bounds[np.searchsorted(bounds, start, "right")]
        )


def _rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    last_offset = length - WORD_BYTES
    hashes = np.zeros(len(words) - last_offset, np.uint64)
    for offset in (*range(0, last_offset, WORD_BYTES), last_offset):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
