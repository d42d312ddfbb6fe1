"""Deep-shallow suffix sorting (Manzini and Ferragina 2004) for one partition of a corpus.

Multikey quicksort orders most suffixes within their first few bytes. Suffixes still tied at the
shallow depth tend to share long prefixes, so those groups are sorted with blind tries, which
inspect only the branching bits and need just one full comparison per suffix. Groups too large for
a trie are partitioned further first. Both phases are vectorized across groups on 8-byte words.
"""

from collections.abc import Iterator

import numpy as np

WORD_BYTES = 8
SHALLOW_WORDS = 2
MAX_TRIE_SIZE = 16

_NO_DIFFERENCE = np.iinfo(np.int64).max


def as_word_view(data: np.ndarray) -> np.ndarray:
    """View the 8 bytes at each offset as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), ">u8", data, strides=(1,))


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each given suffix of ``data`` (the inverse suffix array).

    Suffixes are ordered by bucket and then by their first ``depths`` bytes; ties share a rank.
    Depths must be at least `WORD_BYTES` and constant within a bucket.
    """
    suffixes = _Suffixes(data, starts, depths)
    ranks, tied = _multikey_quicksort(suffixes, buckets)
    tied = tied[np.argsort(ranks[tied])]
    ranks[tied] += _BlindTries(suffixes, tied, ranks[tied]).ranks()
    return ranks


class _Suffixes:
    """Word-level access to suffixes. The last word overlaps the previous one to stay in bounds."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray
    ) -> None:
        self.words = as_word_view(data)
        self.starts = starts
        self.lasts = starts + depths - WORD_BYTES
        self.n_words = -(-depths // WORD_BYTES)

    def word(self, indices: np.ndarray, word_idx: np.ndarray | int) -> np.ndarray:
        offsets = np.minimum(
            self.starts[indices] + WORD_BYTES * word_idx, self.lasts[indices]
        )
        return self.words[offsets].astype(np.uint64)

    def bit(self, indices: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self.word(indices, bit_idx >> 6).view(np.int64) >> (63 - (bit_idx & 63)) & 1
        )

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, from_word: int
    ) -> np.ndarray:
        """Return the index of the first differing bit of each pair, or `_NO_DIFFERENCE`."""
        diff_bits = np.full(len(left), _NO_DIFFERENCE)
        pairs, word_idx = np.arange(len(left)), from_word
        while len(pairs := pairs[word_idx < self.n_words[left[pairs]]]):
            xor = self.word(left[pairs], word_idx) ^ self.word(right[pairs], word_idx)
            differs = xor != 0
            mask = xor[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                mask |= mask >> shift
            diff_bits[pairs[differs]] = 64 * word_idx + np.bitwise_count(~mask).astype(
                np.int64
            )
            pairs, word_idx = pairs[~differs], word_idx + 1
        return diff_bits


def _multikey_quicksort(
    suffixes: _Suffixes, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the shallow phase, returning partial ranks and the tied suffixes left for the tries."""
    _, group, size = np.unique(buckets, return_inverse=True, return_counts=True)
    first_rank = np.cumsum(size) - size
    depth = np.zeros_like(size)
    ranks = first_rank[group]
    # Each group pivots on its last member, so a single permutation randomizes all pivots.
    active = np.random.default_rng(0).permutation(np.flatnonzero(size[group] > 1))
    group, tied = group[active], [active[:0]]
    while len(active):
        in_use = np.bincount(group, minlength=len(size)) > 0
        group = (np.cumsum(in_use) - 1)[group]
        first_rank = first_rank[in_use]
        depth = depth[in_use]

        key = suffixes.word(active, depth[group])
        pivots = np.empty(len(depth), np.uint64)
        pivots[group] = key
        pivot = pivots[group]
        group = 3 * group + (key >= pivot) + (key > pivot)
        part_sizes = np.bincount(group, minlength=3 * len(depth)).reshape(-1, 3)
        first_rank = (
            first_rank[:, None] + part_sizes.cumsum(axis=1) - part_sizes
        ).ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
        size = part_sizes.ravel()
        ranks[active] = first_rank[group]

        is_unresolved = (size[group] > 1) & (depth[group] < suffixes.n_words[active])
        use_trie = ((depth >= SHALLOW_WORDS) & (size <= MAX_TRIE_SIZE))[group]
        tied.append(active[is_unresolved & use_trie])
        remaining = np.flatnonzero(is_unresolved & ~use_trie)
        active = active[remaining]
        group = group[remaining]
    return ranks, np.concatenate(tied)


class _BlindTries:
    """Binary blind tries over ``members``, one per run of equal values in ``groups``.

    Inserting member ``i`` creates at most one branch node, also indexed ``i``. A slot holds a
    branch index, or ``~i`` for the leaf of member ``i``. Each trie's root is stored in the slot of
    its first member, and child slots are stored in pairs after all root slots.
    """

    def __init__(
        self, suffixes: _Suffixes, members: np.ndarray, groups: np.ndarray
    ) -> None:
        self.suffixes, self.members = suffixes, members
        self.root_slot = np.searchsorted(groups, groups)
        self.slots = np.tile(~np.arange(len(members)), 3)
        self.branch_bit = np.zeros(len(members), np.int64)
        insert_order = np.arange(len(members)) - self.root_slot
        for step in range(1, insert_order.max(initial=0) + 1):
            self._insert(np.flatnonzero(insert_order == step))

    def ranks(self) -> np.ndarray:
        """Return the zero-based rank of each member within its trie."""
        indices = np.arange(len(self.members))
        ranks = np.zeros_like(indices)
        for active, branch, side in self._walk(
            indices, np.full_like(indices, _NO_DIFFERENCE)
        ):
            n_left = np.bincount(branch[side == 0], minlength=len(indices))
            ranks[active] += side * n_left[branch]
        return ranks

    def _insert(self, indices: np.ndarray) -> None:
        """Insert at most one member per trie. Duplicates share the existing leaf."""
        nearest = ~self.slots[
            self._descend(indices, np.full_like(indices, _NO_DIFFERENCE))
        ]
        pairs = self.members[indices], self.members[nearest]
        bit = self.suffixes.first_difference(*pairs, from_word=SHALLOW_WORDS)
        indices = indices[bit != _NO_DIFFERENCE]
        bit = bit[bit != _NO_DIFFERENCE]
        slot = self._descend(indices, bit)
        side = self.suffixes.bit(self.members[indices], bit)
        self.branch_bit[indices] = bit
        self.slots[self._child_slot(indices, side)] = ~indices
        self.slots[self._child_slot(indices, 1 - side)] = self.slots[slot]
        self.slots[slot] = indices

    def _descend(self, indices: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the slot where each member's traversal ends."""
        slot = self.root_slot[indices]
        for active, branch, side in self._walk(indices, stop_bit):
            slot[active] = self._child_slot(branch, side)
        return slot

    def _walk(
        self, indices: np.ndarray, stop_bit: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (positions in ``indices``, branch, side) per level until a leaf or ``stop_bit``."""
        active = np.arange(len(indices))
        node = self.slots[self.root_slot[indices]]
        while (
            can_descend := (node >= 0) & (self.branch_bit[node] < stop_bit[active])
        ).any():
            active = active[can_descend]
            branch = node[can_descend]
            side = self.suffixes.bit(
                self.members[indices[active]], self.branch_bit[branch]
            )
            yield active, branch, side
            node = self.slots[self._child_slot(branch, side)]

    def _child_slot(self, branch: np.ndarray, side: np.ndarray) -> np.ndarray:
        return len(self.members) + 2 * branch + side
