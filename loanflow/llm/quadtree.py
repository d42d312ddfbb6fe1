"""K-squared trees (Brisaboa, Ladra and Navarro, 2009) with k = 2, over one tile of a sparse matrix.

Each non-empty quadrant has four bits marking which of its subquadrants are non-empty. Bits are
stored in level order, so the n-th set bit is node n. An all-zero quadrant of any size is one bit.
"""

from dataclasses import dataclass

import numpy as np

HEIGHT = 6
TILE_SIZE = 1 << HEIGHT

EMPTY = -1


def encode(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Encode distinct cells as a tree, returning its packed bits and the values in leaf order."""
    morton_codes = np.zeros(len(rows), np.int64)
    for bit in range(HEIGHT):
        morton_codes |= (2 * (rows >> bit & 1) + (columns >> bit & 1)) << 2 * bit
    order = np.argsort(morton_codes)
    nodes, levels = morton_codes[order], []
    for _ in range(HEIGHT):
        parents, parent_idx = np.unique(nodes >> 2, return_inverse=True)
        levels.insert(0, np.zeros(4 * len(parents), bool))
        levels[0][4 * parent_idx + (nodes & 3)] = True
        nodes = parents
    return np.packbits(np.concatenate(levels)).tobytes(), values[order]


@dataclass(frozen=True)
class Tile:
    """A decoded tree ready for traversal, with a per-row fill value for empty cells.

    ``children[node, row_half, col_half]`` is a node or `EMPTY`, whose children are also `EMPTY`.
    """

    root: int
    children: np.ndarray
    values: np.ndarray
    fill: np.ndarray

    @classmethod
    def decode(cls, bits: bytes, values: np.ndarray, fill: np.ndarray) -> "Tile":
        """Decode the output of `encode`. Empty bits and values represent an all-zero tile."""
        is_set = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        n_internal = int(is_set.sum()) + 1 - len(values) if bits else 0
        nodes = np.where(is_set, np.cumsum(is_set), EMPTY)[: 4 * n_internal]
        children = np.append(nodes, [EMPTY] * 4).astype(np.int16).reshape(-1, 2, 2)
        node_values = np.concatenate([np.zeros(n_internal, np.int64), values, [0]])
        return cls(0 if bits else EMPTY, children, node_values, fill)

    def at(self, leaves: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the value of each leaf, or its row's fill value if the leaf is `EMPTY`."""
        return np.where(leaves == EMPTY, self.fill[rows], self.values[leaves])


def row_distances(left: Tile, right: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise L1 distances between two tiles' rows, over columns where either has a value.

    Both trees are traversed together, for all row pairs at once. A pair of quadrants is pruned
    when both are all zero. When a tile is compared with itself, only the upper triangle is filled.

    Returns two matrices: the sum of absolute differences, and the number of columns compared.
    """
    shape = len(left.fill), len(right.fill)
    left_node = np.array([left.root])
    right_node = np.array([right.root])
    left_row = right_row = np.zeros(1, np.int64)
    for height in reversed(range(HEIGHT)):
        left_children = left.children[left_node]
        right_children = right.children[right_node]
        is_occupied = (left_children[:, :, None] != EMPTY) | (
            right_children[:, None] != EMPTY
        )
        pair, left_row_half, right_row_half, col_half = np.nonzero(is_occupied)
        left_row = 2 * left_row[pair] + left_row_half
        right_row = 2 * right_row[pair] + right_row_half
        is_valid = (left_row << height < shape[0]) & (right_row << height < shape[1])
        if left is right:
            is_valid &= left_row <= right_row if height else left_row < right_row
        left_node = left_children[pair, left_row_half, col_half]
        right_node = right_children[pair, right_row_half, col_half]
        left_node = left_node[is_valid]
        right_node = right_node[is_valid]
        left_row = left_row[is_valid]
        right_row = right_row[is_valid]

    flat_idx = left_row * shape[1] + right_row
    sums = np.zeros(shape[0] * shape[1], np.int64)
    np.add.at(
        sums,
        flat_idx,
        np.abs(left.at(left_node, left_row) - right.at(right_node, right_row)),
    )
    return sums.reshape(shape), np.bincount(flat_idx, minlength=len(sums)).reshape(
        shape
    )
