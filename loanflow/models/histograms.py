"""Histogram-based regression trees, following PLANET (Panda et al., 2009).

Rows are stored in blocks of bin indices. For a large node, each task aggregates its blocks by
feature and bin, and the merged histograms determine the split. The rows of a small node are instead
shuffled to a single task, which builds the subtree locally. A deep tree therefore needs only a few
jobs, and the histograms of its many small nodes are never shuffled.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle

# Pickle this module by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node ``k`` is the root of model ``k``. Bins up to and including ``cut`` go to child ``left`` (-1
# for a leaf), and the rest go to ``left + 1``. ``total`` is the weighted sum of the targets.
_NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("feature", "cut", "left", "depth")]
    + [(name, "f8") for name in ("weight", "total", "gain")]
)

# Location of a feature's bin index within a bit-packed row.
_BIT_FIELD_DTYPE = np.dtype([("byte", np.intp), ("shift", "u1"), ("mask", "u1")])

# Targets are rounded to multiples of this so their sums are exact regardless of order.
_QUANTIZATION_STEP = 2.0**-24

# For the last levels of a tree, aggregating histograms is cheaper than shuffling rows.
_UNSHUFFLED_LEVELS = 3

# Evaluate splits for this many nodes at a time so their histograms stay in the CPU cache.
_NODE_BATCH_SIZE = 16

# During traversal, filter out rows in leaves once the fraction of active rows falls below this.
_MIN_MOVING_SHARE = 0.75

# A joint histogram is only worthwhile if it has few cells, both overall and relative to its rows.
_MAX_CELLS, _ROWS_PER_CELL = 4096, 8

# For a node with at least this fraction of a tree's weight, evaluating its split on all rows is
# cheaper than selecting its own rows first.
_LARGE_NODE_FRACTION = 1 / 24

# More objects than a task allocates, but fewer than importing NumPy and Arrow creates.
_MAX_GC_OBJECTS = 20_000

_BATCHES_PER_BLOCK = 5
_MAX_COLLECTED_SUMS = 64

# A chunk of rows for one ``model``: bit-packed ``codes`` indexed by byte and row, the bit
# ``fields`` of each feature, and each row's ``sign``, ``weight``, ``margin`` and random ``key``.
Block = dict[str, np.ndarray]

# One round's trees and the learning rate applied when adding them to the margins.
BoostingStep = tuple[np.ndarray, float]


class TreeParams(NamedTuple):
    """Tree growth parameters. A subtree built in one task has at most ``branch_loans`` loans."""

    n_bins: list[int]
    max_depth: int
    min_gain: float
    min_weight: float
    n_drawn_features: int
    subsample: float
    branch_loans: int


class _Routes(NamedTuple):
    """Lookup arrays for routing the rows in ``codes`` to child nodes. A leaf routes to itself."""

    codes: np.ndarray
    offset: np.ndarray
    mask: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, fields: np.ndarray, codes: np.ndarray) -> "_Routes":
        is_split = nodes["left"] >= 0
        field = fields.take(nodes["feature"])
        return cls(
            codes.ravel(),
            field["byte"] * codes.shape[1],
            field["mask"] * is_split,
            nodes["cut"].astype(np.uint8) << field["shift"],
            np.where(is_split, nodes["left"], np.arange(len(nodes))),
        )

    def advanced(self, rows: np.ndarray, row_nodes: np.ndarray) -> np.ndarray:
        """Return each row's node after descending one level from ``row_nodes``."""
        code_idx = self.offset.take(row_nodes)
        code_idx += rows
        children = self.left.take(row_nodes)
        children += (
            self.codes.take(code_idx) & self.mask.take(row_nodes)
        ) > self.cut.take(row_nodes)
        return children


def packed_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack rows with feature ``values`` and per-model ``weights`` into pickled blocks."""
    fields = _fields([len(edges) + 1 for edges in thresholds])
    for batch_group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(batch_group)
        values, weights = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T
            for name in ("values", "weights")
        )
        codes = np.zeros((fields["byte"].max() + 1, len(table)), np.uint8)
        for (byte, shift, _), bins in zip(
            fields, map(np.searchsorted, thresholds, values)
        ):
            codes[byte] |= bins.astype(np.uint8) << shift
        for model, weight in enumerate(weights):
            model_rows = np.flatnonzero(weight)
            block = {
                name: table[name].to_numpy()[model_rows]
                for name in ("sign", "margin", "key")
            }
            block["weight"] = weight[model_rows].astype(
                np.min_scalar_type(weight.max())
            )
            block["codes"] = codes.take(model_rows, axis=1)
            yield _serialize_block(block | {"model": model, "fields": fields})


def apply_boosting_steps(
    steps: Sequence[BoostingStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply all ``steps`` to each pickled block and yield the updated blocks."""
    for block in _deserialize_blocks(batches):
        for step in steps:
            block = stepped(step, block)
        yield _serialize_block(block)


def compute_staged_margins(
    steps: Sequence[BoostingStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each pickled block with their margins after each step."""
    for block in _deserialize_blocks(batches):
        for step_idx, step in enumerate(steps):
            block, n_rows = stepped(step, block), len(block["sign"])
            yield pa.record_batch(
                {
                    "model": np.full(n_rows, block["model"], np.int32),
                    "step": np.full(n_rows, step_idx, np.int32),
                    "sign": block["sign"],
                    "margin": block["margin"],
                    "weight": block["weight"].astype(np.int64),
                }
            )


def partition_by_score_range(
    steps: Sequence[BoostingStep], n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `compute_staged_margins` rows as one pickled part per block, step and score range."""
    for block in _deserialize_blocks(batches):
        for step_idx, step in enumerate(steps):
            block = stepped(step, block)
            ranges = ((1 + np.tanh(block["margin"])) / 2 * n_ranges).astype(np.int32)
            for range_id, part in _group_by_key(
                ranges, block["margin"], block["sign"], block["weight"]
            ):
                key = {"model": block["model"], "step": step_idx, "range": range_id}
                yield pa.RecordBatch.from_pylist([key | {"part": pickle.dumps(part)}])


def merge_non_default_runs(parts: pa.Table) -> pa.Table:
    """Merge each run of non-defaults into one row, within a `partition_by_score_range` range."""
    columns = zip(*map(pickle.loads, parts["part"].to_pylist()))
    margin, sign, weight = map(np.concatenate, columns)
    unique_margins, inverse = np.unique(margin, return_inverse=True)
    class_weights = np.array(
        [np.bincount(inverse, weight * (sign == s)) for s in (-1, 1)], np.int64
    )
    has_default = class_weights[1] > 0
    run_starts = np.flatnonzero(has_default | np.append(True, has_default[:-1]))
    run_weights = np.add.reduceat(class_weights, run_starts, axis=1)
    label, run = np.nonzero(run_weights)
    return pa.table(
        {
            name: np.full(len(run), parts[name][0].as_py(), np.int32)
            for name in ("model", "step")
        }
        | {
            "sign": (2 * label - 1).astype(np.int8),
            "margin": unique_margins[run_starts[run]],
        }
        | {"weight": run_weights[label, run]}
    )


def stepped(step: BoostingStep, block: Block) -> Block:
    """Return a copy of the block with its tree's scaled predictions added to the margins."""
    nodes, learning_rate = step
    leaves = _descend(nodes, block)
    return block | {
        "margin": block["margin"] + (learning_rate * compute_node_means(nodes))[leaves]
    }


def compute_node_means(nodes: np.ndarray) -> np.ndarray:
    """Return each node's mean target, or 0 for an empty root."""
    return nodes["total"] / np.maximum(nodes["weight"], 1)


def grow_trees(
    blocks: RDD, n_models: int, params: TreeParams, seed: int, is_first_round: bool
) -> np.ndarray:
    """Fit one tree per model, on signed labels in the first round and negative gradients after."""
    seed %= 1 << 64
    rng = np.random.default_rng(seed)
    fields = _fields(params.n_bins)
    hash_multiplier = rng.integers(1 << 32, dtype=np.uint32) | np.uint32(1)

    def sample_rows(
        nodes: np.ndarray, node_ids: np.ndarray, block: Block
    ) -> tuple[np.ndarray, ...]:
        """Sample rows in ``node_ids``; return node position, codes, weight and weighted target."""
        rows = np.flatnonzero(
            block["key"].view(np.uint32) * hash_multiplier < params.subsample * 2.0**32
        )
        node_pos, rows = _select_node_rows(
            nodes, node_ids, rows, _descend(nodes, block).take(rows)
        )
        columns = (block[name] for name in ("codes", "sign", "weight", "margin"))
        if len(rows) < len(block["sign"]):
            columns = (values.take(rows, axis=-1) for values in columns)
        codes, sign, weight, margin = columns
        target = sign if is_first_round else 4 * sign / (1 + np.exp(2 * sign * margin))
        return (
            node_pos,
            codes,
            weight,
            np.rint(target / _QUANTIZATION_STEP) * _QUANTIZATION_STEP * weight,
        )

    def compute_histograms(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        def aggregate_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
            _freeze_gc_objects()
            parts = (sample_rows(nodes, node_ids, block) for block in partition)
            yield sum(
                _build_histograms(params, fields, len(node_ids), *part)
                for part in parts
            )

        partial_hists = blocks.mapPartitions(aggregate_partition)
        can_collect = blocks.getNumPartitions() <= _MAX_COLLECTED_SUMS
        return (
            sum(partial_hists.collect())
            if can_collect
            else partial_hists.treeReduce(np.add)
        )

    top_nodes, subtree_roots = _grow_levelwise(
        _leaves(n_models), compute_histograms, params, rng, params.branch_loans
    )
    if not len(subtree_roots):
        return top_nodes
    subtree_roots = subtree_roots[
        np.argsort(-top_nodes["weight"][subtree_roots], kind="stable")
    ]

    def group_by_subtree(block: Block) -> Iterator[tuple[int, list[np.ndarray]]]:
        return _group_by_key(*sample_rows(top_nodes, subtree_roots, block))

    def fit_subtree(
        group: tuple[int, Iterable[list[np.ndarray]]],
    ) -> tuple[int, np.ndarray]:
        _freeze_gc_objects()
        root_id = int(subtree_roots[group[0]])
        columns = (np.concatenate(parts, axis=-1) for parts in zip(*group[1]))
        subtree_rng = np.random.default_rng([seed, root_id])
        return root_id, _grow_subtree(
            top_nodes[[root_id]], params, subtree_rng, fields, *columns
        )

    n_tasks_by_size = math.ceil(
        2 * top_nodes["weight"][subtree_roots].sum() / params.branch_loans
    )
    n_tasks = min(
        len(subtree_roots), max(n_tasks_by_size, blocks.context.defaultParallelism)
    )
    subtrees_rdd = (
        blocks.flatMap(group_by_subtree).groupByKey(n_tasks, int).map(fit_subtree)
    )
    subtrees = dict(subtrees_rdd.collect())
    subtrees_rdd.cleanShuffleDependencies()
    return _attach_subtrees(top_nodes, subtrees)


def _grow_subtree(
    root: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
    fields: np.ndarray,
    codes: np.ndarray,
    weight: np.ndarray,
    weighted_target: np.ndarray,
) -> np.ndarray:
    rows, row_nodes = np.arange(len(weight)), np.zeros(len(weight), np.intp)

    def compute_histograms(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Build histograms one level deeper on each call, skipping rows that ended in a leaf."""
        nonlocal rows, row_nodes
        row_nodes = _Routes.of(nodes, fields, codes).advanced(rows, row_nodes)
        is_deepest = nodes["depth"] == nodes["depth"][-1]
        is_active = is_deepest.take(row_nodes)
        if np.count_nonzero(is_active) < _MIN_MOVING_SHARE * len(row_nodes):
            rows, row_nodes = rows.compress(is_active), row_nodes.compress(is_active)
        node_pos, node_rows = _select_node_rows(nodes, node_ids, rows, row_nodes)
        columns = (
            values.take(node_rows, axis=-1)
            for values in (codes, weight, weighted_target)
        )
        return _build_histograms(params, fields, len(node_ids), node_pos, *columns)

    return _grow_levelwise(root, compute_histograms, params, rng, stub_loans=0)[0]


def _grow_levelwise(
    nodes: np.ndarray,
    compute_histograms: Callable[[np.ndarray, np.ndarray], np.ndarray],
    params: TreeParams,
    rng: np.random.Generator,
    stub_loans: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow trees level by level. Return all nodes and the IDs of small nodes deferred as subtrees.

    Uses histogram subtraction: only the smaller child's histogram is computed, and its sibling's is
    derived from the parent's.
    """
    frontier = np.arange(len(nodes))
    subtree_roots = []
    hists = compute_histograms(nodes, frontier)
    node_totals = hists[:, : params.n_bins[0]].sum(axis=1)
    nodes["weight"], nodes["total"] = node_totals.real, node_totals.imag
    while True:
        parents, children = _split_nodes(nodes, frontier, hists, params, rng)
        child_ids = len(nodes) + np.arange(children.size).reshape(-1, 2)
        nodes = np.concatenate([nodes, children.ravel()])
        levels_left = params.max_depth - children["depth"]
        can_split = (levels_left > 0) & (children["weight"] >= 2 * params.min_weight)
        is_deferred = (
            can_split
            & (levels_left > _UNSHUFFLED_LEVELS)
            & (children["weight"] <= stub_loans)
        )
        subtree_roots.append(child_ids[is_deferred])
        can_split &= ~is_deferred
        pairs = np.flatnonzero(can_split.any(axis=1))
        if not len(pairs):
            return nodes, np.concatenate(subtree_roots)
        smaller_child = children["weight"][pairs].argmin(axis=1)
        smaller_hists = compute_histograms(nodes, child_ids[pairs, smaller_child])
        hists = np.concatenate([smaller_hists, hists[parents[pairs]] - smaller_hists])
        child_idx = np.tile(pairs, 2), np.concatenate(
            [smaller_child, 1 - smaller_child]
        )
        frontier = child_ids[child_idx][can_split[child_idx]]
        hists = hists[can_split[child_idx]]


def _split_nodes(
    nodes: np.ndarray,
    frontier: np.ndarray,
    hists: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Update each frontier node in place with the valid split that most reduces variance, if any.

    Returns the positions of the split nodes in ``frontier`` and their child pairs to append.
    """
    n_features = len(params.n_bins)
    candidates = nodes[frontier]
    bin_feature = np.repeat(np.arange(n_features), params.n_bins)
    feature_mask = (
        rng.random((len(candidates), n_features)).argsort(axis=1)
        < params.n_drawn_features
    )
    node_batches = (
        slice(i, i + _NODE_BATCH_SIZE)
        for i in range(0, len(candidates), _NODE_BATCH_SIZE)
    )
    splits = (
        _find_best_splits(hists[batch], feature_mask[batch], params)
        for batch in node_batches
    )
    best_bins, split_scores, child_sums = map(np.concatenate, zip(*splits))

    gains = split_scores / np.maximum(candidates["weight"], 1) ** 2
    parents = np.flatnonzero((gains > 0) & (gains >= params.min_gain))
    best_bins = best_bins[parents]
    node_ids = frontier[parents]
    nodes["feature"][node_ids], nodes["gain"][node_ids] = (
        bin_feature[best_bins],
        gains[parents],
    )
    nodes["cut"][node_ids] = best_bins - np.searchsorted(
        bin_feature, bin_feature[best_bins]
    )
    nodes["left"][node_ids] = len(nodes) + 2 * np.arange(len(node_ids))
    children = _leaves((len(node_ids), 2))
    children["depth"] = candidates["depth"][parents, None] + 1
    children["weight"], children["total"] = (
        child_sums[parents].real,
        child_sums[parents].imag,
    )
    return parents, children


def _find_best_splits(
    hists: np.ndarray, feature_mask: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return each node's best valid bin to split after, its score, and the left and right sums."""
    node_totals = hists[:, : params.n_bins[0]].sum(axis=1, keepdims=True)
    # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
    left = hists.copy()
    left[:, list(accumulate(params.n_bins[:-1]))] -= node_totals
    left.cumsum(axis=1, out=left)
    right = node_totals - left
    is_valid = np.minimum(left.real, right.real) >= max(params.min_weight, 1)
    is_valid &= feature_mask.repeat(params.n_bins, axis=1)
    split_scores = (left.imag * right.real - right.imag * left.real) ** 2
    split_scores /= np.maximum(left.real * right.real, 1)
    split_scores *= is_valid
    best_idx = np.arange(len(hists)), split_scores.argmax(axis=1)
    return (
        best_idx[1],
        split_scores[best_idx],
        np.column_stack([left[best_idx], right[best_idx]]),
    )


def _build_histograms(
    params: TreeParams,
    fields: np.ndarray,
    n_nodes: int,
    node_pos: np.ndarray,
    codes: np.ndarray,
    weight: np.ndarray,
    weighted_target: np.ndarray,
) -> np.ndarray:
    """Build histograms indexed by node and bin, with the bins of all features concatenated.

    Complex values let one pass sum both ``weight`` (real) and ``weighted_target`` (imaginary). Each
    pass fills the joint histogram of a feature bundle, which is then marginalized per feature.
    """
    row_stats = np.empty(len(weight), complex)
    hists = {}
    row_stats.real, row_stats.imag = weight, weighted_target
    bins = codes.take(fields["byte"], axis=0)
    bins &= fields["mask"][:, None]
    bins >>= fields["shift"][:, None]
    max_cells = min(len(weight) // (_ROWS_PER_CELL * n_nodes), _MAX_CELLS)
    for bundle in _bundle_features(params.n_bins, max_cells):
        joint_bin = bins[bundle[0]].astype(np.uint16)
        n_cells = params.n_bins[bundle[0]]
        for feature in bundle[1:]:
            joint_bin *= params.n_bins[feature]
            joint_bin += bins[feature]
            n_cells *= params.n_bins[feature]
        joint_hist = np.zeros(n_nodes * n_cells, complex)
        cell_idx = node_pos * n_cells
        cell_idx += joint_bin
        np.add.at(joint_hist, cell_idx, row_stats)
        for feature in bundle[:-1]:
            joint_hist = joint_hist.reshape(n_nodes, params.n_bins[feature], -1)
            hists[feature], joint_hist = joint_hist.sum(axis=2), joint_hist.sum(axis=1)
        hists[bundle[-1]] = joint_hist.reshape(n_nodes, -1)
    return np.concatenate([hists[feature] for feature in range(len(bins))], axis=1)


def _bundle_features(n_bins: list[int], max_cells: int) -> list[list[int]]:
    """Group features into bundles, each sorted by ascending bin count.

    A bundle with multiple features has at most ``max_cells`` cells in its joint histogram.
    """
    remaining, bundles = (
        sorted(range(len(n_bins)), key=n_bins.__getitem__, reverse=True),
        [],
    )
    while remaining:
        bundle, n_cells = [], 1
        for feature in remaining:
            if not bundle or n_cells * n_bins[feature] <= max_cells:
                bundle.insert(0, feature)
                n_cells *= n_bins[feature]
        bundles.append(bundle)
        remaining = [feature for feature in remaining if feature not in bundle]
    return bundles


def _descend(nodes: np.ndarray, block: Block) -> np.ndarray:
    """Return the leaf that each row reaches in its model's tree."""
    leaves = _traverse_large_nodes(nodes, block)
    is_split = nodes["left"] >= 0
    rows = np.flatnonzero(is_split.take(leaves))
    routes = _Routes.of(nodes, block["fields"], block["codes"])
    row_nodes = leaves.take(rows)
    while len(rows):
        row_nodes = routes.advanced(rows, row_nodes)
        is_active = is_split.take(row_nodes)
        if np.count_nonzero(is_active) < _MIN_MOVING_SHARE * len(row_nodes):
            leaves[rows] = row_nodes
            rows = rows.compress(is_active)
            row_nodes = row_nodes.compress(is_active)
    return leaves


def _traverse_large_nodes(nodes: np.ndarray, block: Block) -> np.ndarray:
    """Return the node each row reaches from the root using only the splits of large nodes.

    Each split is evaluated on a whole feature column. A row's current node is stored as a one-byte
    index into the visited nodes.
    """
    visited = [block["model"]]
    node_pos = np.zeros(len(block["sign"]), np.uint8)
    min_weight = _LARGE_NODE_FRACTION * nodes["weight"][block["model"]]
    for pos, node_id in enumerate(visited):
        feature, cut, left, _, weight, *_ = nodes[node_id].item()
        if left >= 0 and weight >= min_weight and len(visited) < np.iinfo(np.uint8).max:
            byte, shift, mask = block["fields"][feature].item()
            offset = ((block["codes"][byte] & mask) > (cut << shift)).view(np.uint8)
            offset += len(visited) - pos
            offset *= (node_pos == pos).view(np.uint8)
            node_pos += offset
            visited += [left, left + 1]
    return np.take(visited, node_pos)


def _attach_subtrees(
    top_nodes: np.ndarray, subtrees: dict[int, np.ndarray]
) -> np.ndarray:
    parts, n_nodes = [top_nodes], len(top_nodes)
    for root_id, subtree in sorted(subtrees.items()):
        subtree["left"][subtree["left"] >= 0] += n_nodes - 1
        top_nodes[root_id] = subtree[0]
        parts.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return np.concatenate(parts)


def _leaves(shape: int | tuple[int, int]) -> np.ndarray:
    nodes = np.zeros(shape, _NODE_DTYPE)
    nodes["left"] = nodes["feature"] = -1
    return nodes


def _select_node_rows(
    nodes: np.ndarray, node_ids: np.ndarray, rows: np.ndarray, row_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select rows whose node is in ``node_ids``; return each node's position and the row index."""
    node_pos = np.full(len(nodes), -1)
    node_pos[node_ids] = np.arange(len(node_ids))
    matches = np.flatnonzero((node_pos >= 0).take(row_nodes))
    return node_pos.take(row_nodes.take(matches)), rows.take(matches)


def _group_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each distinct key with its matching rows from ``columns``."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, rows in zip(unique_keys.tolist(), np.split(order, starts[1:])):
        yield key, [values.take(rows, axis=-1) for values in columns]


def _fields(n_bins: list[int]) -> np.ndarray:
    """Assign each feature a bit field within a byte, using first-fit decreasing packing."""
    widths = [(count - 1).bit_length() for count in n_bins]
    fields = np.zeros(len(widths), _BIT_FIELD_DTYPE)
    used_bits = [0] * len(widths)
    for feature, width in sorted(enumerate(widths), key=lambda entry: -entry[1]):
        byte = next(
            byte for byte, n_bits in enumerate(used_bits) if n_bits + width <= 8
        )
        fields[feature] = byte, used_bits[byte], ((1 << width) - 1) << used_bits[byte]
        used_bits[byte] += width
    return fields


def _freeze_gc_objects() -> None:
    """Exclude a worker's long-lived objects from the garbage collection that runs after each task.

    Scanning the imported packages takes longer than most of a training run's thousands of tasks.
    """
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        pickle.loads(block.as_py()) for batch in batches for block in batch["block"]
    )
