"""Gradient boosting on a large training set, cached once using at most one byte per feature.

The loss function, split criterion and hyperparameters match ``GBTClassifier``. Only the random
sampling differs from MLlib's.
"""

import math
import pickle
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id, rand

from loanflow.frames import get_shared_dir
from loanflow.models.binning import FEATURES_COL
from loanflow.models.histograms import (
    TreeParams,
    BoostingStep,
    grow_trees,
    compute_node_means,
    packed_blocks,
    stepped,
)
from loanflow.models.training_set import WEIGHT, TrainingSet

# Approximate number of loans sampled to find split thresholds. A bin index must fit in one byte.
_SAMPLED_LOANS, _MAX_VALUES = 20_000, 256

_BRANCH_LOANS = 200_000
_ROUNDS_PER_CHECKPOINT = 20


class Blocks(NamedTuple):
    """A ``table`` of pickled blocks for ``n_models`` models, binned using ``thresholds``."""

    table: DataFrame
    thresholds: list[np.ndarray]
    n_models: int

    @classmethod
    def of(
        cls, train: TrainingSet, weight_cols: list[Column], margin: Column | float = 0.0
    ) -> "Blocks":
        """Build blocks for one model per weight column, with ``margin`` as the initial margin."""
        thresholds = _compute_split_thresholds(train)
        blocks_df = build_blocks(
            train.rows, train.label, thresholds, weight_cols, margin
        )
        return cls(blocks_df, thresholds, len(weight_cols))


@dataclass
class BlockFit:
    """Training state for ``n_models`` models fitted on the same rows with different weights.

    Blocks are checkpointed periodically, so losing an executor does not lose any fitted trees.
    """

    blocks: RDD
    thresholds: list[np.ndarray]
    n_models: int
    rules: TreeParams
    eta: float
    seed: int
    n_rounds: int = 0
    superseded: RDD | None = None

    @classmethod
    def of(
        cls,
        start: Blocks,
        n_loans: float,
        tree_params: dict,
        eta: float,
        seed: int,
        n_rounds: int = 0,
    ) -> "BlockFit":
        """Initialize from ``start``, with ``n_loans`` loans per model and ``n_rounds`` complete."""
        blocks_df, thresholds, n_models = start
        get_shared_dir(blocks_df.sparkSession)
        feature_fraction = float(tree_params["featureSubsetStrategy"])
        params = TreeParams(
            n_bins=[len(splits) + 1 for splits in thresholds],
            max_depth=tree_params["maxDepth"],
            min_gain=tree_params["minInfoGain"],
            min_weight=tree_params["minWeightFractionPerNode"] * n_loans,
            n_drawn_features=math.ceil(feature_fraction * len(thresholds)),
            subsample=tree_params["subsamplingRate"],
            branch_loans=_BRANCH_LOANS,
        )
        blocks = blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return cls(blocks, thresholds, n_models, params, eta, seed, n_rounds)

    def add_round(self) -> BoostingStep:
        """Fit the next tree for each model. As in MLlib, the first tree has no shrinkage."""
        is_first_round = not self.n_rounds
        seed = self.seed + self.n_rounds
        nodes = grow_trees(self.blocks, self.n_models, self.rules, seed, is_first_round)
        step = nodes, 1.0 if is_first_round else self.eta
        if self.superseded is not None:
            self.superseded.unpersist()
        self.superseded, self.blocks = self.blocks, self.blocks.map(
            partial(stepped, step)
        )
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.n_rounds += 1
        if self.n_rounds % _ROUNDS_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        return step

    def release(self) -> None:
        """Unpersist the cached blocks."""
        for blocks in filter(None, (self.superseded, self.blocks)):
            blocks.unpersist()

    def described(self, nodes: np.ndarray) -> pa.Table:
        """Return a round's nodes with bins mapped to thresholds; see `saved_trees.GrownTree`."""
        bin_offsets = np.cumsum([0, *self.rules.n_bins[:-1]])
        upper_bounds = np.concatenate([[*splits, np.inf] for splits in self.thresholds])
        return pa.table(
            {name: nodes[name].copy() for name in ("left", "feature", "weight", "gain")}
            | {
                "id": np.arange(len(nodes), dtype=np.int32),
                "threshold": upper_bounds[bin_offsets[nodes["feature"]] + nodes["cut"]],
                "prediction": compute_node_means(nodes),
            }
        )


def build_blocks(
    features_df: DataFrame,
    label: str,
    thresholds: list[np.ndarray],
    weight_cols: list[Column],
    margin: Column | float = 0.0,
) -> DataFrame:
    """Bin rows into pickled blocks, replicating each row per model where its weight is nonzero."""
    input_df = features_df.select(
        vector_to_array(col(FEATURES_COL)).alias("values"),
        array(*weight_cols).cast("array<bigint>").alias("weights"),
        (2 * col(label) - 1).cast("tinyint").alias("sign"),
        lit(margin).alias("margin"),
        F.hash(monotonically_increasing_id()).alias("key"),
    )
    return input_df.mapInArrow(partial(packed_blocks, thresholds), "block binary")


def _compute_split_thresholds(train: TrainingSet) -> list[np.ndarray]:
    """Compute each feature's split thresholds as midpoints between its distinct sampled values."""
    is_sampled = rand(seed=0) < col(WEIGHT) * (_SAMPLED_LOANS / train.n_rows)
    sample = (
        train.rows.filter(is_sampled)
        .select(vector_to_array(col(FEATURES_COL)))
        .toArrow()[0]
    )
    by_feature = (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, len(train.features)).T
    )
    distinct = [
        vals[:: math.ceil(len(vals) / _MAX_VALUES)]
        for vals in map(np.unique, by_feature)
    ]
    return [(vals[:-1] + vals[1:]) / 2 for vals in distinct]
