"""Explain scores by attributing each split on a loan's decision paths to its feature."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from loanflow.functions.columns import nested_literal
from loanflow.models.boosting import LEAVES, LOG_ODDS, DefaultModel
from loanflow.models.saved_trees import Nodes


def explain(
    model: DefaultModel,
    loans: DataFrame,
    background_df: DataFrame,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per loan and feature with its contribution to the uncalibrated ``log_odds``.

    A node's value is its tree's mean output over the loans in ``background_df`` (usually the
    training set) that reach it. A split contributes the chosen child's value minus the parent's, so
    ``base_value`` (the mean background log-odds) plus a loan's contributions equals its log-odds.
    ``reason_rank`` is 1 for the feature that increases risk the most; ties are broken by name.

    The background data is aggregated to a count per leaf. ``loans`` is not shuffled.
    """
    nodes = Nodes.of(loans.sparkSession, model.trees)
    node_values = _compute_node_values(
        nodes, _count_loans_per_leaf(model, nodes, background_df)
    )
    reasons = zip_with(
        _compute_contributions(nodes, node_values, len(model.features)),
        nested_literal(model.features, "array<string>"),
        lambda value, name: struct(-value, name.alias("name"), value.alias("value")),
    )
    return (
        model.with_outputs(model.bins.transform(loans), LOG_ODDS, LEAVES)
        .select(
            *keep_cols,
            LOG_ODDS,
            posexplode(sort_array(reasons)).alias("place", "reason"),
        )
        .select(
            *keep_cols,
            F.col("reason.name").alias("feature_name"),
            LOG_ODDS,
            lit(float(node_values[nodes.parent < 0].sum())).alias("base_value"),
            F.col("reason.value").alias("contribution"),
            (F.col("place") + 1).alias("reason_rank"),
        )
    )


def _count_loans_per_leaf(
    model: DefaultModel, nodes: Nodes, loans: DataFrame
) -> np.ndarray:
    """Return the number of loans in each leaf, indexed by node ID (0 for internal nodes)."""
    leaves_df = model.with_outputs(model.bins.transform(loans), LEAVES)
    counts_df = leaves_df.select(posexplode(LEAVES)).groupBy("pos", "col").count()
    tree, leaf, count = (col.to_numpy() for col in counts_df.toArrow().columns)
    return np.bincount(
        nodes.leaves[nodes.first_leaf[tree] + leaf], count, len(nodes.parent)
    )


def _compute_node_values(nodes: Nodes, leaf_counts: np.ndarray) -> np.ndarray:
    """Return each node's count-weighted mean leaf value. Empty nodes keep their training mean."""
    counts, sums = np.zeros((2, len(nodes.parent)))
    leaves = node_ids = nodes.leaves
    while len(node_ids):
        np.add.at(counts, node_ids, leaf_counts[leaves])
        np.add.at(sums, node_ids, leaf_counts[leaves] * nodes.term[leaves])
        has_parent = nodes.parent[node_ids] >= 0
        leaves = leaves[has_parent]
        node_ids = nodes.parent[node_ids[has_parent]]
    return np.divide(sums, counts, out=nodes.term.copy(), where=counts > 0)


def _compute_contributions(
    nodes: Nodes, node_values: np.ndarray, n_features: int
) -> Column:
    """Sum each feature's contributions along the paths from a loan's leaves to the roots."""
    parent = nodes.parent
    leaves = nodes.leaves
    leaf_offsets = nodes.first_leaf
    deltas = node_values - node_values[parent]
    split_features = nodes.feature[parent]

    def sum_path_contributions(loan_leaves: pa.Array) -> pa.Array:
        leaf_indices = loan_leaves.flatten().to_numpy().reshape(-1, len(leaf_offsets))
        node_ids = leaves[leaf_indices + leaf_offsets].ravel()
        rows = np.repeat(np.arange(len(leaf_indices)), len(leaf_offsets))
        sums = np.zeros(len(leaf_indices) * n_features)
        while (has_parent := parent[node_ids] >= 0).any():
            rows = rows[has_parent]
            node_ids = node_ids[has_parent]
            sums += np.bincount(
                rows * n_features + split_features[node_ids],
                deltas[node_ids],
                len(sums),
            )
            node_ids = parent[node_ids]
        return pa.FixedSizeListArray.from_arrays(sums, n_features).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(sum_path_contributions, "array<double>")(LEAVES)
