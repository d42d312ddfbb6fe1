"""Read tree nodes and add trees to MLlib GBT models, which only the saved model format allows."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from loanflow.frames import create_small_df
from loanflow.session import run_concurrently
from loanflow.sources.storage import DataRoot

# MLlib's margins are half the log-odds.
LOG_ODDS_PER_MARGIN = 2

# One row per node, parents first, with ``id``, ``weight``, ``prediction`` and the split's ``gain``,
# ``feature``, ``threshold`` and ``left`` child ID. The right child's ID is ``left + 1``.
GrownTree = pa.Table


def read_node_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per node of the model saved at ``path``. Each tree's IDs are in preorder."""
    return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


@dataclass(frozen=True)
class Nodes:
    """The nodes of all trees as flat arrays, with parents before their children.

    ``parent`` is -1 for a root and ``feature`` is -1 for a leaf. ``term`` is a leaf's contribution
    to the log-odds. Leaf ``k`` of tree ``t``, as indexed by ``leafCol``, is
    ``leaves[first_leaf[t] + k]``.
    """

    parent: np.ndarray
    feature: np.ndarray
    term: np.ndarray
    leaves: np.ndarray
    first_leaf: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> "Nodes":
        """Save the model and collect its nodes, which use less memory than the model itself."""
        nodes_df = read_node_table(
            spark, DataRoot.scratch(spark, "nodes").save("trees", model)
        )
        cols = [
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            "prediction",
        ]
        table = (
            nodes_df.select(*cols)
            .toArrow()
            .sort_by([(key, "ascending") for key in cols[:2]])
        )
        tree_id, node_id, left, right, feature, prediction = (
            c.to_numpy() for c in table.columns
        )
        splits = np.flatnonzero(left >= 0)
        leaves = np.flatnonzero(left < 0)
        parent = np.full(len(tree_id), -1)
        for child in (left, right):
            parent[splits + (child - node_id)[splits]] = splits
        weights = np.array(model.treeWeights)
        first_leaf = np.searchsorted(tree_id[leaves], np.arange(len(weights)))
        contribution = LOG_ODDS_PER_MARGIN * weights[tree_id] * prediction
        return cls(parent, feature, contribution, leaves, first_leaf)


def append_trees(
    spark: SparkSession,
    model: GBTClassificationModel,
    new_trees: Sequence[RandomForestRegressionModel] | Sequence[GrownTree],
    weight: float,
    n_trees: int,
) -> GBTClassificationModel:
    """Return a model of the trees in ``model`` followed by ``new_trees``, truncated to ``n_trees``.

    Each entry of ``new_trees`` holds a single tree. MLlib can only build a model from existing
    trees by loading it, so this unions their node tables and loads the result.
    """
    root = DataRoot.scratch(spark, "trees")
    weights = model.treeWeights
    is_arrow = any(isinstance(tree, GrownTree) for tree in new_trees)
    models = {0: model} | dict(
        zip(range(len(weights), n_trees), [] if is_arrow else new_trees)
    )
    save_tasks = [
        partial(root.save, str(offset), submodel) for offset, submodel in models.items()
    ]
    paths = run_concurrently(spark, save_tasks)

    offset_expr = "int(regexp_extract(_metadata.file_path, '/([0-9]+)/data/[^/]*$'))"
    nodes_df = spark.read.parquet(*(f"{path}/data" for path in paths))
    nodes_df = nodes_df.selectExpr(f"treeID + {offset_expr} AS treeID", "nodeData")
    if is_arrow:
        nodes_df = nodes_df.unionByName(_to_mllib_nodes(spark, new_trees, len(weights)))
    return _load_model_from_nodes(
        root, nodes_df, [*weights, *[weight] * len(new_trees)][:n_trees]
    )


def replace_trees(
    spark: SparkSession,
    model: GBTClassificationModel,
    new_trees: Sequence[GrownTree],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Return a model with the params of ``model`` and its trees replaced by ``new_trees``."""
    root = DataRoot.scratch(spark, "trees")
    root.save("0", model)
    return _load_model_from_nodes(root, _to_mllib_nodes(spark, new_trees, 0), weights)


def _to_mllib_nodes(
    spark: SparkSession, trees: Sequence[GrownTree], start_id: int
) -> DataFrame:
    """Convert Arrow trees to MLlib's node table, with tree IDs starting at ``start_id``.

    Impurity is not needed for scoring, so it is set to just the node's own gain.
    """
    trees_with_ids = (
        tree.append_column("treeID", pa.array(np.full(len(tree), tree_id, np.int32)))
        for tree_id, tree in enumerate(trees, start_id)
    )
    node_expr = """struct(
        id, prediction, gain AS impurity,
        array(weight, weight * prediction, weight * (prediction * prediction + gain)) impurityStats,
        bigint(weight) AS rawCount, gain,
        `left` AS leftChild, if(`left` < 0, -1, `left` + 1) AS rightChild,
        struct(
            feature AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 numCategories
        ) AS split)"""
    nodes_df = spark.createDataFrame(pa.concat_tables(trees_with_ids).combine_chunks())
    return nodes_df.selectExpr("treeID", f"{node_expr} AS nodeData")


def _load_model_from_nodes(
    root: DataRoot, nodes_df: DataFrame, weights: Sequence[float]
) -> GBTClassificationModel:
    """Build a model from ``nodes_df`` with one tree per weight, using the metadata in ``root/0``."""
    spark, n_trees = root.spark, len(weights)
    tree_metadata_df = root.read("0/treesMetadata")
    _, tree_metadata, _ = tree_metadata_df.first()
    tree_rows = (
        dict(zip(tree_metadata_df.columns, (tree_id, tree_metadata, weight)))
        for tree_id, weight in enumerate(weights)
    )
    model_metadata = json.loads(spark.read.text(root.path("0/metadata")).first().value)
    model_metadata["numTrees"] = model_metadata["paramMap"]["maxIter"] = n_trees

    output_root = root.child("joined")
    output_root.store("data", nodes_df.filter(f"treeID < {n_trees}"))
    output_root.store(
        "treesMetadata", create_small_df(spark, tree_rows, tree_metadata_df.schema)
    )
    output_root.write_json("metadata/part-00000", model_metadata)
    return GBTClassificationModel.load(output_root.location)
