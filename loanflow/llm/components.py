"""Distributed connected components for graphs too large for a single machine.

Edges are rewritten until every component is a star centered on its smallest node, by alternating
the small-star and large-star steps of Kiveris et al. (2014). The small-star step also contracts
all other edges in the same Arrow batch, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, lit, pmod, xxhash64

from loanflow.frames import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must match `EDGE_SCHEMA`. Edges may point in either direction and be duplicated.
    """
    while True:
        sorted_df = edges_df.repartition("node").sortWithinPartitions("node", "parent")
        edges_df = materialize(sorted_df.mapInArrow(_contract_sorted, EDGE_SCHEMA))
        unconverged_df = materialize(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.distinct().withColumnRenamed("parent", "root")
        grandparents_df = unconverged_df.selectExpr(
            "node AS parent", "lowest AS grandparent"
        )
        edges_df = salted_left_join(
            edges_df, grandparents_df, "parent", spread_by="node"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, using salting to handle skewed keys.

    ``lookup_df`` must be unique on ``join_key``. Rows are salted by ``spread_by``, and each lookup
    row is replicated only for the salts that occur with its key. Nothing is sampled or broadcast.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [join_key, "salt"], "left"
    ).drop("salt")


def build_star_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges ``src[i]``-``dst[i]`` to at most one per node, preserving components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root_mask], "parent": nodes[root[non_root_mask]]}
    )


def _contract_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch with the previous batch's last edge, since a node may span batches."""
    last_edge = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [last_edge, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        last_edge = edges[:, -1:]
        yield build_star_forest(*edges)


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents or both a parent and a child, with their lowest parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        F.max("parent").alias("highest"),
        bool_or(isnull("parent")).alias("has_child"),
    )
    return node_stats_df.filter(
        "lowest < highest OR (lowest = highest AND has_child)"
    ).select("node", "lowest")
