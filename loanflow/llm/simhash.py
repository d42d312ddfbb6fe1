"""Near-duplicate detection with SimHash (Charikar 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has one posting list per byte position and value. The Hamming distance is computed only for
candidate pairs that appear together in at least ``8 - d`` posting lists.

A global index would have only 2,048 posting lists, so it is sharded. A near-duplicate pair has at
least half of its guaranteed matching bytes in one half of the fingerprint. Each such combination of
positions is an *anchor*, and a shard holds the fingerprints that match on an anchor. An oversized
shard is split by dividing its unmasked bits into ``d + 1`` parts, at least one of which must match
for any near-duplicate pair. Sharding therefore loses no edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
    to_json,
)
from xxhash import xxh64_digest

from loanflow.frames import materialize
from loanflow.functions.columns import nested_literal
from loanflow.llm.batches import chunks, apply_row_udf, concat_ranges
from loanflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    salted_left_join,
    build_star_forest,
)
from loanflow.operators.combine import lookup_join, measure_table_size
from loanflow.operators.ranking import top_n_per_key

_SHARD_KEY_COLS = ["anchor", "mask", "bits"]
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``shard_size`` affects performance only."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 6:
            raise ValueError(
                "a shingle needs a word, and max_distance must be from 0 to 6"
            )
        if self.shard_size < 2**self.max_distance:
            raise ValueError(
                "shards cannot be split below 2 ** max_distance fingerprints"
            )

    @property
    def min_shared_bytes(self) -> int:
        """The number of byte positions guaranteed to match in any near-duplicate pair."""
        return 8 - self.max_distance

    @property
    def anchor_bytes(self) -> int:
        """The number of matching bytes guaranteed to be in the same half of the fingerprint."""
        return (self.min_shared_bytes + 1) // 2


def fingerprint(text: Column, simhash: SimHash = SimHash()) -> Column:
    """Compute a 64-bit SimHash as a bigint, setting each bit by strict majority of shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    counts as one shingle, and a text without words has fingerprint 0.
    """
    return apply_row_udf(partial(_fingerprint, simhash), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are
    deduplicated first, so exact copies add no search cost. Null and empty texts form one group.
    Rows with a null id are matched like any other, but never supply the ``component_id``, which is
    null only if all ids in the group are null. Other columns are not read.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text"), simhash).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_spanning_edges(nodes.select("node"), simhash))
    nodes_with_root = nodes.join(roots.hint("merge"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = salted_left_join(
        nodes_with_root, component_ids, "root", spread_by="node"
    ).select("node", "component_id")
    return salted_left_join(
        fingerprints, node_components, "node", spread_by="doc_id"
    ).selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`.

    Rows with the same id are kept or dropped together, and are deduplicated if their text also
    matches. Rows with a null id are always kept.
    """
    keep_flags = (
        find_near_duplicate_groups(docs, simhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n_rows")
        )
    )
    affected_ids = materialize(keep_flags.filter("NOT stays OR n_rows > 1"))
    result_df = lookup_join(
        docs, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("stays").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_df = lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
        packed_df = duplicates_df.select("doc_id", "text", struct("*").alias("row"))
        deduped_df = top_n_per_key(packed_df, ["doc_id", "text"], [to_json("row")], 1)
        result_df = result_df.unionByName(deduped_df.select("row.*"))
    return result_df.to(docs.schema.toNullable())


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return edges spanning each near-duplicate component of the distinct fingerprints in ``node``.

    Each task reduces its verified pairs to a forest, so a dense component yields few rows. Shards
    are sorted first so that a retried task produces the same forest; mixing partial output from two
    different forests could disconnect a component.
    """
    shards = _shard_fingerprints(fingerprints, simhash).groupBy(*_SHARD_KEY_COLS)
    members = shards.agg(collect_list("node").alias("members")).filter(
        "size(members) > 1"
    )
    sorted_df = members.sortWithinPartitions(*_SHARD_KEY_COLS).select(
        "anchor", "members"
    )
    return sorted_df.mapInArrow(partial(_find_shard_edges, simhash), EDGE_SCHEMA)


def _fingerprint(simhash: SimHash, text: bytes) -> int:
    words = text.lower().split()
    width = min(simhash.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(simhash.seed))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def _shard_fingerprints(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return one row per fingerprint and shard it belongs to, splitting shards over ``shard_size``."""
    anchors = [
        _make_bitmask(
            [8 * position + bit for position in positions for bit in range(8)]
        )
        for half in (range(4), range(4, 8))
        for positions in combinations(half, simhash.anchor_bytes)
    ]
    members = fingerprints.withColumn(
        "anchor", explode(nested_literal(anchors, "array<bigint>"))
    )
    members = members.withColumn("mask", col("anchor"))
    completed_dfs = []
    while True:
        members = members.withColumn("bits", expr("node & mask"))
        sizes = members.groupBy(*_SHARD_KEY_COLS).count()
        oversized_shards = materialize(
            sizes.filter(col("count") > simhash.shard_size).select(*_SHARD_KEY_COLS)
        )
        if oversized_shards.isEmpty():
            return reduce(DataFrame.unionByName, [*completed_dfs, members])
        join_oversized = partial(
            lookup_join, lookup_bytes=measure_table_size(oversized_shards).n_bytes
        )
        completed_dfs.append(
            join_oversized(members, oversized_shards, _SHARD_KEY_COLS, "left_anti")
        )
        # Masks depend only on the split depth, so there are few to collect regardless of the data.
        masks = [
            row.mask for row in oversized_shards.select("mask").distinct().collect()
        ]
        refined_masks = {
            mask: _refine_mask(mask, simhash.max_distance + 1) for mask in masks
        }
        split_df = join_oversized(
            members, oversized_shards, _SHARD_KEY_COLS, "left_semi"
        ).withColumn(
            "mask",
            explode(
                nested_literal(refined_masks, "map<string, array<bigint>>")[
                    expr("string(mask)")
                ]
            ),
        )
        members = materialize(split_df.drop("bits").distinct())


def _make_bitmask(bits: list[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _refine_mask(mask: int, n_parts: int) -> list[int]:
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    return [
        mask | _make_bitmask(unmasked_bits[part::n_parts]) for part in range(n_parts)
    ]


def _find_shard_edges(
    simhash: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for chunk in chunks(sizes**2, _PAIR_BATCH_SIZE):
            nodes = batch["members"][chunk].flatten().to_numpy()
            shard_ids = np.repeat(np.arange(len(sizes))[chunk], sizes[chunk])
            left, right, match_counts = _count_matching_bytes(
                nodes, shard_ids, batch["anchor"].to_numpy()[shard_ids]
            )
            is_candidate = (
                match_counts + simhash.anchor_bytes >= simhash.min_shared_bytes
            )
            left = nodes[left[is_candidate]]
            right = nodes[right[is_candidate]]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= simhash.max_distance
            )
            yield build_star_forest(left[is_match], right[is_match])


def _count_matching_bytes(
    nodes: np.ndarray, shard_ids: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return same-shard index pairs with matching bytes outside the anchor, and the match counts."""
    encoded_pairs = []
    for shift in range(0, 64, 8):
        entries = np.flatnonzero(anchors >> shift & 0xFF == 0)
        posting_keys = shard_ids[entries] << 8 | nodes[entries] >> shift & 0xFF
        order = np.argsort(posting_keys, kind="stable")
        entries = entries[order]
        posting_keys = posting_keys[order]
        list_starts = np.searchsorted(posting_keys, posting_keys)
        n_before = np.arange(len(entries)) - list_starts
        encoded_pairs.append(
            np.repeat(entries, n_before) * len(nodes)
            + entries[concat_ranges(list_starts, n_before)]
        )
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    return *np.divmod(pairs, len(nodes)), match_counts
