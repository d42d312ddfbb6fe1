"""Build a Merkle manifest: a root digest for the corpus and an inclusion proof per document.

Each source has a tree whose leaves are its documents in ascending id order. The roots of those
trees, ordered by source, are the leaves of a top-level tree. Digests are SHA-256 in lowercase hex.

Leaf positions come from bitmap ranks, so no source has to be sorted or collected. Each level is
reduced by keying every node to a slot in its parent. Proofs propagate down once per parent and
reach their full size only after the last shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    when,
    zeroifnull,
)

from loanflow.frames import materialize
from loanflow.functions.columns import column
from loanflow.llm.bitmap_rank import with_positions
from loanflow.operators.ranking import with_rank

FANOUT = 16

# Columns hashed into each leaf digest, in order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_digest(**overrides: Column) -> Column:
    """Hash a row's `LEAF_FIELDS`, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (overrides.get(name, col(name)).cast("string") for name in LEAF_FIELDS)
    length_prefixed = (concat(octet_length(text), lit(":"), text) for text in texts)
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root by hashing a leaf with the proof's siblings, level by level."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered leaf to root and left to right."""
    return sha2(
        array_join(transform(proof, lambda step: concat(step.left, step.right)), ""),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """The materialized tree levels above the leaves, lowest first, and the ``root`` digest.

    While a tree has multiple nodes, each group of ``fanout`` consecutive nodes is hashed into a
    parent, even a trailing group of one. A single remaining node is the root and is not rehashed.
    The first ``n_source_levels`` levels belong to the per-source trees.

    A null source sorts first and is distinct from an empty string. Null ids also sort first, and
    ties on id are broken by leaf digest; duplicate rows each get a leaf. An empty table has no root
    and no proofs. Columns outside `LEAF_FIELDS` are not hashed.
    """

    levels: list[DataFrame]
    n_source_levels: int
    fanout: int
    root: str | None

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fanout: int = FANOUT,
        extra_cols: Mapping[str, Column] | None = None,
    ) -> "Manifest":
        """Hash all rows in one scan. ``extra_cols`` are small values passed through to `proofs`."""
        if fanout < 2:
            raise ValueError(f"a tree needs a fanout of at least 2, got {fanout}")
        doc_id = col("doc_id").cast("bigint")
        source = col("source").cast("string")
        extra_fields = (value.alias(name) for name, value in (extra_cols or {}).items())
        leaves = docs.select(
            coalesce(concat(lit("+"), source), lit("")).alias("tree"),
            doc_id.alias("doc_id"),
            leaf_digest().alias("digest"),
            struct(doc_id.alias("doc_id"), *extra_fields).alias("row"),
        )
        indexed_leaves = with_positions(materialize(leaves), "tree", tie_break="digest")
        *lower_levels, source_roots = _build_tree_levels(
            _build_parent_level(indexed_leaves, fanout, "row"), fanout
        )

        n_sources = source_roots.count()
        indexed_roots = with_rank(
            source_roots, ["tree"], "position", n_sources
        ).withColumns(
            {"tree": lit(""), "position": col("position") - 1, "width": lit(n_sources)}
        )
        levels = [*lower_levels, *_build_tree_levels(indexed_roots, fanout)]
        root_row = levels[-1].select("digest").first()
        return cls(levels, len(lower_levels) + 1, fanout, root_row and root_row.digest)

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` per ``source``. Compare across corpora to find changed sources."""
        source_roots = self.levels[self.n_source_levels - 1]
        return source_roots.select(
            _source_from_tree_key(), col("digest").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each row's id, extra columns, source, ``leaf``, ``subroot``, ``root`` and proof.

        ``proof`` lists the ``left`` and ``right`` siblings at each level, from leaf to root.
        """
        *lower_levels, root_level = self.levels
        nodes = root_level.selectExpr(
            "*", f"{_EMPTY_PROOF_SQL} AS proof", "digest AS subroot"
        )
        for height, level in reversed(list(enumerate(lower_levels, 1))):
            parents = nodes.selectExpr(
                "run AS parent", "siblings AS around", "proof", "subroot"
            )
            nodes = level.withColumn("parent", _sibling_group_key(self.fanout)).join(
                parents, "parent"
            )
            nodes = nodes.withColumn(
                "proof", _prepend_proof_step("around", f"position % {self.fanout}")
            )
            if height == self.n_source_levels:
                nodes = nodes.withColumn("subroot", col("digest"))
        return nodes.select("*", posexplode("slots").alias("slot", "leaf")).select(
            "leaf.row.*",
            _source_from_tree_key(),
            col("leaf.digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            _prepend_proof_step("siblings", "slot").alias("proof"),
        )


def verify_texts(docs: DataFrame, received_col: str, fanout: int = FANOUT) -> DataFrame:
    """Verify the texts in ``received_col`` against the manifest of the original rows.

    Returns `Manifest.proofs` plus ``folded_root``, the root recomputed from each received text and
    its row's proof, and ``verified``, whether that matches the manifest root.
    """
    received_text = column(received_col)
    changed_leaf = when(
        ~received_text.eqNullSafe(col("text")), leaf_digest(text=received_text)
    )
    proofs = Manifest.of(docs, fanout, {"other_leaf": changed_leaf}).proofs()
    computed_root = compute_root_from_proof(
        coalesce("other_leaf", "leaf"), col("proof")
    )
    result_df = proofs.withColumn("folded_root", computed_root).drop("other_leaf")
    return result_df.withColumn("verified", col("folded_root") == col("root"))


def _build_tree_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Materialize ``nodes`` and each parent level until every tree is reduced to one node."""
    levels = [materialize(nodes)]
    (max_width,) = levels[0].agg(zeroifnull(F.max("width"))).first()
    while fanout ** (len(levels) - 1) < max_width:
        levels.append(materialize(_build_parent_level(levels[-1], fanout)))
    return levels


def _build_parent_level(nodes: DataFrame, fanout: int, *extra_cols: str) -> DataFrame:
    """Build one parent node per sibling group (``run``).

    ``slots`` holds the children's digests and ``extra_cols``. The root of a completed tree is
    promoted unchanged, with null ``siblings``.
    """
    entry = struct(
        (col("position") % fanout).cast("int"), struct("digest", *extra_cols)
    )
    sibling_groups = nodes.groupBy(
        _sibling_group_key(fanout).alias("run"), "width"
    ).agg(map_from_entries(collect_list(entry)).alias("by_slot"))
    slots_sql = (
        "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot]) AS slots"
    )
    return sibling_groups.selectExpr("run", "width AS n_below", slots_sql).selectExpr(
        "run",
        "slots",
        "if(n_below > 1, slots.digest, NULL) AS siblings",
        "if(n_below > 1, sha2(array_join(slots.digest, ''), 256), slots[0].digest) AS digest",
        "run.tree",
        "run.number AS position",
        f"(n_below + {fanout - 1}) DIV {fanout} AS width",
    )


def _sibling_group_key(fanout: int) -> Column:
    return expr(f"struct(tree, position DIV {fanout} AS number)")


def _source_from_tree_key() -> Column:
    return expr("if(run.tree = '', NULL, substr(run.tree, 2)) AS source")


def _prepend_proof_step(siblings_col: str, slot_sql: str) -> Column:
    """Prepend to ``proof`` the step for the node at index ``slot_sql`` in ``siblings_col``."""
    left = f"array_join(slice({siblings_col}, 1, int({slot_sql})), '')"
    right = f"array_join(slice({siblings_col}, int({slot_sql}) + 2, size({siblings_col})), '')"
    step = f"struct({left} AS left, {right} AS right)"
    return expr(f"if({siblings_col} IS NULL, proof, array({step}) || proof)")
