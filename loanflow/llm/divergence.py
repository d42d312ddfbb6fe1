"""Compare term distributions between the sources of a language and find their distinctive terms.

Each language's counts form a sparse source-by-term matrix. Smoothing gives all zero-count cells in
a row the same share, so only nonzero cells are stored, in quadtrees. Rows and columns are sorted by
descending count, which clusters the empty cells into large quadrants.

Spark partitioning replaces the top levels of the tree: the matrix is split into row bands, each
band is split into square tiles, and empty tiles are omitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
)

from loanflow.frames import materialize, materialize_columns
from loanflow.llm.quadtree import TILE_SIZE, Tile, encode, row_distances
from loanflow.llm.term_counts import GROUP_COLS, term_counts
from loanflow.operators.combine import lookup_join
from loanflow.operators.ranking import top_n_per_key, with_group_rank

# Shares are fixed-point integers at this scale, so sums are exact regardless of order.
SHARE_SCALE = 1_000_000_000

_QUADTREE_TYPE = pa.struct({"bits": pa.binary(), "shares": pa.list_(pa.int64())})


@dataclass(frozen=True)
class SourceProfiles:
    """Smoothed term shares (relative frequencies) per source and language.

    A language's vocabulary is the ``V`` terms that meet the minimum document frequency. Given ``N``
    total occurrences of those terms and smoothing ``s``, a term's share is
    ``1 + floor(SHARE_SCALE * (count + s) / (N + s * V))``. ``groups`` has one row per source and
    language, and ``cells`` has one per nonzero count.

    A null text, language or source is treated as empty. Duplicate rows are all counted, groups
    with no terms are still compared, and empty input produces empty results.
    """

    groups: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, min_docs: int = 30, smoothing: int = 5
    ) -> "SourceProfiles":
        """Profile the full texts in one scan, reading only ``text``, ``lang`` and ``source``."""
        if smoothing < 1:
            raise ValueError(f"smoothing must be at least 1, got {smoothing}")

        def smoothed_share(count_sql: str, total_sql: str) -> Column:
            numerator_sql = (
                f"CAST({count_sql} + {smoothing} AS decimal(20)) * {SHARE_SCALE}"
            )
            return expr(
                f"1 + ({numerator_sql}) DIV greatest({total_sql} + {smoothing} * n_terms, 1)"
            )

        counts = materialize_columns(term_counts(docs))
        vocabulary = _build_vocabulary(counts, min_docs)
        vocab_counts = materialize_columns(
            counts.drop("n_docs").join(vocabulary, ["lang", "term"])
        )
        indexed_groups = _index_groups(
            counts.filter("term IS NULL"), vocab_counts, vocabulary
        )
        groups = materialize(
            indexed_groups.withColumn("empty_share", smoothed_share("0", "total"))
        )
        cells = lookup_join(vocab_counts, groups, GROUP_COLS, "inner").select(
            *GROUP_COLS,
            *("term", "row", "column", "n_bands"),
            smoothed_share("count", "total").alias("share"),
            smoothed_share("lang_count", "lang_total").alias("lang_share"),
        )
        return cls(groups, cells)

    def distances(self) -> DataFrame:
        """Return the L1 ``distance`` from each source to every ``other`` source in its language.

        The distance sums absolute share differences over the vocabulary. Terms absent from both
        sources are never visited, as each contributes the difference between the two empty shares.
        ``rank`` is 1 for the most distant source, with ties broken by name.
        """
        other_groups = self.groups.selectExpr(
            "lang",
            f"row DIV {TILE_SIZE} AS other_band",
            "row AS other_row",
            "source AS other",
            "empty_share AS other_empty_share",
        )
        pairs = (
            self.groups.withColumn("other_band", _explode_bands())
            .join(other_groups, ["lang", "other_band"])
            .filter("row != other_row")
            .selectExpr(
                "*", "least(row, other_row) AS low", "greatest(row, other_row) AS high"
            )
        )
        unvisited_sql = (
            "(n_terms - zeroifnull(n_visited)) * abs(empty_share - other_empty_share)"
        )
        distances_df = pairs.join(
            self._visited(), ["lang", "low", "high"], "left"
        ).selectExpr(
            *GROUP_COLS, "other", f"zeroifnull(visited) + {unvisited_sql} AS distance"
        )
        rank_window = Window.partitionBy(*GROUP_COLS).orderBy(desc("distance"), "other")
        return distances_df.withColumn("rank", row_number().over(rank_window))

    def distinctive_terms(self, n_terms: int = 50) -> DataFrame:
        """Return each source's top terms by ``excess`` over their language-wide share."""
        excess_df = self.cells.selectExpr(
            *GROUP_COLS, "term", "share - lang_share AS excess"
        )
        order_by = [desc("excess"), "term"]
        return top_n_per_key(
            excess_df.filter("excess > 0"), GROUP_COLS, order_by, n_terms, "rank"
        )

    def _tiles(self) -> DataFrame:
        tile_coords = f"row DIV {TILE_SIZE} AS band", f"column DIV {TILE_SIZE} AS tile"
        cell_sql = f"struct(row % {TILE_SIZE} AS row, column % {TILE_SIZE} AS column, share) AS cell"
        encode_udf = arrow_udf(_encode_tiles, "bits binary, shares array<bigint>")
        return (
            self.cells.selectExpr("lang", "n_bands", *tile_coords, cell_sql)
            .groupBy("lang", "n_bands", "band", "tile")
            .agg(collect_list("cell").alias("cells"))
            .select(
                "lang", "n_bands", "band", "tile", encode_udf("cells").alias("tree")
            )
        )

    def _visited(self) -> DataFrame:
        """Return each row pair's distance over the terms present in either row, and their count."""
        tile_pairs = (
            self._tiles()
            .withColumn("partner", _explode_bands())
            .selectExpr(
                "*", "least(band, partner) AS low", "greatest(band, partner) AS high"
            )
            .groupBy("lang", "low", "high", "tile")
            .agg(expr("map_from_entries(collect_list(struct(band, tree))) AS trees"))
            .selectExpr(
                "lang",
                "low",
                "high",
                "trees[low] AS low_tree",
                "trees[high] AS high_tree",
            )
        )
        fill_values = materialize(
            self.groups.groupBy("lang", expr(f"row DIV {TILE_SIZE}")).agg(
                expr("sort_array(collect_list(struct(row, empty_share))).empty_share")
            )
        )
        for side in ("low", "high"):
            tile_pairs = lookup_join(
                tile_pairs,
                fill_values.toDF("lang", side, f"{side}_fill"),
                ["lang", side],
            )
        schema = (
            "lang string, low bigint, high bigint, visited bigint, n_visited bigint"
        )
        return (
            tile_pairs.mapInArrow(_compare_tiles, schema)
            .groupBy("lang", "low", "high")
            .agg(
                F.sum("visited").alias("visited"), F.sum("n_visited").alias("n_visited")
            )
        )


def _build_vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    """Return each language's vocabulary with ``lang_count`` and a zero-based ``column`` index."""
    by_term = counts.filter("term IS NOT NULL").groupBy("lang", "term")
    totals = by_term.agg(
        F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n_docs")
    )
    frequent_terms = totals.filter(col("n_docs") >= min_docs).drop("n_docs")
    return materialize(
        _with_zero_based_rank(frequent_terms, "lang_count", "term", "column")
    )


def _index_groups(
    all_groups: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each group's zero-based ``row`` index, ``total`` count and language-level totals."""
    counts = all_groups.select(*GROUP_COLS, "count").union(
        vocab_counts.select(*GROUP_COLS, "count")
    )
    totals = counts.groupBy(*GROUP_COLS).agg(F.sum("count").alias("total"))
    groups = _with_zero_based_rank(totals, "total", "source", "row")
    lang_stats = (
        groups.groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            ceil(count("*") / TILE_SIZE).alias("n_bands"),
        )
        .join(
            vocabulary.groupBy("lang").agg(count("*").alias("n_terms")), "lang", "left"
        )
    )
    return lookup_join(groups, materialize(lang_stats.fillna(0)), ["lang"])


def _with_zero_based_rank(
    df: DataFrame, count_col: str, tie_break_col: str, rank_col: str
) -> DataFrame:
    ranked_df = with_group_rank(
        materialize(df), [-col(count_col), tie_break_col], ["lang"], rank_col
    )
    return ranked_df.withColumn(rank_col, col(rank_col) - 1)


def _explode_bands() -> Column:
    return expr("explode(sequence(0L, n_bands - 1))")


def _encode_tiles(tiles: pa.Array) -> pa.Array:
    trees = (
        encode(*(field.to_numpy() for field in cells.values.flatten()))
        for cells in tiles
    )
    return pa.array(list(trees), _QUADTREE_TYPE)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decode_tile(pair: pa.StructScalar, side: str) -> Tile:
        tree = pair[f"{side}_tree"]
        fill = pair[f"{side}_fill"].values.to_numpy()
        if not tree.is_valid:
            return Tile.decode(b"", fill[:0], fill)
        return Tile.decode(tree["bits"].as_py(), tree["shares"].values.to_numpy(), fill)

    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        low = pair["low"].as_py()
        high = pair["high"].as_py()
        low_tile = decode_tile(pair, "low")
        distances, n_visited = row_distances(
            low_tile, low_tile if low == high else decode_tile(pair, "high")
        )
        rows, other_rows = np.nonzero(n_visited)
        yield pa.record_batch(
            {
                "lang": pa.repeat(pair["lang"], len(rows)),
                "low": TILE_SIZE * low + rows,
                "high": TILE_SIZE * high + other_rows,
                "visited": distances[rows, other_rows],
                "n_visited": n_visited[rows, other_rows],
            }
        )
