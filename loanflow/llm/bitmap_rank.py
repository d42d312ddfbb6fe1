"""Rank rows by id within each group using a bitmap index instead of a sort.

A group's ids are stored as set bits in 64-bit words, with 64 words per block. A block stores only
its non-zero words, a mask identifying them, and a directory of cumulative row counts. Computing a
rank then takes two lookups and two popcounts. Only the per-block counts need to be sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from loanflow.frames import materialize
from loanflow.operators.combine import lookup_join
from loanflow.operators.ranking import with_group_rank, with_running_totals

# Null ids set no bit and are counted in a sentinel word that sorts before all others.
_WORD_INDEX_SQL = f"coalesce(shiftright(doc_id, 6), {-(1 << 62)})"


def build_bitmap_index(df: DataFrame, group_col: str) -> DataFrame:
    """Build the bitmap blocks for each group's ``doc_id`` values.

    ``before`` is the row count of the group's preceding blocks, and ``width`` is the group size.
    Each task pre-aggregates its ids into words, so no group becomes a hot key.
    """
    words_df = df.groupBy(group_col, expr(_WORD_INDEX_SQL).alias("word")).agg(
        expr("zeroifnull(bit_or(shiftleft(1L, int(doc_id & 63)))) AS bits"),
        count("*").alias("n_rows"),
    )
    blocks_df = words_df.groupBy(group_col, expr("shiftright(word, 6) AS block")).agg(
        expr("bit_or(shiftleft(1L, int(word & 63))) AS mask"),
        expr("sort_array(collect_list(struct(word, bits, n_rows))) AS words"),
        expr("bool_or(n_rows > bit_count(bits)) AS has_ties"),
        F.sum("n_rows").alias("n_rows"),
    )
    return with_running_totals(
        materialize(blocks_df), ["n_rows"], ["block"], [group_col]
    ).selectExpr(
        *(group_col, "block", "mask", "has_ties", "words.bits AS words"),
        "aggregate(words.n_rows, array(0L), (d, n) -> d || array(element_at(d, -1) + n)) directory",
        "n_rows_running - n_rows AS before",
        "n_rows_total AS width",
    )


def with_positions(df: DataFrame, group_col: str, tie_break: str) -> DataFrame:
    """Add each row's zero-based ``position`` by ``doc_id`` and its group size as ``width``.

    ``df`` should be materialized. Null ids sort first. One bit cannot rank multiple rows, so a word
    with null or duplicate ids counts rows instead of bits. Only the rows in such words are sorted,
    by id and ``tie_break``.
    """
    index_df = materialize(build_bitmap_index(df, group_col))
    keyed_df = df.selectExpr(
        "*", f"{_WORD_INDEX_SQL} AS word", f"shiftright({_WORD_INDEX_SQL}, 6) AS block"
    )
    joined_df = lookup_join(keyed_df, index_df, [group_col, "block"]).selectExpr(
        "*", f"{_popcount_below_sql('mask', 'word')} AS entry"
    )
    ranked_df = joined_df.selectExpr(
        *df.columns,
        "width",
        "before + directory[entry] AS word_start",
        f"{_popcount_below_sql('words[entry]', 'doc_id')} + 1L AS in_word",
        "directory[entry + 1] - directory[entry] > bit_count(words[entry]) AS is_tied",
    )
    if not index_df.filter("has_ties").isEmpty():
        tied_df = ranked_df.filter("is_tied").drop("in_word")
        tied_df = materialize(tied_df.withColumn("copy", monotonically_increasing_id()))
        sort_cols = [group_col, "doc_id", tie_break, "copy"]
        tied_df = with_group_rank(
            tied_df, sort_cols, [group_col, "word_start"], "in_word"
        ).drop("copy")
        ranked_df = ranked_df.filter("NOT is_tied").unionByName(tied_df)
    return ranked_df.selectExpr(
        *df.columns, "word_start + in_word - 1 AS position", "width"
    )


def _popcount_below_sql(bits: str, bit_index: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, int({bit_index} & 63)))"
