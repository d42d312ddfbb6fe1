"""Frequency counts for categorical levels (distinct non-null values, compared exactly).

All columns are counted in one scan. Partial aggregation runs before the shuffle, so a dominant
level does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from loanflow.functions.columns import nested_literal, name_at, quoted
from loanflow.operators.reshape import stack

LEVEL_KEY = ("column_name", "level_value")


def stack_levels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot non-null values into ``column_name`` and ``level_value``, keeping ``id_cols``."""
    stacked = stack(df, columns, "string", id_cols).filter("value IS NOT NULL")
    with_names = stacked.select(name_at(columns, "column_no").alias("column_name"), "*")
    return with_names.withColumnRenamed("value", "level_value").drop("column_no")


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n_loans`` for each ``column_name`` and ``level_value``."""
    return (
        stack_levels(df, columns).groupBy(*LEVEL_KEY).agg(count("*").alias("n_loans"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `level_counts` with each level's share of its column's non-null values."""
    totals = df.selectExpr(*(f"count({quoted(name)})" for name in columns)).first()
    total = nested_literal(dict(zip(columns, totals)), "map<string, bigint>")[
        col("column_name")
    ]
    return level_counts(df, columns).withColumn("level_share", col("n_loans") / total)


def unseen_levels(
    batch: DataFrame, known_levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return levels in ``batch`` but not in ``known_levels``, with their share of the batch's rows.

    ``known_levels`` has one row per level, like `level_counts` or a fitted dictionary.
    """
    unseen = level_counts(batch, columns).join(
        known_levels, list(LEVEL_KEY), "left_anti"
    )
    return unseen.withColumn("batch_share", col("n_loans") / batch.count())
