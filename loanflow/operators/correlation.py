"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

A correlation is null if there are fewer than two such rows or either column is constant on them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from loanflow.functions.columns import name_at, quoted
from loanflow.functions.numbers import finite, pearson, sample_std, zero_if_tiny
from loanflow.operators.comoments import PARTIAL_SCHEMA, partition_sums
from loanflow.operators.reshape import join_column_names, stack, stack_finite
from loanflow.operators.summary import moments


def pair_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for each pair of column indices ``x_no <= y_no`` in a single scan.

    Returns the table's ``n_rows``, the pair's ``n_pairs`` and ``correlation``, and ``std_x``,
    ``low_x`` and ``high_x`` over the pair's rows, so the diagonal holds univariate statistics.
    Only one row per task and pair is shuffled.
    """
    n_cols = len(columns)
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    all_pairs_df = (
        df.sparkSession.range(n_cols * n_cols, numPartitions=1)
        .selectExpr(
            f"int(id DIV {n_cols}) x_no",
            f"int(id % {n_cols}) y_no",
            "0L n_rows",
            "0L n",
        )
        .filter("x_no <= y_no")
    )
    partials_df = numeric_df.mapInArrow(partition_sums, PARTIAL_SCHEMA).unionByName(
        all_pairs_df, allowMissingColumns=True
    )
    correlation = when(expr("x_no = y_no AND varies"), 1.0).otherwise(_correlation())
    return _merge_partials(partials_df).select(
        "x_no",
        "y_no",
        "n_rows",
        "n_pairs",
        correlation.alias("correlation"),
        sample_std("n_pairs", "squares_x", "low_x", "high_x").alias("std_x"),
        "low_x",
        "high_x",
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], upper_only: bool = False
) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` for every pair of ``column_1`` and ``column_2``.

    With ``upper_only``, return only the upper triangle, excluding the diagonal.
    """
    pairs_df = pair_statistics(df, columns).selectExpr(
        "inline(array_distinct(array(struct(x_no a, y_no b), struct(y_no a, x_no b))))",
        "n_pairs",
        "correlation",
    )
    return (pairs_df.filter("a < b") if upper_only else pairs_df).select(
        name_at(columns, "a").alias("column_1"),
        name_at(columns, "b").alias("column_2"),
        "n_pairs",
        zero_if_tiny(col("correlation")).alias("correlation"),
    )


def correlation_with(
    df: DataFrame, columns: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each column with ``target`` per group, also returning ``n_rows`` and ``n_pairs``."""
    long_df = stack(
        df, columns, "double", [*by, finite(target).cast("double").alias("target")]
    )
    return (
        long_df.withColumn("value", finite("value"))
        .groupBy(*by, "column_no")
        .agg(count("*").alias("n_rows"), *_pair_aggregates())
        .select(
            name_at(columns, "column_no").alias("column_name"),
            *by,
            "n_rows",
            "n_pairs",
            zero_if_tiny(_correlation()).alias("correlation"),
        )
    )


def imputation_shift(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute each column's correlation with ``target`` before and after mean imputation.

    No values are actually imputed. An imputed value equals the mean and adds nothing to any sum of
    deviations, so the correlation after imputation can be derived from the observed values.
    """
    (target_stats,) = moments(df, [target])
    target_std = lit(target_stats.std_value).cast("double")
    sums_df = (
        stack_finite(df, columns, [finite(target).cast("double").alias("target")])
        .groupBy("column_no")
        .agg(
            *_pair_aggregates(),
            expr("regr_avgx(target, value) - avg(value) AS value_gap"),
            (avg("target") - lit(target_stats.mean_value)).alias("target_gap"),
            expr("var_pop(value) * count(*) AS own_squares"),
            expr("min(value) < max(value) AS own_varies"),
        )
    )
    corr_before = _correlation()
    corr_after = pearson(
        expr("coalesce(products + n_pairs * value_gap * target_gap, 0D)"),
        col("own_squares"),
        target_std * target_std * (target_stats.n_values - 1),
        col("own_varies"),
    )
    return join_column_names(sums_df, columns).select(
        "column_name",
        zeroifnull("n_pairs").alias("n_pairs"),
        zero_if_tiny(corr_before).alias("corr_before"),
        zero_if_tiny(corr_after).alias("corr_after"),
        zero_if_tiny(corr_after - corr_before).alias("corr_shift"),
    )


def _merge_partials(partials_df: DataFrame) -> DataFrame:
    """Recentre each pair's per-partition sums on the global means, then aggregate them."""
    window = Window.partitionBy("x_no", "y_no")

    def subtract_global_mean(mean_col: str) -> Column:
        global_mean = try_divide(
            F.sum(expr(f"n * {mean_col}")).over(window), F.sum("n").over(window)
        )
        return col(mean_col) - global_mean

    return (
        partials_df.withColumns(
            {
                "gap_x": subtract_global_mean("mean_x"),
                "gap_y": subtract_global_mean("mean_y"),
            }
        )
        .groupBy("x_no", "y_no")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n) AS n_pairs"),
            expr("sum(products + n * gap_x * gap_y) AS products"),
            expr("sum(squares_x + n * gap_x * gap_x) AS squares_x"),
            expr("sum(squares_y + n * gap_y * gap_y) AS squares_y"),
            expr("min(low_x) FILTER (WHERE n > 0) AS low_x"),
            expr("max(high_x) FILTER (WHERE n > 0) AS high_x"),
            expr("min(low_x) < max(high_x) AND min(low_y) < max(high_y) AS varies"),
        )
    )


def _pair_aggregates() -> list[Column]:
    """Build the aggregates for `_correlation` over rows with non-null ``value`` and ``target``."""
    non_null = "FILTER (WHERE value IS NOT NULL AND target IS NOT NULL)"
    return [
        expr("regr_count(target, value) AS n_pairs"),
        expr("regr_sxy(target, value) AS products"),
        expr("regr_sxx(target, value) AS squares_x"),
        expr("regr_syy(target, value) AS squares_y"),
        expr(
            f"min(value) {non_null} < max(value) {non_null} AND min(target) {non_null} < max(target) {non_null}"
        ).alias("varies"),
    ]


def _correlation() -> Column:
    return pearson(*map(col, ("products", "squares_x", "squares_y", "varies")))
