"""Missing-value counts and tests of missingness dependence. Null and NaN both count as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, posexplode

from loanflow.functions.columns import float_columns, name_at, quoted
from loanflow.functions.numbers import CHI2_CRITICAL_VALUE, yates_chi2


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count missing values per group and column in one scan.

    Returns ``n_rows``, ``n_nulls``, ``null_ratio`` and the flags ``all_null`` and ``any_null``.
    """
    predicates = {
        name: predicate
        for name, predicate in _missing_predicates(df).items()
        if name not in by
    }
    counts_sql = ", ".join(
        f"count_if({predicate})" for predicate in predicates.values()
    )
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), expr(f"array({counts_sql}) AS counts"))
        .select(*by, "n_rows", posexplode("counts").alias("column_no", "n_nulls"))
        .select(
            *by,
            name_at(list(predicates), "column_no").alias("column_name"),
            "n_rows",
            "n_nulls",
            expr("try_divide(n_nulls, n_rows) AS null_ratio"),
            expr("n_nulls = n_rows AS all_null"),
            expr("n_nulls > 0 AS any_null"),
        )
    )


def drop_null_columns(
    df: DataFrame, how: str = "all", counts: DataFrame | None = None
) -> DataFrame:
    """Drop the columns in which ``"all"`` or ``"any"`` values are missing.

    An empty table keeps its columns. Pass the table's precomputed `null_counts` as ``counts`` to
    avoid recomputing them.
    """
    if how not in ("all", "any"):
        raise ValueError(f"how must be 'all' or 'any', got {how!r}")
    counts = null_counts(df) if counts is None else counts
    return df.drop(
        *(
            row.column_name
            for row in counts.filter(f"any_null AND {how}_null").collect()
        )
    )


def missingness_crosstab(df: DataFrame, marker_cols: Sequence[str]) -> DataFrame:
    """Build 2x2 missingness tables for each marker column against each column with missing values.

    Rows are pre-aggregated by missingness pattern. There are few patterns, so the cost of the
    pairwise step is nearly independent of the table size.
    """
    predicates = _missing_predicates(df)
    names = list(predicates)
    patterns = df.groupBy(
        expr(f"array({', '.join(predicates.values())}) AS gaps")
    ).count()
    marker_counts_sql = ", ".join(
        f"struct(sum(if(gaps[{idx}], count, 0)) AS n_1,"
        f" sum(if(gaps[{idx}] AND gap, count, 0)) AS n_both)"
        for idx in map(names.index, marker_cols)
    )
    column_counts = (
        patterns.select("*", posexplode("gaps").alias("column_no", "gap"))
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(gap, count, 0)) AS n_2"),
            expr(f"array({marker_counts_sql}) AS markers"),
        )
    )
    return (
        column_counts.filter("n_2 > 0")
        .select("*", posexplode("markers").alias("marker_no", "marker"))
        .select(
            name_at(marker_cols, "marker_no").alias("column_1"),
            name_at(names, "column_no").alias("column_2"),
            expr("n_rows - marker.n_1 - n_2 + marker.n_both AS n_neither"),
            expr("n_2 - marker.n_both AS n_only_2"),
            expr("marker.n_1 - marker.n_both AS n_only_1"),
            "marker.n_both",
        )
    )


def missingness_dependence(df: DataFrame, marker_cols: Sequence[str]) -> DataFrame:
    """Return `missingness_crosstab` with ``chi2`` and a ``dependent`` flag at 5% significance."""
    return (
        missingness_crosstab(df, marker_cols)
        .withColumn("chi2", yates_chi2("n_neither", "n_only_2", "n_only_1", "n_both"))
        .withColumn("dependent", col("chi2") > CHI2_CRITICAL_VALUE)
    )


def _missing_predicates(df: DataFrame) -> dict[str, str]:
    predicates = {name: f"{quoted(name)} IS NULL" for name in df.columns}
    for name in float_columns(df):
        predicates[name] += f" OR isnan({quoted(name)})"
    return predicates
