"""Summary statistics over the finite values of numeric columns.

Spark's exact ``percentile`` collects all of a column's distinct values in one task. To avoid that,
a first scan aggregates values into log-scale bins, which yields the moments and locates the bin
containing each quartile. A bin with a single distinct value gives the quartile directly. For
unresolved bins, a second scan reads only the affected columns and ranks only those bins' values.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, when
from pyspark.sql.types import IntegralType

from loanflow.frames import materialize, create_small_df
from loanflow.functions.columns import (
    column,
    columns_of_type,
    nested_literal,
    numeric_columns,
)
from loanflow.functions.numbers import log_scale_bin, sample_std
from loanflow.operators.ranking import with_running_totals
from loanflow.operators.reshape import stack_finite

QUARTILES = (0.25, 0.5, 0.75)

# Months, ages and codes have low enough cardinality to use one bin per value.
_EXACT_BIN_LIMIT = 250_000

_SUMMARY_COLUMNS = (
    "column_name string, n_values bigint, mean_value double, std_value double,"
    " min_value double, q25 double, q50 double, q75 double, max_value double"
)


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics for one column. Undefined or unrequested statistics are None."""

    column_name: str
    n_values: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    q25: float | None = None
    q50: float | None = None
    q75: float | None = None


class _ValueBin(NamedTuple):
    """A bin of ``n`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    before: int
    n: int
    low: float
    high: float

    def value_at(self, position: int, tolerance: float) -> float | None:
        """Return the value at a sorted position, or None if not known within ``tolerance`` ranks."""
        if position == self.before or self.low == self.high:
            return self.low
        if position == self.before + self.n - 1:
            return self.high
        if self.n <= tolerance:
            return _interpolate(
                self.low, self.high, (position - self.before) / (self.n - 1)
            )
        return None


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0
) -> DataFrame:
    """Return `summarize` results with one row per column. Defaults to all numeric columns."""
    columns = numeric_columns(df) if columns is None else columns
    return summary_table(df.sparkSession, summarize(df, columns, rank_error))


def summary_table(spark: SparkSession, summaries: Sequence[ColumnSummary]) -> DataFrame:
    """Convert column summaries to a DataFrame."""
    return create_small_df(spark, map(asdict, summaries), _SUMMARY_COLUMNS)


def moments(df: DataFrame, columns: Sequence[str]) -> list[ColumnSummary]:
    """Compute each column's count, mean, sample standard deviation, min and max in one scan."""
    stats_df = (
        stack_finite(df, columns).groupBy("column_no").agg(*moment_aggregates("value"))
    )
    stats_by_column = {
        column_no: statistics for column_no, *statistics in stats_df.collect()
    }
    return [
        ColumnSummary(name, *stats_by_column.get(column_no, ()))
        for column_no, name in enumerate(columns)
    ]


def moment_aggregates(value_col: str) -> list[Column]:
    """Build the aggregate expressions for `moments`. Values must be finite or null."""
    n = f"count({value_col})"
    low = f"min({value_col})"
    high = f"max({value_col})"
    return [
        expr(f"{n} AS n_values"),
        expr(f"avg({value_col}) AS mean_value"),
        sample_std(n, f"var_pop({value_col}) * {n}", low, high).alias("std_value"),
        expr(f"{low} AS min_value"),
        expr(f"{high} AS max_value"),
    ]


def summarize(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> list[ColumnSummary]:
    """Compute `moments` plus quartiles, linearly interpolated at 0-based position ``p * (n - 1)``.

    Quartiles are exact, or guaranteed to be within ``rank_error * n`` ranks. A nonzero
    ``rank_error`` avoids the second scan for most columns.
    """
    stats_by_column = {row.column_no: row for row in _locate_quartiles(df, columns)}
    values: dict[tuple[int, int], float | None] = {}
    unresolved: dict[int, dict[int, _ValueBin]] = {}
    for column_no, row in stats_by_column.items():
        for position in _quartile_positions(row.n_values):
            value_bin = max(
                _ValueBin(*bin_row)
                for bin_row in row.cells
                if bin_row.before <= position
            )
            values[column_no, position] = value_bin.value_at(
                position, rank_error * row.n_values
            )
            if values[column_no, position] is None:
                unresolved.setdefault(column_no, {})[position] = value_bin
    if unresolved:
        values |= _resolve_values_within_bins(df, columns, unresolved)

    def build_summary(column_no: int, name: str) -> ColumnSummary:
        if column_no not in stats_by_column:
            return ColumnSummary(name)
        _, _, n_values, *statistics = stats_by_column[column_no]
        positions = [quantile * (n_values - 1) for quantile in QUARTILES]
        quartiles = [
            _interpolate(
                values[column_no, math.floor(pos)],
                values[column_no, math.ceil(pos)],
                pos % 1,
            )
            for pos in positions
        ]
        return ColumnSummary(name, n_values, *statistics, *quartiles)

    return [build_summary(column_no, name) for column_no, name in enumerate(columns)]


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low + (high - low) * fraction


def _quartile_positions(n_values: int) -> set[int]:
    positions = [quantile * (n_values - 1) for quantile in QUARTILES]
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def _value_bin_expr(df: DataFrame, columns: Sequence[str]) -> Column:
    """Bin small integers by value and the rest by log scale, offset by 0.5 to avoid collisions."""
    integer_columns = set(columns_of_type(df, IntegralType))
    integer_indices = [
        column_no for column_no, name in enumerate(columns) if name in integer_columns
    ]
    has_exact_bin = col("column_no").isin(integer_indices) & (
        F.abs("value") < _EXACT_BIN_LIMIT
    )
    return when(has_exact_bin, col("value")).otherwise(log_scale_bin("value") + 0.5)


def _locate_quartiles(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Return the bins around the quartiles (at most six) and the moments of each non-empty column.

    The window functions run over bins, whose number per column is bounded regardless of row count.
    """
    bins_df = (
        stack_finite(df, columns)
        .groupBy("column_no", _value_bin_expr(df, columns).alias("cell"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) AS variance"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    column_window = Window.partitionBy("column_no")
    bin_offsets_df = bins_df.withColumns(
        {
            "before": F.sum("n").over(column_window.orderBy("low")) - col("n"),
            "last_place": F.sum("n").over(column_window) - 1,
            "grand_mean": F.sum(expr("n * mean")).over(column_window)
            / F.sum("n").over(column_window),
        }
    )
    contains_quartile = " OR ".join(
        f"{quantile}D * last_place > before - 1 AND {quantile}D * last_place < before + n"
        for quantile in QUARTILES
    )
    quartile_bins = (
        f"collect_list(struct(before, n, low, high)) FILTER (WHERE {contains_quartile})"
    )
    sum_of_squares = "sum(n * (variance + pow(mean - grand_mean, 2)))"
    return (
        bin_offsets_df.groupBy("column_no")
        .agg(
            expr(f"{quartile_bins} AS cells"),
            expr("sum(n) AS n_values"),
            expr("max(grand_mean)"),
            sample_std("sum(n)", sum_of_squares, "min(low)", "max(high)").alias(
                "std_value"
            ),
            expr("min(low)"),
            expr("max(high)"),
        )
        .collect()
    )


def _resolve_values_within_bins(
    df: DataFrame, columns: Sequence[str], unresolved: dict[int, dict[int, _ValueBin]]
) -> dict[tuple[int, int], float]:
    """Return the exact values at the unresolved positions of each column."""
    candidate_exprs, target_ranks = [], []
    for column_no, bin_by_position in unresolved.items():
        bins = set(bin_by_position.values())
        value = column(columns[column_no]).cast("double")
        in_any_bin = reduce(or_, (value.between(b.low, b.high) for b in bins))
        candidate_exprs.append(when(in_any_bin, value).alias(f"c{column_no}"))
        target_ranks.append(
            [
                {
                    "source": column_no,
                    "place": position,
                    "rank": _rank_in_bins(bins, position),
                }
                for position in bin_by_position
            ]
        )
    candidates_df = df.select(*candidate_exprs)
    counts_df = (
        stack_finite(candidates_df, candidates_df.columns)
        .groupBy("column_no", "value")
        .count()
    )
    ranked_df = with_running_totals(
        materialize(counts_df), ["count"], ["value"], ["column_no"]
    )
    targets = nested_literal(
        target_ranks, "array<array<struct<source: int, place: bigint, rank: bigint>>>"
    )
    matched_df = ranked_df.select("*", inline(get(targets, "column_no"))).filter(
        "rank > count_running - count AND rank <= count_running"
    )
    return {(row.source, row.place): row.value for row in matched_df.collect()}


def _rank_in_bins(bins: set[_ValueBin], position: int) -> int:
    """Convert a position in the sorted column to a 1-based rank among the values in ``bins``."""
    return sum(min(b.n, position - b.before + 1) for b in bins if b.before <= position)
