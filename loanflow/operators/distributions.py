"""Histograms and density curves as tables, ready for any plotting tool."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from loanflow.functions.columns import column, nested_literal, name_at
from loanflow.functions.loans import year_of
from loanflow.functions.numbers import zero_if_tiny
from loanflow.operators.reshape import stack, stack_finite
from loanflow.operators.summary import ColumnSummary

N_POINTS = 200

# A single extreme outlier can make the bin count overflow a bigint.
_MAX_BINS = 2**63 - 1

# Beyond this many bandwidths a Gaussian kernel is exactly 0 in double precision.
_KERNEL_RADIUS = 39

# Binning at this resolution changes a density curve by less than 0.3% of its peak.
_BINS_PER_BANDWIDTH = 64


def histograms(df: DataFrame, summaries: Sequence[ColumnSummary]) -> DataFrame:
    """Compute equal-width histograms of the summarized columns, one row per non-empty bin.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates. The last bin
    includes the maximum, and a constant column has one bin of width 1.
    """
    layouts = [_bin_layout(summary) for summary in summaries if summary.n_values]
    layout = _lookup_column_entry(
        layouts, "column_name: string, n_bins: bigint, low: double, span: double"
    )
    long_df = stack_finite(df, [entry["column_name"] for entry in layouts])
    bin_no = floor((col("value") - layout["low"]) * layout["n_bins"] / layout["span"])
    grouped = long_df.groupBy(
        "column_no", least(layout["n_bins"] - 1, bin_no).alias("bin_no")
    )
    width = layout["span"] / layout["n_bins"]
    return grouped.count().select(
        layout["column_name"].alias("column_name"),
        "bin_no",
        layout["n_bins"].alias("n_bins"),
        (layout["low"] + col("bin_no") * width).alias("bin_low"),
        width.alias("bin_width"),
        col("count").alias("n_rows"),
    )


def histogram_on_edges(
    df: DataFrame, name: str, edges: Sequence[int | float]
) -> DataFrame:
    """Count rows with ``bin_low <= value < bin_high`` for the given edges, including empty bins."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"need at least two strictly rising edges, got {list(edges)}")
    value = column(name)
    bins = [
        struct(
            lit(low).alias("bin_low"),
            lit(high).alias("bin_high"),
            count_if((value >= low) & (value < high)).alias("n_rows"),
        )
        for low, high in pairwise(edges)
    ]
    in_range_df = df.filter((value >= edges[0]) & (value < edges[-1]))
    return in_range_df.agg(array(*bins).alias("bins")).select(inline("bins"))


def yearly_histograms(df: DataFrame, month_columns: Sequence[str]) -> DataFrame:
    """Count YYYYMM values by year. Each bin extends to the next year present in the data."""
    months_df = stack(df, month_columns, "int").filter("value IS NOT NULL")
    counts_df = months_df.groupBy(
        "column_no", (year_of("value") * 100).alias("bin_low")
    ).count()
    next_edge = lead("bin_low").over(Window.partitionBy("column_no").orderBy("bin_low"))
    return counts_df.select(
        name_at(month_columns, "column_no").alias("column_name"),
        "bin_low",
        coalesce(next_edge, col("bin_low") + 100).alias("bin_high"),
        col("count").alias("n_rows"),
    )


def density_curves(
    df: DataFrame,
    summaries: Sequence[ColumnSummary],
    exact: bool = True,
    n_points: int = N_POINTS,
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a uniform grid from min to max.

    Each distinct value is weighted by its count and evaluated only at grid points within the kernel
    radius. If ``exact`` is False, values are first binned and replaced by their bin mean, which
    bounds the cost regardless of cardinality. Constant and empty columns are skipped.
    """
    grids = [_density_grid(summary) for summary in summaries if summary.std_value]
    grid = _lookup_column_entry(
        grids, "column_name: string, n: bigint, low: double, span: double, h: double"
    )
    long_df = stack_finite(df, [entry["column_name"] for entry in grids])
    x = grid["low"] + col("point_no") * grid["span"] / (n_points - 1)
    distance = (x - col("value")) / grid["h"]
    kernel_sums_df = (
        _weighted_values(long_df, grid, exact)
        .withColumn("point_no", explode(_points_in_kernel_radius(grid, n_points)))
        .groupBy("column_no", "point_no")
        .agg(F.sum(col("count") * exp(distance * distance / -2)).alias("mass"))
    )
    grid_points_df = df.sparkSession.range(
        len(grids) * n_points, numPartitions=1
    ).selectExpr(
        f"int(id DIV {n_points}) AS column_no", f"int(id % {n_points}) AS point_no"
    )
    density = zeroifnull("mass") / (grid["n"] * grid["h"] * math.sqrt(2 * math.pi))
    return grid_points_df.join(
        kernel_sums_df, ["column_no", "point_no"], "left"
    ).select(
        grid["column_name"].alias("column_name"),
        "point_no",
        x.alias("x"),
        grid["h"].alias("bandwidth"),
        zero_if_tiny(density, 1e-30).alias("density"),
    )


def _weighted_values(long_df: DataFrame, grid: Column, exact: bool) -> DataFrame:
    if exact:
        return long_df.groupBy("column_no", "value").count()
    offset = col("value") - grid["low"]
    bin_no = floor(offset / grid["h"] * _BINS_PER_BANDWIDTH).alias("bin")
    return long_df.groupBy("column_no", bin_no).agg(
        (grid["low"] + avg(offset)).alias("value"), count("*").alias("count")
    )


def _points_in_kernel_radius(grid: Column, n_points: int) -> Column:
    offset = col("value") - grid["low"]
    radius = grid["h"] * _KERNEL_RADIUS
    step = grid["span"] / (n_points - 1)
    return sequence(
        greatest(floor((offset - radius) / step), lit(0)).cast("int"),
        least(ceil((offset + radius) / step), lit(n_points - 1)).cast("int"),
    )


def _lookup_column_entry(entries: list[dict], fields: str) -> Column:
    """Look up the entry at each unpivoted row's ``column_no``."""
    return get(nested_literal(entries, f"array<struct<{fields}>>"), "column_no")


def _bin_layout(summary: ColumnSummary) -> dict:
    low = summary.min_value
    span = summary.max_value - summary.min_value
    n_bins = math.ceil(math.log2(summary.n_values) + 1)
    iqr = summary.q75 - summary.q25
    if span == 0:
        n_bins, low, span = 1, low - 0.5, 1.0
    elif iqr > 0:
        freedman_diaconis_bins = span * summary.n_values ** (1 / 3) / (2 * iqr)
        n_bins = max(n_bins, math.ceil(min(freedman_diaconis_bins, _MAX_BINS)))
    return {
        "column_name": summary.column_name,
        "n_bins": n_bins,
        "low": low,
        "span": span,
    }


def _density_grid(summary: ColumnSummary) -> dict:
    return {
        "column_name": summary.column_name,
        "n": summary.n_values,
        "low": summary.min_value,
        "span": summary.max_value - summary.min_value,
        "h": summary.std_value * summary.n_values ** (-1 / 5),
    }
