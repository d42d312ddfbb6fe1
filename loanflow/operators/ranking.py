"""Exact ranks, split points and running totals for data too large to sort in one task.

An unpartitioned window, or one partitioned by a low-cardinality column such as the split, sends all
its rows to one task. This module range-partitions the data on sampled sort keys instead. Each range
is ranked independently and offset by the row count of the preceding ranges. The sample only affects
how balanced the ranges are, never the result, and the bounds are embedded as a literal, so retried
tasks see the same ranges.

The input is read several times: pass a stored or materialized table. Sort orders are ascending with
nulls first and must have no ties; ending the order with a unique column guarantees this.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from loanflow.functions.columns import column, nested_literal
from loanflow.session import get_rows_per_task

SortOrder = Sequence[str | Column]

MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 24

# Ranges are hash-partitioned across tasks, so each task needs several for the load to balance.
_RANGES_PER_CORE = 4

# A top-k scan finds a key near the end in one pass. Every task returns k rows, though, so it only
# suits a small k and a table of moderate size.
_TOP_K_LIMIT = 5000
_TOP_K_TASKS = 100

_KEY = "_sort_key"
_RANGE = "_range"
_GROUP = "_group"
_RANK = "_rank"

# Serialize keys as JSON, since collecting Python values converts timestamps to the local time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, optionally with a 1-based rank in ``rank_col``.

    ``order`` may be descending. Spark applies a small limit in every map task before the shuffle,
    so a hot key shuffles at most ``n`` rows per task. For limits above Spark's threshold, a salted
    first pass has the same effect.
    """

    def take_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(_RANK, row_number).filter(f"{_RANK} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_salt", spark_partition_id()), [*keys, "_salt"]
        ).drop("_salt")
    top_rows = take_top_n(df, keys)
    return (
        top_rows.drop(_RANK)
        if rank_col is None
        else top_rows.withColumnRenamed(_RANK, rank_col)
    )


def with_rank(df: DataFrame, order: SortOrder, rank_col: str, n_rows: int) -> DataFrame:
    """Add each row's 1-based global rank as ``rank_col``. ``n_rows`` is the table's row count."""
    keyed = df.withColumn(_KEY, _sort_key(order))
    with_ranges = _assign_ranges(keyed, _sample_range_bounds(keyed, n_rows))
    return with_ranges.withColumn(
        rank_col, _rank(_compute_range_offsets(with_ranges))
    ).drop(_KEY, _RANGE)


def build_rank_predicates(
    df: DataFrame,
    order: SortOrder,
    ranks: Sequence[int],
    n_rows: int,
    rank_error: float = 0.0,
) -> list[Column]:
    """Build a predicate for each of ``ranks`` that selects the rows up to and including that rank.

    Only the keys at the split points are looked up. Each predicate is a per-row comparison, so it
    splits a table without a sort or shuffle. Split points are exact by default, and otherwise
    guaranteed to be within ``rank_error * n_rows`` rows.
    """
    key = _sort_key(order)
    keys = df.select(key.alias(_KEY))
    keys_by_rank = _find_keys_at_ranks(
        keys, {rank for rank in ranks if 0 < rank < n_rows}, n_rows, rank_error
    )
    return [
        (
            key
            <= from_json(
                lit(keys_by_rank[rank]),
                keys.schema[_KEY].dataType,
                _LOSSLESS_JSON_OPTIONS,
            )
            if 0 < rank < n_rows
            else lit(rank > 0)
        )
        for rank in ranks
    ]


def with_running_totals(
    df: DataFrame,
    values: Sequence[str],
    order: SortOrder,
    group_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``<value>_running``, the sum up to and including each row, and ``<value>_total``.

    Both are computed per group, and large groups are split across tasks. Pass ``n_rows`` to skip
    counting the table.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= get_rows_per_task(df.sparkSession):
        return with_bounded_running_totals(df, values, order, group_cols)

    keyed = df.withColumns({_KEY: _sort_key(order), _GROUP: _sort_key(group_cols)})
    with_ranges = _assign_ranges(keyed, _sample_range_bounds(keyed, n_rows))
    sums = with_ranges.groupBy(_RANGE, _GROUP).agg(
        *(F.sum(value).alias(value) for value in values)
    )
    offsets = with_bounded_running_totals(sums, values, [_RANGE], [_GROUP]).selectExpr(
        _RANGE,
        _GROUP,
        *(f"{value}_running - {value} AS {value}_before" for value in values),
        *(f"{value}_total" for value in values),
    )
    running_window = _cumulative_window([_RANGE, _GROUP], order)
    local_totals = with_ranges.withColumns(
        {f"{value}_running": F.sum(value).over(running_window) for value in values}
    )
    global_totals = local_totals.join(offsets, [_RANGE, _GROUP]).withColumns(
        {
            f"{value}_running": expr(f"{value}_running + {value}_before")
            for value in values
        }
    )
    return global_totals.drop(
        _KEY, _RANGE, _GROUP, *(f"{value}_before" for value in values)
    )


def with_bounded_running_totals(
    df: DataFrame, values: Sequence[str], order: SortOrder, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `with_running_totals` with a plain window, for groups known to fit in one task."""
    running_window = _cumulative_window(group_cols, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{value}_running": F.sum(value).over(running_window) for value in values}
        | {f"{value}_total": F.sum(value).over(full_window) for value in values}
    )


def with_group_rank(
    df: DataFrame,
    order: SortOrder,
    group_cols: Sequence[str],
    rank_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_col``, for groups of any size."""
    ranked = with_running_totals(
        df.withColumn(_RANK, lit(1)), [_RANK], order, group_cols, n_rows
    )
    return ranked.withColumnRenamed(f"{_RANK}_running", rank_col).drop(
        _RANK, f"{_RANK}_total"
    )


def _sort_key(order: SortOrder) -> Column:
    parts = (column(part) if isinstance(part, str) else part for part in order)
    return struct(*(part.alias(f"part_{idx}") for idx, part in enumerate(parts)))


def _cumulative_window(group_cols: Sequence[str], order: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _key_to_json(key: Column | str) -> Column:
    return to_json(key, _LOSSLESS_JSON_OPTIONS)


def _sample_range_bounds(
    keyed: DataFrame, n_rows: int, min_ranges: int = 1
) -> list[str]:
    """Return ascending boundary keys, as JSON, that split the rows into roughly equal ranges.

    The sample is sorted in one task. `MAX_RANGES` caps it at about 200,000 keys at any scale.
    """
    spark = keyed.sparkSession
    ranges_by_size = math.ceil(n_rows / get_rows_per_task(spark))
    ranges_by_cores = _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    n_ranges = min(max(ranges_by_size, ranges_by_cores, min_ranges), MAX_RANGES)
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1))
    sorted_keys = sort_array(collect_list(_KEY))
    bounds = F.filter(sorted_keys, lambda _, idx: (idx + 1) % _SAMPLES_PER_RANGE == 0)
    return (
        keyed.select(_KEY)
        .sample(fraction, seed=0)
        .agg(transform(bounds, _key_to_json))
        .first()[0]
    )


def _assign_ranges(keyed: DataFrame, bounds_json: list[str]) -> DataFrame:
    """Assign each row a range index by binary search. Upper bounds are inclusive."""
    bounds_type = ArrayType(keyed.schema[_KEY].dataType)
    bounds = from_json(
        lit(f"[{','.join(bounds_json)}]"), bounds_type, _LOSSLESS_JSON_OPTIONS
    )
    strides = [1 << bit for bit in reversed(range(len(bounds_json).bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        exceeds_bound = get(bounds, position + stride - 1) < col(_KEY)
        return when(exceeds_bound, position + stride).otherwise(position)

    range_idx = aggregate(nested_literal(strides, "array<int>"), lit(0), advance)
    # Spark evaluates projections over an in-memory table before constant folding, which would
    # re-parse the bounds at every step. Wrapping the expression in a generator defers evaluation.
    return keyed.withColumn(_RANGE, explode(array(range_idx)))


def _compute_range_offsets(with_ranges: DataFrame) -> list[int]:
    """Return the number of rows preceding each range."""
    sizes = dict(with_ranges.groupBy(_RANGE).count().collect())
    preceding_sizes = (sizes.get(idx, 0) for idx in range(max(sizes, default=0)))
    return list(accumulate(preceding_sizes, initial=0))


def _rank(offsets: list[int]) -> Column:
    local_rank = F.row_number().over(Window.partitionBy(_RANGE).orderBy(_KEY))
    return get(nested_literal(offsets, "array<bigint>"), _RANGE) + local_rank


def _find_keys_at_ranks(
    keys: DataFrame, ranks: set[int], n_rows: int, rank_error: float
) -> dict[int, str]:
    """Return the keys at the given ranks as JSON, sorting at most the ranges that contain them."""
    if not ranks:
        return {}
    rows_per_task = get_rows_per_task(keys.sparkSession)
    if (
        n_rows - min(ranks) < min(_TOP_K_LIMIT, rows_per_task)
        and n_rows <= _TOP_K_TASKS * rows_per_task
    ):
        keys_desc = keys.orderBy(desc(_KEY)).select(_key_to_json(_KEY))
        return {rank: keys_desc.offset(n_rows - rank).first()[0] for rank in ranks}

    bounds = _sample_range_bounds(
        keys, n_rows, math.ceil(2 / rank_error) if rank_error else 1
    )
    with_ranges = _assign_ranges(keys, bounds)
    offsets = _compute_range_offsets(with_ranges)
    range_by_rank = {rank: bisect_left(offsets, rank) - 1 for rank in ranks}
    if all(
        idx > 0 and rank - offsets[idx] <= rank_error * n_rows
        for rank, idx in range_by_rank.items()
    ):
        return {rank: bounds[idx - 1] for rank, idx in range_by_rank.items()}

    ranked = with_ranges.filter(col(_RANGE).isin(*range_by_rank.values())).withColumn(
        _RANK, _rank(offsets)
    )
    return dict(
        ranked.filter(col(_RANK).isin(*ranks))
        .select(_RANK, _key_to_json(_KEY))
        .collect()
    )
