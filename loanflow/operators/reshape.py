"""Reshaping operators that unpivot columns to long format and replicate rows by a count.

Stacking many columns into one lets a single grouped aggregate cover them all. An aggregate with a
few expressions stays inside whole-stage code generation. One with several expressions for each of
dozens of columns does not, and runs several times slower.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from loanflow.frames import create_small_df
from loanflow.functions.columns import quoted
from loanflow.functions.numbers import is_finite

_COPIES_PER_BLOCK = 100_000


def stack(
    df: DataFrame,
    columns: Sequence[str],
    type_name: str,
    id_cols: Sequence[str | Column] = (),
) -> DataFrame:
    """Unpivot ``columns`` into a 0-based ``column_no`` and a ``value``, keeping ``id_cols``."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS {type_name})" for name in columns)
    array = expr(f"CAST(array({values_sql}) AS array<{type_name}>)")
    return df.select(*id_cols, posexplode(array).alias("column_no", "value"))


def stack_finite(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles with `stack`, dropping nulls, NaN and infinities."""
    return stack(df, columns, "double", id_cols).filter(is_finite("value"))


def join_column_names(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_name`` to a table keyed by ``column_no``; absent columns get a row of nulls."""
    names = create_small_df(
        metrics.sparkSession,
        ({"column_no": idx, "column_name": name} for idx, name in enumerate(columns)),
        "column_no int, column_name string",
    )
    return names.join(metrics, "column_no", "left")


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, partition_col: str | None = None
) -> DataFrame:
    """Replicate each row ``count_col`` times, with a 1-based copy index in ``index_col``.

    Counts must be positive. Copies are generated in blocks to bound the array size for large
    counts. Pass a column that uniquely identifies rows as ``partition_col`` to distribute each
    row's blocks across tasks.
    """
    starts_sql = f"explode(sequence(1L, {count_col}, {_COPIES_PER_BLOCK}L))"
    copies_sql = f"explode(sequence({index_col}, least({index_col} + {_COPIES_PER_BLOCK - 1}, {count_col})))"
    blocks = df.withColumn(index_col, expr(starts_sql))
    if partition_col:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = blocks.repartition(n_partitions, partition_col, index_col)
    return blocks.withColumn(index_col, expr(copies_sql))
