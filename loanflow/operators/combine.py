"""Skew-tolerant joins and unions by column name."""

import math
import operator
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from loanflow.frames import materialize
from loanflow.functions.columns import column, columns_of_type, quoted
from loanflow.session import get_broadcast_threshold, get_rows_per_task

# Per-row overhead and fixed per-value size in a join's hash table.
ROW_BYTES = 32
VALUE_BYTES = 8

# Only the most frequent keys are salted. Any key past this limit holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_TASK = 100

# Each key sets one bit per word in a single Bloom filter block. The false positive rate is about
# 0.1% at _KEYS_PER_BLOCK and a third at _MAX_KEYS_PER_BLOCK, beyond which the filter barely helps.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 32, 128

_SHARED, _FINGERPRINT = "_shared", "_fingerprint"

# Random suffixes prevent collisions with the caller's column names.
_SALT_COL = f"_salt_{uuid.uuid4().hex}"
_KEY_HASH_COL = f"_key_hash_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class TableSize:
    """A table's row count and its estimated size in bytes as a join hash table."""

    n_rows: int
    n_bytes: int


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a join hash table from the actual lengths of its values."""
    return expr(" + ".join([f"{ROW_BYTES}L", *_value_size_exprs(df.schema)]))


def measure_table_size(df: DataFrame) -> TableSize:
    """Count a table's rows and sum their sizes from `estimate_row_bytes`."""
    return TableSize(
        *df.agg(count("*"), zeroifnull(F.sum(estimate_row_bytes(df)))).first()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table without skew.

    The lookup table is broadcast if it is small; its size is measured unless ``lookup_bytes`` is
    given. Otherwise both sides are shuffled and the hot keys of ``rows`` are salted. Hot keys are
    detected by sampling ``rows``. Pass ``same_keys`` to sample a cheaper table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join cannot keep unmatched lookup rows, as {how!r} would"
        )
    if lookup_bytes is None:
        lookup_bytes = measure_table_size(lookup).n_bytes
    if lookup_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    return _salted_join(rows, lookup, on, how, rows if same_keys is None else same_keys)


def natural_join(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Inner join on all shared columns, where null matches null and NaN matches NaN.

    Duplicates produce one row per matching pair. If ``small_df`` is too big to broadcast, a Bloom
    filter of its join keys first drops the rows of ``large_df`` that cannot match.
    """
    join_cols = shared_columns(large_df, small_df)
    if not join_cols:
        raise ValueError("the tables have no column in common")
    key_schema = union_shared_columns(large_df, small_df).schema
    key_exprs = ", ".join(
        f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in key_schema
    )

    def pack_join_key(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(_SHARED, expr(f"struct({key_exprs})")).drop(*join_cols)
        return keyed_df.withColumn(_FINGERPRINT, xxhash64(_SHARED))

    size = measure_table_size(small_df)
    rows = pack_join_key(large_df)
    lookup = pack_join_key(small_df)
    if bloom_split := _split_by_bloom_filter(rows, lookup, [_FINGERPRINT], size):
        rows = materialize(bloom_split[0])
    joined_df = lookup_join(
        rows, lookup, [_FINGERPRINT, _SHARED], "inner", size.n_bytes
    )
    return joined_df.select(f"{_SHARED}.*", "*").drop(_SHARED, _FINGERPRINT)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that have a match in ``keys``, using the same strategy as `anti_join`."""
    size, on = measure_table_size(keys), keys.columns
    candidates_df, *_ = _split_by_bloom_filter(rows, keys, on, size) or [rows]
    return lookup_join(candidates_df, keys, on, "left_semi", size.n_bytes)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that have no match in ``keys``, joining on all columns of ``keys``.

    Both inputs are scanned several times. If ``keys`` is too big to broadcast, only the rows that
    pass its Bloom filter are shuffled.
    """
    size, on = measure_table_size(keys), keys.columns
    candidates_df, *unmatched_dfs = _split_by_bloom_filter(rows, keys, on, size) or [
        rows
    ]
    return union_all(
        lookup_join(candidates_df, keys, on, "left_anti", size.n_bytes), *unmatched_dfs
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on a unique ``key``, adding ``suffixes`` to other overlapping column names."""
    overlapping_cols = [name for name in shared_columns(left, right) if name != key]
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return left.join(right, key)


def shared_columns(first: DataFrame, *others: DataFrame) -> list[str]:
    """Return the column names common to all tables, in the order of the first table."""
    column_sets = [set(other.columns) for other in others]
    return [
        name
        for name in first.columns
        if all(name in columns for columns in column_sets)
    ]


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, table: acc.unionByName(table), tables)


def union_shared_columns(*tables: DataFrame) -> DataFrame:
    """Union tables with different schemas, keeping only the columns common to all of them."""
    shared_cols = [quoted(name) for name in shared_columns(*tables)]
    return union_all(*(table.selectExpr(*shared_cols) for table in tables))


def add_source_column(
    tables: Mapping[str | int, DataFrame], name: str = "source_name"
) -> list[DataFrame]:
    """Prepend each table's mapping key as a column that identifies its rows in a union."""
    return [
        table.select(lit(source).alias(name), "*") for source, table in tables.items()
    ]


def _value_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    yield str(VALUE_BYTES * len(schema))
    for field in schema:
        field_path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from _value_size_exprs(field.dataType, f"{field_path}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            yield f"coalesce(octet_length({field_path}), 0)"
        elif isinstance(field.dataType, ArrayType | MapType):
            yield f"coalesce({VALUE_BYTES}L * octet_length(to_json({field_path})), 0)"


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], size: TableSize
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    A Bloom filter of up to about three bytes per ``lookup`` key is broadcast as a table. Returns
    None if ``lookup`` itself can be broadcast, or if even the filter is too big to broadcast.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    block_bytes = ROW_BYTES + VALUE_BYTES * (1 + _BLOCK_WORDS)
    n_blocks = min(math.ceil(size.n_rows / _KEYS_PER_BLOCK), threshold // block_bytes)
    if size.n_bytes <= threshold or size.n_rows > n_blocks * _MAX_KEYS_PER_BLOCK:
        return None

    key_schema = union_all(
        *(df.select(*map(column, on)) for df in (rows, lookup))
    ).schema
    key_hash = xxhash64(*(column(key.name).cast(key.dataType) for key in key_schema))
    rows, lookup = (df.withColumn(_KEY_HASH_COL, key_hash) for df in (rows, lookup))
    block_id = pmod(xxhash64(_KEY_HASH_COL), lit(n_blocks))
    masks = {
        f"word_{i}": expr(
            f"shiftleft(1L, int(shiftright({_KEY_HASH_COL}, {6 * i}) & 63))"
        )
        for i in range(_BLOCK_WORDS)
    }
    words = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_df = broadcast(
        materialize(lookup.groupBy(block_id.alias("block")).agg(*words))
    )
    bit_checks = (bloom_df[name].bitwiseAND(mask) != 0 for name, mask in masks.items())
    may_match = reduce(operator.and_, bit_checks, bloom_df["block"] == block_id)
    return tuple(
        rows.join(bloom_df, may_match, how).drop(_KEY_HASH_COL)
        for how in ("semi", "anti")
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, sampled: DataFrame
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys and replicates only their lookup rows.

    The salt is a hash of the row's values and partition ID. This spreads even identical rows, and
    a retried task assigns the same salts regardless of row order.
    """
    key_hash = xxhash64(
        *(column(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_hashes = _find_hot_key_hashes(sampled, key_hash)
    if not hot_hashes:
        return rows.join(lookup.hint("merge"), list(on), how)

    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = key_hash.isin(hot_hashes)
    hash_cols = map(column, columns_of_type(rows, IntegralType, StringType))
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(n_salts))
    salted_df = rows.withColumn(_SALT_COL, when(is_hot, salt).otherwise(0))
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = lookup.withColumn(_SALT_COL, explode(all_salts))
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT_COL], how).drop(
        _SALT_COL
    )


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Sample ``rows`` and return the hashes of keys estimated to exceed the per-task row limit."""
    rows_per_task = get_rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    counts_df = (
        rows.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    )
    hot_keys_df = counts_df.filter(col("count") > rows_per_task * fraction).orderBy(
        desc("count")
    )
    return [row.key_hash for row in hot_keys_df.take(_MAX_HOT_KEYS)]
