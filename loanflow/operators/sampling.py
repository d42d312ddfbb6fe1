"""Deterministic row sampling that depends only on row values and a seed.

Rows are sampled by hash, without being shuffled. On its own, that would keep or drop all duplicates
of a row together, so a first pass counts just the hashes, and only duplicate rows are shuffled to
sample each copy independently.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loanflow.frames import materialize
from loanflow.functions.columns import column
from loanflow.operators.combine import lookup_join
from loanflow.operators.reshape import replicate_rows
from loanflow.operators.splits import SEED

_HASH_RESOLUTION = 1 << 40

# Rows with more copies than this are shuffled without first checking whether any copy is sampled.
_CHECKED_COPIES = 64

_HASH = "_row_digest"
_N_COPIES = "_n_copies"
_COPY = "_copy"


class Sample(NamedTuple):
    """The sampled rows and the row count of the input."""

    rows: DataFrame
    n_drawn_from: int


def draw_sample(df: DataFrame, fraction: float, seed: int = SEED) -> Sample:
    """Sample each row with probability ``fraction`` and count the input rows.

    The sample is independent of row order, file layout and partitioning. ``df`` is read twice.
    """
    columns = [column(name) for name in df.columns]
    hashed = df.withColumn(_HASH, xxhash64(lit(seed), *columns))

    def is_copy_sampled(copy_idx: Column) -> Column:
        return _is_sampled(xxhash64(_HASH, copy_idx.cast("bigint")), fraction)

    # Observe after the shuffle, where Spark counts each task once even if it is retried.
    observation = Observation()
    n_copies = col(_N_COPIES)
    counts = hashed.groupBy(_HASH).agg(count("*").alias(_N_COPIES))
    counts = counts.observe(observation, F.sum(n_copies).alias("n_rows"))
    any_sampled = exists(
        sequence(lit(1), least(n_copies, lit(_CHECKED_COPIES))), is_copy_sampled
    )
    needs_shuffle = (n_copies > 1) & ((n_copies > _CHECKED_COPIES) | any_sampled)
    duplicate_hashes = materialize(counts.filter(needs_shuffle))

    with_counts = lookup_join(hashed, duplicate_hashes, [_HASH])
    candidates = materialize(
        with_counts.filter(n_copies.isNotNull() | is_copy_sampled(lit(1)))
    )
    # Hashes can collide, so recount duplicates by their column values.
    duplicate_groups = candidates.filter(n_copies.isNotNull()).groupBy(_HASH, *columns)
    copies = replicate_rows(
        duplicate_groups.agg(count("*").alias(_N_COPIES)), _N_COPIES, _COPY, _HASH
    )
    sampled_unique = candidates.filter(n_copies.isNull())
    sampled_copies = copies.filter(is_copy_sampled(col(_COPY)))
    n_rows = 0 if df.isEmpty() else observation.get["n_rows"]
    return Sample(
        sampled_unique.select(*columns).union(sampled_copies.select(*columns)), n_rows
    )


def sample_rows(
    df: DataFrame,
    fraction: float,
    seed: int = SEED,
    unique_key: Sequence[str] | None = None,
) -> DataFrame:
    """Sample rows with `draw_sample`, or in one scan by hashing ``unique_key`` columns if given."""
    if unique_key is None:
        return draw_sample(df, fraction, seed).rows
    return df.filter(
        _is_sampled(xxhash64(lit(seed), *map(column, unique_key)), fraction)
    )


def _is_sampled(row_hash: Column, fraction: float) -> Column:
    return pmod(row_hash, lit(_HASH_RESOLUTION)) < round(fraction * _HASH_RESOLUTION)
