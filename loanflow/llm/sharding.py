"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993) in pure Spark SQL.

Splitters are computed from exact counts rather than a sample. Each pass counts the bytes and rows
between probes on a narrow table of keys, and the next pass refines only the intervals where a
splitter is still too far from its target. The documents themselves are then shuffled once.

A shard is too large for one task, so additional splitters divide it into ranges. The histograms
give each range's row offset, so rows are numbered without moving a shard into a single partition.
"""

import math
import uuid
from dataclasses import asdict, dataclass, replace
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from loanflow.frames import materialize
from loanflow.functions.columns import column, nested_literal
from loanflow.sources.storage import DataRoot

SHARD, SLOT = "shard", "slot"

# Keys are hexadecimal, so each pass splits every unresolved interval into 4,096 buckets.
_PROBE_DIGITS = 3

# Caps the number of splitters collected and broadcast. Above this limit, ranges get larger instead.
_MAX_RANGES = 1 << 16

# Splitters within a shard only balance tasks, so they may be off by this fraction of a range.
_RANGE_TOLERANCE = 0.2


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for the shard count, size tolerance and bytes sorted per task.

    Each shard is within ``tolerance`` of the mean size. If individual documents are too large for
    that, the deviation is bounded by the size of the largest document.
    """

    n_shards: int = 8
    tolerance: float = 0.0001
    range_bytes: int = 64 << 20
    seed: int = 42


@dataclass(frozen=True)
class Splitter:
    """Search state for the boundary key at byte offset ``target``, plus or minus ``slack``.

    ``n_bytes`` and ``n_rows`` are the cumulative totals before ``key``. Until the search converges,
    ``key`` is the prefix of the interval containing the target. ``is_tied`` is set if rows with an
    identical key prevented it from reaching the target.
    """

    number: int
    target: int
    slack: int
    key: str = ""
    n_bytes: int = 0
    n_rows: int = 0
    is_tied: bool = False


def document_size() -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one for the end-of-document marker."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, with consecutive slots within each shard.

    Rows are ordered by a seeded hash of the text, then by id. This randomizes the corpus order but
    keeps identical texts adjacent; they are split across shards only to meet the target size.

    Every row is assigned exactly once, even with a null text or id. Duplicate rows get a tiebreaker
    when needed. With fewer rows than shards, some shards are empty.
    """
    if not 1 <= sharding.n_shards <= _MAX_RANGES:
        raise ValueError(
            f"n_shards must lie between 1 and {_MAX_RANGES}, got {sharding.n_shards}"
        )
    docs = docs.drop(SHARD, SLOT)
    key_col, range_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "range"))
    keyed_df = docs.withColumn(key_col, _sort_key(sharding.seed))
    splitters = find_splitters(_materialize_key_sizes(keyed_df, key_col), sharding)
    if any(splitter.is_tied for splitter in splitters):
        unique_key = concat(key_col, _to_sortable_hex(monotonically_increasing_id()))
        keyed_df = materialize(keyed_df.withColumn(key_col, unique_key))
        splitters = find_splitters(_materialize_key_sizes(keyed_df, key_col), sharding)

    row_offsets = [0, *(splitter.n_rows for splitter in splitters)]
    ranges_per_shard = len(row_offsets) // sharding.n_shards
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    tiebreaker = to_json(struct(*map(column, docs.drop("text").columns)))
    row_num = row_number().over(
        Window.partitionBy(SHARD, range_col).orderBy(key_col, tiebreaker)
    )
    return (
        keyed_df.withColumn(
            range_col,
            _find_range_index(col(key_col), [splitter.key for splitter in splitters]),
        )
        .repartitionById(len(row_offsets), range_col)
        .withColumn(SHARD, expr(f"int({range_col} DIV {ranges_per_shard})"))
        .withColumn(
            SLOT,
            get(nested_literal(slot_offsets, "array<bigint>"), range_col) + row_num - 1,
        )
        .drop(key_col, range_col)
    )


def write_shards(
    docs: DataFrame,
    root: DataRoot,
    name: str = "shards",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Write one directory per shard, with file names in slot order, and return the written rows."""
    return root.write(name, assign_shards(docs, sharding), [SHARD])


def find_splitters(key_sizes: DataFrame, sharding: ShardingConfig) -> list[Splitter]:
    """Return all range splitters in order, given a materialized table of ``key`` and ``size``."""
    (total_bytes,) = key_sizes.agg(zeroifnull(F.sum("size"))).first()
    pending = _init_splitters(
        total_bytes, sharding, key_sizes.sparkSession.sparkContext.defaultParallelism
    )
    resolved, n_digits = [], _PROBE_DIGITS
    while total_bytes and pending:
        matches = _probe_key_prefixes(key_sizes, pending, n_digits)
        pending = []
        prefix_lengths = []
        for splitter, bucket in matches:
            nearest = _snap_to_nearest_boundary(splitter, bucket)
            within_tolerance = abs(nearest.n_bytes - nearest.target) <= nearest.slack
            if within_tolerance or bucket.low == bucket.high:
                resolved.append(
                    replace(nearest, is_tied=not within_tolerance and bucket.n_rows > 1)
                )
            else:
                pending.append(_before(splitter, bucket))
                prefix_lengths.append(len(commonprefix([bucket.low, bucket.high])))
        n_digits = min(prefix_lengths, default=0) + _PROBE_DIGITS
    return sorted(resolved + pending, key=lambda splitter: splitter.number)


def _init_splitters(
    total_bytes: int, sharding: ShardingConfig, n_cores: int
) -> list[Splitter]:
    desired_per_shard = math.ceil(
        max(total_bytes / sharding.range_bytes, n_cores) / sharding.n_shards
    )
    ranges_per_shard = min(desired_per_shard, _MAX_RANGES // sharding.n_shards)
    n_ranges = ranges_per_shard * sharding.n_shards
    range_slack = math.floor(_RANGE_TOLERANCE * total_bytes / n_ranges)
    shard_slack = min(
        math.floor(sharding.tolerance / 2 * total_bytes / sharding.n_shards),
        range_slack,
    )
    return [
        Splitter(
            i,
            total_bytes * i // n_ranges,
            range_slack if i % ranges_per_shard else shard_slack,
        )
        for i in range(1, n_ranges)
    ]


def _probe_key_prefixes(
    key_sizes: DataFrame, pending: list[Splitter], n_digits: int
) -> list[tuple[Splitter, Row]]:
    """Bucket unresolved intervals by ``n_digits`` key prefix and find each target's bucket."""
    schema = "array<struct<number: int, target: bigint, key: string, n_bytes: bigint>>"
    splitter_rows = inline(nested_literal(list(map(asdict, pending)), schema))
    targets = key_sizes.sparkSession.range(1, numPartitions=1).select(splitter_rows)
    targets = targets.selectExpr(
        "number", "key AS stretch", "target - n_bytes AS target"
    )

    interval_prefix = substring("key", 1, len(pending[0].key))
    buckets = (
        key_sizes.filter(interval_prefix.isin({splitter.key for splitter in pending}))
        .groupBy(
            interval_prefix.alias("stretch"),
            substring("key", 1, n_digits).alias("prefix"),
        )
        .agg(
            F.sum("size").alias("n_bytes"),
            count("*").alias("n_rows"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    cumulative_window = Window.partitionBy("stretch").orderBy("prefix")
    histogram = buckets.withColumns(
        {
            f"{c}_before": F.sum(c).over(cumulative_window) - col(c)
            for c in ("n_bytes", "n_rows")
        }
    )
    target_buckets = histogram.join(broadcast(targets), "stretch").filter(
        "n_bytes_before <= target AND target < n_bytes_before + n_bytes"
    )
    bucket_by_splitter = {bucket.number: bucket for bucket in target_buckets.collect()}
    return [(splitter, bucket_by_splitter[splitter.number]) for splitter in pending]


def _before(splitter: Splitter, bucket: Row) -> Splitter:
    n_bytes = splitter.n_bytes + bucket.n_bytes_before
    n_rows = splitter.n_rows + bucket.n_rows_before
    return replace(splitter, key=bucket.prefix, n_bytes=n_bytes, n_rows=n_rows)


def _snap_to_nearest_boundary(splitter: Splitter, bucket: Row) -> Splitter:
    """Move the splitter to the bucket boundary nearest its target. No key falls between buckets."""
    lower = _before(splitter, bucket)
    n_bytes = lower.n_bytes + bucket.n_bytes
    n_rows = lower.n_rows + bucket.n_rows
    upper = replace(splitter, key=f"{bucket.high}0", n_bytes=n_bytes, n_rows=n_rows)
    return min(
        lower, upper, key=lambda boundary: abs(boundary.n_bytes - boundary.target)
    )


def _find_range_index(key: Column, splitters: list[str]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    bounds = nested_literal(splitters, "array<string>")
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(idx: Column, stride: Column) -> Column:
        return when(get(bounds, idx + stride - 1) <= key, idx + stride).otherwise(idx)

    return aggregate(nested_literal(strides, "array<int>"), lit(0), advance)


def _sort_key(seed: int) -> Column:
    text_hash = xxhash64(lit(seed), coalesce("text", lit("")))
    return concat(
        _to_sortable_hex(text_hash), _to_sortable_hex(col("doc_id").cast("bigint"))
    )


def _to_sortable_hex(value: Column) -> Column:
    """Encode a signed bigint as 16 order-preserving hex digits, treating null as the minimum."""
    return lpad(F.hex(zeroifnull(value.bitwiseXOR(-(1 << 63)))), 16, "0")


def _materialize_key_sizes(keyed_df: DataFrame, key_col: str) -> DataFrame:
    return materialize(
        keyed_df.select(col(key_col).alias("key"), document_size().alias("size"))
    )
