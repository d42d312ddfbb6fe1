"""Parquet tables bucketed by loan ID, so that lookups avoid a full scan.

Tables are partitioned by ``row_hash``, with all of a loan's rows in one partition. Files are sorted
by loan ID and have a Bloom filter on it, so lookups also skip row groups and pages.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64
from pyspark.sql.types import StructType

from loanflow.operators.combine import lookup_join
from loanflow.schemas import LOAN_ID
from loanflow.session import get_rows_per_task
from loanflow.sources import files
from loanflow.sources.storage import DataRoot

BUCKET = "row_hash"
N_BUCKETS = 50
ROW_GROUP_BYTES = 32 << 20

# Struct column with the details of a quarantined row. Null for valid rows.
QUARANTINE = "_set_aside"
_NO_BUCKET = -1

_LAYOUT_METADATA_FILE = "_layout.json"

# One skewed loan may have this fraction of all rows, so its bucket needs that fraction of tasks.
_SKEW_THRESHOLD = 1 / 3

# Approximate compressed size of one loan's reports, used to size each row group's Bloom filter.
_BYTES_PER_LOAN = 512

# Maximum number of loan IDs to push down to the scan. A longer list would hit every row group.
_MAX_PUSHDOWN_LOANS = 5000


def compute_bucket(loan_id: Column, n_buckets: int = N_BUCKETS) -> Column:
    """Hash a loan ID to its bucket. The mapping is consistent across tables and runs."""
    return pmod(xxhash64(loan_id), lit(n_buckets)).cast("int")


def partition_for_bucketed_write(
    df: DataFrame, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Add ``row_hash``, repartition, and sort by bucket and loan ID for a partitioned write.

    Repartitioning by bucket alone would send a skewed key (a pool account) to one task. Salting
    spreads each bucket across enough tasks even without AQE; when enabled, AQE balances file sizes.

    Rows that already have a ``row_hash`` come from a bucketed table and are not shuffled.
    """
    if BUCKET in df.columns:
        bucketed_df = df.filter(col(BUCKET).isNotNull())
        new_df = df.filter(col(BUCKET).isNull())
        combined_df = bucketed_df.unionByName(
            partition_for_bucketed_write(new_df.drop(BUCKET), n_buckets)
        )
        return combined_df.sortWithinPartitions(BUCKET, LOAN_ID)
    bucket = compute_bucket(col(LOAN_ID), n_buckets)
    if QUARANTINE in df.columns:
        bucket = when(col(QUARANTINE).isNull(), bucket).otherwise(_NO_BUCKET)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = spark_partition_id() % math.ceil(n_partitions * _SKEW_THRESHOLD)
    salted_df = df.withColumns({BUCKET: bucket, "_salt": salt}).hint(
        "rebalance", BUCKET, "_salt"
    )
    return salted_df.drop("_salt").sortWithinPartitions(BUCKET, LOAN_ID)


def write_bucketed(
    root: DataRoot,
    name: str,
    df: DataFrame,
    n_buckets: int = N_BUCKETS,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Write ``df`` partitioned by bucket and return the stored table, including ``row_hash``.

    The same write routes rows with a non-null `QUARANTINE` value to a separate directory, which is
    hidden from readers before the table is marked as committed; see `read_quarantined`.
    """
    spark, path = root.spark, root.path(name)
    options = {
        "parquet.block.size": row_group_bytes,
        f"parquet.bloom.filter.enabled#{LOAN_ID}": True,
        f"parquet.bloom.filter.expected.ndv#{LOAN_ID}": math.ceil(
            row_group_bytes / _BYTES_PER_LOAN
        ),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    root.store(name, partition_for_bucketed_write(df, n_buckets), [BUCKET], options)
    if files.exists(spark, quarantine_partition := f"{path}/{BUCKET}={_NO_BUCKET}"):
        files.move(spark, quarantine_partition, f"{path}/{QUARANTINE}/rows")
    files.write_json(spark, f"{path}/{_LAYOUT_METADATA_FILE}", {"n_buckets": n_buckets})
    files.mark_committed(spark, path)
    return root.read(name, df.drop(QUARANTINE).withColumn(BUCKET, lit(0)).schema)


def read_quarantined(root: DataRoot, name: str, source_df: DataFrame) -> DataFrame:
    """Read the `QUARANTINE` fields of the ``source_df`` rows that `write_bucketed` quarantined."""
    template_df = source_df.select(QUARANTINE)
    path = f"{root.path(name)}/{QUARANTINE}/rows"
    quarantined_df = (
        root.read(path, template_df.schema)
        if files.exists(root.spark, path)
        else template_df.limit(0)
    )
    return quarantined_df.select(f"{QUARANTINE}.*")


def open_bucketed(
    root: DataRoot, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table for `filter_by_loans`, adding any bucket count to the ``row_hash`` metadata."""
    table = root.read(name, schema).drop(QUARANTINE)
    metadata_path = f"{root.input_path(name)}/{_LAYOUT_METADATA_FILE}"
    if BUCKET not in table.columns or not files.exists(root.spark, metadata_path):
        return table
    return table.withMetadata(BUCKET, files.read_json(root.spark, metadata_path))


def get_bucket_count(table: DataFrame) -> int | None:
    """Return the bucket count of a table from `open_bucketed`, or None for any other table."""
    return (
        table.schema[BUCKET].metadata.get("n_buckets")
        if BUCKET in table.columns
        else None
    )


def read_bucketed(root: DataRoot, name: str) -> DataFrame:
    """Read a stored table and drop its bucket column, if present."""
    return open_bucketed(root, name).drop(BUCKET)


def filter_by_loans(table: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose loan ID is in ``loans``, ignoring duplicates in ``loans``.

    Tables from `open_bucketed` are pruned to the matching partitions. A short ID list is also
    pushed down to the Parquet reader; a long one is applied with a semi join.
    """
    loan_ids = loans.select(LOAN_ID).filter(col(LOAN_ID).isNotNull()).distinct()
    n_buckets = get_bucket_count(table)
    bucketed_ids = loan_ids.withColumn(
        BUCKET, compute_bucket(col(LOAN_ID), n_buckets or 1)
    )

    pushdown_limit = min(_MAX_PUSHDOWN_LOANS, get_rows_per_task(table.sparkSession))
    id_rows = bucketed_ids.take(pushdown_limit + 1)
    can_push_down = len(id_rows) <= pushdown_limit
    if n_buckets:
        bucket_rows = (
            id_rows
            if can_push_down
            else bucketed_ids.select(BUCKET).distinct().collect()
        )
        table = table.filter(col(BUCKET).isin({row[BUCKET] for row in bucket_rows}))
    if can_push_down:
        return table.filter(col(LOAN_ID).isin([row[LOAN_ID] for row in id_rows])).drop(
            BUCKET
        )
    return (
        lookup_join(table, loan_ids, [LOAN_ID], "left_semi")
        .select(*table.columns)
        .drop(BUCKET)
    )
