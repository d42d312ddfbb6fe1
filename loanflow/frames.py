"""DataFrame helpers for fault-tolerant materialization and partitioning."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SOURCE_PARTITION_COL = "_origin"

_MAX_PARTITIONS = 2**31 - 1


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loanflow-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that later reads benefit from column pruning."""
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage without changing rows or partitions.

    Spark fuses consecutive per-row operators into one method, which the JVM will not JIT-compile
    once it exceeds 8,000 bytes. A no-op coalesce ends the codegen stage without a shuffle.
    """
    return df.coalesce(_MAX_PARTITIONS)


def repartition_with_salt(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Repartition by ``key``, salted with the source partition id (adds `SOURCE_PARTITION_COL`).

    Scans then buffer nothing in memory, however many rows a compressed file has, and a hot key
    stays distributed until it has been aggregated per source partition.
    """
    return df.withColumn(SOURCE_PARTITION_COL, spark_partition_id()).repartition(
        n_partitions, key, SOURCE_PARTITION_COL
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per column or trial. Extra keys are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
