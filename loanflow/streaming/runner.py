"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loanflow.sources.delimited import RAW_LINE
from loanflow.sources.storage import DataRoot


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``max_files`` per batch."""
    return (
        _build_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(input_dir)
        .selectExpr(*schema.names)
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files from a directory as rows of ``file_name`` and ``raw_line``."""
    lines = _build_stream_reader(spark, max_files).text(input_dir)
    return lines.selectExpr("_metadata.file_name", f"value AS {RAW_LINE}")


def start(
    writer: DataStreamWriter, root: DataRoot, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start the streaming query for the table ``name``, resuming from its checkpoint.

    With a trigger ``interval`` such as '5 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint = root.path(f"checkpoints/{name}")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _build_stream_reader(spark: SparkSession, max_files: int | None):
    reader = spark.readStream
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )
