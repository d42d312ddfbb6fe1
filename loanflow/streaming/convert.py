"""Streaming conversion of raw lines into the bucketed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from loanflow.schemas import LOAN_ID, REPORTING_MONTH, ZERO_BALANCE_CODE
from loanflow.sources.buckets import BUCKET, partition_for_bucketed_write
from loanflow.sources.delimited import PERFORMANCE_LAYOUT, FileLayout, sorted_out
from loanflow.sources.storage import DataRoot
from loanflow.streaming.runner import start


def start_conversion(
    lines: DataFrame,
    root: DataRoot,
    layout: FileLayout = PERFORMANCE_LAYOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append parsed lines to ``arrived_<layout>`` and invalid lines to its rejects table.

    Each line is read and validated once. A batch adds one complete ``batch_no`` directory to each
    table, so downstream streams can read them and replaying a batch creates no duplicates.
    """
    table_name = f"arrived_{layout.name}"

    def convert_batch(batch: DataFrame, batch_id: int) -> None:
        with sorted_out(batch, layout) as (valid_df, rejected_df):
            root.append_once(
                table_name,
                f"batch_no={batch_id}",
                partition_for_bucketed_write(valid_df),
                [BUCKET],
            )
            root.append_once(
                f"rejected/{table_name}", f"batch_no={batch_id}", rejected_df
            )

    return start(
        lines.writeStream.foreachBatch(convert_batch), root, table_name, interval
    )


def compute_control_totals(reports: DataFrame) -> DataFrame:
    """Aggregate converted reports by file and month to reconcile with the servicer's totals."""
    return reports.groupBy("file_name", REPORTING_MONTH).agg(
        count("*").alias("n_rows"),
        count_distinct(LOAN_ID).alias("n_loans"),
        count(ZERO_BALANCE_CODE).alias("n_ended"),
        F.sum("current_actual_upb").alias("total_upb"),
    )
