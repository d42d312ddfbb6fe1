"""Convert raw input files to typed, bucketed Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from loanflow.operators.combine import union_all
from loanflow.schemas import LOAN_ID
from loanflow.session import run_concurrently
from loanflow.sources.buckets import read_quarantined, write_bucketed
from loanflow.sources.delimited import (
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    FileLayout,
    validate_lines,
    read_lines,
    get_rejected_lines,
)
from loanflow.sources.storage import DataRoot


def convert_to_parquet(
    root: DataRoot, origination_file: str, performance_file: str
) -> DataFrame:
    """Write the ``origination`` and ``performance`` tables and their rejected lines.

    The raw lines are scanned once, by a write that routes each to its bucket or to quarantine.
    Stored rows keep their ``file_name`` and ``line_id``. Returns per-file load statistics,
    computed from the written output.
    """
    conversions = [
        partial(_convert_file, root, origination_file, ORIGINATION_LAYOUT),
        partial(_convert_file, root, performance_file, PERFORMANCE_LAYOUT),
    ]
    return union_all(*run_concurrently(root.spark, conversions))


def check_delivery(
    root: DataRoot, origination_file: str, performance_file: str
) -> DataFrame:
    """Validate the raw files without converting them, then write and return the rejected lines."""
    checks = [
        partial(_write_rejected_lines, root, origination_file, ORIGINATION_LAYOUT),
        partial(_write_rejected_lines, root, performance_file, PERFORMANCE_LAYOUT),
    ]
    return union_all(*run_concurrently(root.spark, checks))


def _write_rejected_lines(root: DataRoot, file: str, layout: FileLayout) -> DataFrame:
    lines = read_lines(root.spark, root.input_path(file))
    return root.write(f"rejected/{layout.name}", get_rejected_lines(lines, layout))


def _convert_file(root: DataRoot, file: str, layout: FileLayout) -> DataFrame:
    validated_df = validate_lines(read_lines(root.spark, root.input_path(file)), layout)
    stored_df = write_bucketed(root, layout.name, validated_df)
    rejected_df = root.write(
        f"rejected/{layout.name}", read_quarantined(root, layout.name, validated_df)
    )
    all_lines_df = stored_df.select("file_name", LOAN_ID, layout.month).unionByName(
        rejected_df.select("file_name"), allowMissingColumns=True
    )
    return all_lines_df.groupBy(lit(layout.name).alias("source_name"), "file_name").agg(
        count("*").alias("n_lines"),
        count(LOAN_ID).alias("n_stored"),
        count_if(col(LOAN_ID).isNull()).alias("n_rejected"),
        count_distinct(LOAN_ID).alias("n_loans"),
        F.min(layout.month).alias("first_month"),
        F.max(layout.month).alias("last_month"),
    )
