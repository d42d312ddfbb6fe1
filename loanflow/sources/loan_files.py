"""Read loans and monthly reports as typed DataFrames from Parquet or raw text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loanflow.frames import materialize
from loanflow.operators.ranking import top_n_per_key
from loanflow.schemas import LOAN_ID, ORIGINATION_SCHEMA, PERFORMANCE_SCHEMA
from loanflow.sources.delimited import (
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    parse_lines,
    read_delimited,
    read_lines,
)


def read_loans(
    spark: SparkSession, path: str, text: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Read one row per loan, deduplicating raw or converted files by keeping the last line.

    ``also`` lists extra columns to keep, such as that line's ``file_name``.
    """
    if text:
        loans = parse_lines(read_lines(spark, path), ORIGINATION_LAYOUT)
    else:
        loans = spark.read.parquet(path)
    columns = [*ORIGINATION_SCHEMA.names, *also]
    if "line_id" not in loans.columns:
        return loans.select(*columns)
    return materialize(
        top_n_per_key(loans, [LOAN_ID], [desc("line_id")], 1).select(*columns)
    )


def read_reports(
    spark: SparkSession, path: str, text: bool = False, columns: Sequence[str] = ()
) -> DataFrame:
    """Read all monthly reports, including duplicates. ``columns`` defaults to all columns."""
    if text:
        return read_delimited(spark, path, PERFORMANCE_LAYOUT, columns=columns)
    return (
        spark.read.schema(PERFORMANCE_SCHEMA)
        .parquet(path)
        .selectExpr(*(columns or PERFORMANCE_SCHEMA.names))
    )


@dataclass(frozen=True)
class LoanFiles:
    """Input paths for a loan portfolio. If ``text`` is set, both point to raw text files."""

    origination: str
    performance: str
    text: bool = False

    def loans(self, spark: SparkSession) -> DataFrame:
        """See `read_loans`."""
        return read_loans(spark, self.origination, self.text)

    def reports(self, spark: SparkSession, columns: Sequence[str] = ()) -> DataFrame:
        """See `read_reports`."""
        return read_reports(spark, self.performance, self.text, columns)
