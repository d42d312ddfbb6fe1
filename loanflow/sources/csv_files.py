"""Read CSV files with a header row and infer their schema."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    when,
)

from loanflow.frames import materialize, materialize_columns
from loanflow.functions.columns import column
from loanflow.functions.text import is_plain_bigint, is_plain_decimal
from loanflow.operators.combine import lookup_join, measure_table_size
from loanflow.operators.reshape import join_column_names

# Fields may be double-quoted, with embedded quotes doubled. Short records are padded with
# nulls and extra fields are ignored. The parser drops NUL characters unless
# charToEscapeQuoteEscaping is overridden, so it is set to a Unicode noncharacter.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": "\ufffe",
    "mode": "PERMISSIVE",
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into string columns, parsed as in `parse_csv_lines`.

    Files are read as text because Spark's CSV reader skips whitespace-only records. Column names
    come from the first file's header. Rows are unordered, so headers are removed by value, one
    occurrence per file, rather than by position. Only lines that match a header are shuffled.
    """
    text_df = spark.read.text(path)
    lines = text_df.select(col("value").alias("raw_line"))
    first_splits = text_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", monotonically_increasing_id().alias("place"), "value"
    )
    # A task reads each file's lines in order, so the line with the lowest ID is the header.
    first_line = min_by("value", "place").alias("raw_line")
    headers = materialize(first_splits.groupBy("file_path").agg(first_line))
    header_lines = headers.select("raw_line")
    n_bytes = measure_table_size(headers).n_bytes
    matched, unmatched = (
        lookup_join(lines, header_lines.distinct(), ["raw_line"], how, n_bytes)
        for how in ("left_semi", "left_anti")
    )
    return _parse_records(
        headers.orderBy("file_path"), unmatched.union(matched.exceptAll(header_lines))
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse archived CSV lines (``line_id``, ``line_no``, ``raw_line``) into string columns.

    The first line of each file is a header, and the earliest header supplies the column names.
    All other non-empty lines are records.
    """
    return _parse_records(
        lines.filter("line_no = 1").orderBy("line_id"), lines.filter("line_no != 1")
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each string column.

    Returns one row per column, with a 1-based ``column_no`` and counts of populated and null or
    empty fields. There is no sampling: a single non-numeric value makes the column a string.
    """
    positional_df = records.toDF(
        *(f"_c{position}" for position in range(len(records.columns)))
    )
    fields = array(*positional_df.columns).cast("array<string>")
    text = col("text")
    type_rank = (
        when(is_plain_bigint(text), 1).when(is_plain_decimal(text), 2).otherwise(3)
    )
    column_stats = (
        positional_df.select(posexplode(fields).alias("column_no", "text"))
        .groupBy("column_no")
        .agg(
            F.max(when(text != "", type_rank)).alias("width"),
            count_if(text != "").alias("n_values"),
            count("*").alias("n_rows"),
        )
    )
    return join_column_names(column_stats, records.columns).selectExpr(
        "column_no + 1 AS column_no",
        "column_name",
        "CASE width WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_rows - n_values, 0) AS n_nulls",
    )


def cast_to_inferred_types(records: DataFrame) -> DataFrame:
    """Cast string columns to the types from `infer_types`, converting empty fields to null."""
    types = infer_types(records).select("column_name", "inferred_type").collect()
    return records.withColumns(
        {
            name: nullif(column(name), lit("")).cast(type_name)
            for name, type_name in types
        }
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from the data.

    The text is parsed once and materialized as Parquet, so inference and later scans are columnar.
    """
    records = read_csv_text(spark, path)
    return cast_to_inferred_types(
        materialize_columns(records) if records.columns else records
    )


def _parse_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    header = headers.select("raw_line").first()
    if header is None:
        return records.limit(0).select()
    names = next(csv.reader([header.raw_line]))
    positional_schema = ", ".join(
        f"_c{position} string" for position in range(len(names))
    )
    record = from_csv("raw_line", positional_schema, _CSV_OPTIONS).alias("record")
    return (
        records.filter("raw_line != ''").select(record).select("record.*").toDF(*names)
    )
