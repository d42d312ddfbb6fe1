"""Ingestion queries that read, validate, store and union source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loanflow.operators.combine import (
    add_source_column,
    union_all,
    union_shared_columns,
)
from loanflow.plans import convert
from loanflow.queries.tables import each, get_raw_loan_files, table
from loanflow.schemas import LOAN_ID, MODEL_COLUMNS, REPORTING_MONTH
from loanflow.sources.buckets import BUCKET, write_bucketed
from loanflow.sources.csv_files import (
    infer_types,
    parse_csv_lines,
    cast_to_inferred_types,
)
from loanflow.sources.delimited import (
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    FileLayout,
    parse_lines,
    read_lines,
)
from loanflow.sources.storage import DataRoot


def _validated_lines_sql(layout: FileLayout) -> str:
    field_sql = {
        name: f"f[{position}]" for position, name in enumerate(layout.fields.names, 1)
    }
    empty_key_cases = " ".join(
        f"WHEN {field_sql[key]} = '' THEN '{key}'" for key in layout.keys
    )
    bad_number_cases = " ".join(
        f"""WHEN {field_sql[name]} <> '' AND NOT coalesce(
            regexp_full_match({field_sql[name]}, '-?[0-9]+([.]{fraction_pattern}+)?')
            AND isfinite(try_cast({field_sql[name]} AS {type_name})), false) THEN '{name}'"""
        for name, type_name in layout.type_names.items()
        if (
            fraction_pattern := {"double": "[0-9]", "int": "0", "bigint": "0"}.get(
                type_name
            )
        )
    )
    return f"""
    SELECT '{layout.name}' AS source_name, line_id, file_name, f, len(f)::INT AS n_fields,
        CASE WHEN n_fields <> 32 THEN NULL {empty_key_cases} {bad_number_cases} END AS column_name,
        CASE WHEN n_fields <> 32 THEN 'field_count'
            WHEN CASE {empty_key_cases} END IS NOT NULL THEN 'empty_key'
            WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, string_split(raw_line, '|') AS f FROM {layout.name}_lines)"""


def _typed_lines_sql(layout: FileLayout) -> str:
    casts_sql = ", ".join(
        f"try_cast(nullif(f[{layout.fields.names.index(name) + 1}], '')"
        f" AS {layout.type_names[name]}) AS {name}"
        for name in layout.table.names
    )
    validated_sql = _validated_lines_sql(layout)
    return f"SELECT line_id, file_name, {casts_sql} FROM ({validated_sql}) WHERE reason IS NULL"


def _file_line_counts_sql(layout: FileLayout) -> str:
    return f"""
    SELECT '{layout.name}' AS source_name, file_name, count(*) AS n_lines,
        count({LOAN_ID}) AS n_stored, n_lines - n_stored AS n_rejected,
        count(DISTINCT {LOAN_ID}) AS n_loans,
        min({layout.month}) AS first_month, max({layout.month}) AS last_month
    FROM {layout.name}_lines LEFT JOIN ({_typed_lines_sql(layout)}) USING (line_id, file_name)
    GROUP BY file_name"""


TYPED_ORIGINATION_LINES_SQL = _typed_lines_sql(ORIGINATION_LAYOUT)
TYPED_PERFORMANCE_LINES_SQL = _typed_lines_sql(PERFORMANCE_LAYOUT)


def read_origination(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid raw origination lines into typed rows."""
    lines = read_lines(spark, get_raw_loan_files(folder).origination).drop("file_name")
    return parse_lines(lines, ORIGINATION_LAYOUT)


READ_ORIGINATION_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM ({TYPED_ORIGINATION_LINES_SQL})"
)


def read_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid raw performance lines into typed rows."""
    lines = read_lines(spark, get_raw_loan_files(folder).performance).drop("file_name")
    return parse_lines(lines, PERFORMANCE_LAYOUT)


READ_PERFORMANCE_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM ({TYPED_PERFORMANCE_LINES_SQL})"
)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines that fail validation, with the rejection reason and invalid field."""
    raw_files = get_raw_loan_files(folder)
    root = DataRoot.scratch(spark, "delivery-check")
    return convert.check_delivery(
        root, raw_files.origination, raw_files.performance
    ).drop("raw_line")


REJECTED_LINES_SQL = f"""
SELECT source_name, line_id, file_name, n_fields, reason, column_name
FROM ({_validated_lines_sql(ORIGINATION_LAYOUT)} UNION ALL {_validated_lines_sql(PERFORMANCE_LAYOUT)})
WHERE reason IS NOT NULL"""


def convert_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Convert origination and performance files to bucketed Parquet; return per-file counts."""
    raw_files = get_raw_loan_files(folder)
    root = DataRoot.scratch(spark, "conversion")
    return convert.convert_to_parquet(
        root, raw_files.origination, raw_files.performance
    )


CONVERT_TO_PARQUET_SQL = f"""
{_file_line_counts_sql(ORIGINATION_LAYOUT)} UNION ALL {_file_line_counts_sql(PERFORMANCE_LAYOUT)}"""


def bucket_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write bucketed monthly reports and return row counts and month ranges by loan and bucket."""
    root = DataRoot.scratch(spark, "buckets")
    bucketed_df = write_bucketed(
        root, "performance", table(spark, folder, "performance")
    )
    return bucketed_df.groupBy(LOAN_ID, BUCKET).agg(
        count("*").alias("n_rows"),
        F.min(REPORTING_MONTH).alias("first_month"),
        F.max(REPORTING_MONTH).alias("last_month"),
    )


def union_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored monthly reports with those parsed from the incoming raw files."""
    stored_df = table(spark, folder, "performance")
    incoming_df = get_raw_loan_files(folder).reports(spark)
    return union_all(*add_source_column({"stored": stored_df, "text": incoming_df}))


UNION_PERFORMANCE_SQL = f"""
SELECT 'stored' AS source_name, * FROM performance
UNION ALL SELECT 'text', * EXCLUDE (line_id, file_name) FROM ({TYPED_PERFORMANCE_LINES_SQL})"""


def union_loan_books(spark: SparkSession, folder: str) -> DataFrame:
    """Union closed and new loans on their shared columns."""
    loans_by_source = {
        name: table(spark, folder, name) for name in ("origination", "new_loans")
    }
    return union_shared_columns(*add_source_column(loans_by_source))


UNION_LOAN_BOOKS_SQL = f"""
SELECT 'origination' AS source_name, {each("{c}", MODEL_COLUMNS)} FROM origination
UNION ALL SELECT 'new_loans', {each("{c}", MODEL_COLUMNS)} FROM new_loans"""


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the appraisal CSV files and cast each column to its inferred type."""
    return cast_to_inferred_types(
        parse_csv_lines(table(spark, folder, "appraisal_lines"))
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the appraisal CSV files from their header and all their values."""
    return infer_types(parse_csv_lines(table(spark, folder, "appraisal_lines")))


APPRAISAL_FIELDS_SQL = """
WITH lines AS (
    SELECT line_id, line_no,
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM appraisal_lines WHERE raw_line <> ''
), header AS (
    SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1)::INT AS column_no
    FROM (SELECT fields FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1)
), records AS (
    SELECT fields, unnest(range(1, (SELECT count(*) + 1 FROM header))) AS column_no
    FROM lines WHERE line_no <> 1
)
SELECT header.column_no, column_name,
    nullif(regexp_replace(fields[header.column_no], '^"(.*)"$', '\\1'), '') AS field
FROM header JOIN records USING (column_no)"""

INFER_CSV_SCHEMA_SQL = f"""
SELECT column_no, column_name,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+'))
            AND count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(field) AS n_values, count(*) - count(field) AS n_nulls
FROM ({APPRAISAL_FIELDS_SQL}) GROUP BY column_no, column_name"""
