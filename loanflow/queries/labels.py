"""Queries that build default and loan progress labels."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.labels import (
    defaults_by_horizon,
    flag_defaults,
    observed_reports,
    unlabelled_loans,
)
from loanflow.plans import labels
from loanflow.queries.ingest import TYPED_PERFORMANCE_LINES_SQL
from loanflow.queries.tables import get_table_path, table
from loanflow.schemas import (
    LOAN_AGE,
    DEFAULTED,
    LOAN_ID,
    REPORTING_MONTH,
    REMAINING_MONTHS,
    DELINQUENCY_STATUS,
    ZERO_BALANCE_CODE,
)
from loanflow.sources.storage import DataRoot

IS_DEFAULT_SQL = f"""({DELINQUENCY_STATUS} IS NULL OR {DELINQUENCY_STATUS} NOT IN ('XX', '0', '1', '2', 'R', '   ')
    OR coalesce(zero_balance_code IN (3, 6, 9), false))"""

PROGRESS_SQL = f"{LOAN_AGE} / nullif({LOAN_AGE}::BIGINT + {REMAINING_MONTHS}, 0)"


def _first_n_reports_sql(source_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY {REPORTING_MONTH}, {LOAN_AGE} NULLS LAST,
            {REMAINING_MONTHS} NULLS LAST, {DELINQUENCY_STATUS} NULLS LAST, zero_balance_code NULLS LAST))::INT
        AS row_no, {REPORTING_MONTH}, {DELINQUENCY_STATUS}, zero_balance_code, {LOAN_AGE}, {REMAINING_MONTHS}
    FROM {source_sql} QUALIFY row_no <= 60"""


def labels_sql(source_sql: str, keys: str = LOAN_ID) -> str:
    """Build SQL that derives labels from a table or subquery of monthly reports."""
    return f"""
    SELECT {keys}, max({IS_DEFAULT_SQL}::INT) AS defaulted,
        bool_or(NOT {IS_DEFAULT_SQL}) AS has_progress,
        max({PROGRESS_SQL}) FILTER (NOT {IS_DEFAULT_SQL}) AS undefaulted_progress
    FROM ({_first_n_reports_sql(source_sql, keys)}) GROUP BY {keys}"""


def flag_default_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly report with a default flag and the fraction of the loan term elapsed."""
    flagged_df = flag_defaults(table(spark, folder, "performance"))
    return flagged_df.select(
        LOAN_ID,
        REPORTING_MONTH,
        DELINQUENCY_STATUS,
        ZERO_BALANCE_CODE,
        DEFAULTED,
        "progress",
    )


FLAG_DEFAULT_MONTHS_SQL = f"""
SELECT {LOAN_ID}, {REPORTING_MONTH}, {DELINQUENCY_STATUS}, zero_balance_code, {IS_DEFAULT_SQL}::INT AS defaulted,
    {PROGRESS_SQL} AS progress
FROM performance"""


def first_rows_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's monthly reports within the observation horizon."""
    observed_df = observed_reports(table(spark, folder, "performance"))
    return observed_df.select(
        LOAN_ID,
        "row_no",
        REPORTING_MONTH,
        DELINQUENCY_STATUS,
        ZERO_BALANCE_CODE,
        LOAN_AGE,
        REMAINING_MONTHS,
    )


FIRST_ROWS_PER_LOAN_SQL = _first_n_reports_sql("performance", LOAN_ID)


def build_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every loan and write the default and progress label tables."""
    label_set = labels.LabelSet(get_table_path(folder, "performance"))
    (labels_df,) = labels.build_labels(DataRoot.scratch(spark, "labels"), [label_set])
    return labels_df


BUILD_LABELS_SQL = labels_sql("performance")


def build_labels_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write default and progress label tables separately for each raw quarterly file."""
    root = DataRoot.scratch(spark, "labels-per-file")
    return labels.build_labels_per_file(
        root, get_table_path(folder, "performance_lines")
    )


BUILD_LABELS_FROM_TEXT_SQL = labels_sql(
    f"({TYPED_PERFORMANCE_LINES_SQL})", f"file_name, {LOAN_ID}"
)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans excluded from the modelling table, with the exclusion reason."""
    return unlabelled_loans(
        table(spark, folder, "origination"), table(spark, folder, "performance")
    )


LABEL_COVERAGE_SQL = f"""
SELECT {LOAN_ID},
    CASE WHEN n IS NULL THEN 'no_history' WHEN first_payment_date IS NULL THEN 'no_origination'
        WHEN NOT has_progress THEN 'only_defaults' END AS reason,
    coalesce(n, 0) AS n_rows, defaulted
FROM ({BUILD_LABELS_SQL})
JOIN (SELECT {LOAN_ID}, count(*) AS n FROM performance GROUP BY 1) USING ({LOAN_ID})
FULL JOIN origination USING ({LOAN_ID})
WHERE reason IS NOT NULL"""


def label_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative default counts and rates for each observation horizon."""
    return defaults_by_horizon(table(spark, folder, "performance"))


LABEL_HORIZONS_SQL = f"""
SELECT horizon::INT AS horizon, count(*) AS n_loans,
    count(*) FILTER (length >= horizon) AS n_observed,
    count(*) FILTER (first_default <= horizon) AS n_defaults, n_defaults / n_loans AS default_rate
FROM (
    SELECT count(*) AS length, min(row_no) FILTER ({IS_DEFAULT_SQL}) AS first_default,
        unnest(range(1, 61)) AS horizon
    FROM ({FIRST_ROWS_PER_LOAN_SQL}) GROUP BY {LOAN_ID}
) GROUP BY horizon"""
