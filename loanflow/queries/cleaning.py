"""Queries that detect, normalize and impute missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from loanflow.operators import cleaning
from loanflow.operators.missingness import missingness_dependence, null_counts
from loanflow.plans.profile import prune_reports
from loanflow.queries.tables import each, get_table_path, table
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    LOAN_ID,
    LOSS_COLUMNS,
    MARKER_COLUMNS,
    MISSING_CODES,
    MODEL_COLUMNS,
    REPORTING_MONTH,
    NUMERIC_FEATURES,
    PERFORMANCE_SCHEMA,
)
from loanflow.sources.storage import DataRoot

_DOUBLE_COLUMNS = [
    field.name for field in PERFORMANCE_SCHEMA if field.dataType == DoubleType()
]

CODES_TO_NULL_SQL = "* REPLACE ({})".format(
    ", ".join(
        f"nullif({name}, {code!r}) AS {name}" for name, code in MISSING_CODES.items()
    )
)


def cleaned_sql(loans: str) -> str:
    """Build SQL that cleans a table or subquery of loans."""
    return f"""
    SELECT * REPLACE ({each("coalesce({c}, 0) AS {c}", NUMERIC_FEATURES)},
            {each("coalesce({c}, 'missing') AS {c}", CATEGORICAL_FEATURES)}),
        (seller_name IS NOT DISTINCT FROM servicer_name)::INT AS seller_servicer_match,
        {each("({c} IS NULL)::INT AS was_missing_{c}", CATEGORICAL_FEATURES + NUMERIC_FEATURES)}
    FROM (SELECT {CODES_TO_NULL_SQL} FROM {loans})"""


def _missing_flags_sql(columns) -> str:
    predicates = {name: f"coalesce(isnan({name}), true)" for name in _DOUBLE_COLUMNS}
    flag_structs = (
        f"{{name: '{name}', gap: {predicates.get(name, f'{name} IS NULL')}}}"
        for name in columns
    )
    return f"[{', '.join(flag_structs)}]"


def clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and impute missing-value codes, and flag loans whose seller is also the servicer."""
    return cleaning.clean_loans(
        table(spark, folder, "origination").selectExpr(*MODEL_COLUMNS)
    )


CLEAN_LOANS_SQL = cleaned_sql(f"(SELECT {each('{c}', MODEL_COLUMNS)} FROM origination)")


def infinite_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Replace NaN and infinities in monthly reports with null, counting replacements per row."""
    return cleaning.non_finite_to_null(
        table(spark, folder, "performance"), count_as="n_replaced"
    )


INFINITE_TO_NULL_SQL = f"""
SELECT * REPLACE ({each("if(isfinite({c}), {c}, NULL) AS {c}", _DOUBLE_COLUMNS)}),
    {each("if(NOT isfinite({c}), 1, 0)", _DOUBLE_COLUMNS, " + ")} AS n_replaced
FROM performance"""


def mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing loss values with column means, counting imputed values per row."""
    losses = table(spark, folder, "performance").selectExpr(
        LOAN_ID, REPORTING_MONTH, *LOSS_COLUMNS
    )
    return cleaning.impute_means(losses, LOSS_COLUMNS, count_as="n_filled")


FINITE_LOSSES_SQL = f"""
SELECT {LOAN_ID}, {REPORTING_MONTH}, {each("if(isfinite({c}), {c}, NULL) AS {c}", LOSS_COLUMNS)}
FROM performance"""

# Clamp the mean to [min, max] so floating-point error cannot make a constant column vary.
_MEAN_IMPUTE_TEMPLATE = "coalesce({c}, least(greatest(avg({c}) OVER (), min({c}) OVER ()), max({c}) OVER ()))"

MEAN_IMPUTE_SQL = f"""
SELECT {LOAN_ID}, {REPORTING_MONTH}, {each(_MEAN_IMPUTE_TEMPLATE + " AS {c}", LOSS_COLUMNS)},
    {each("if(t.{c} IS NULL AND count(t.{c}) OVER () > 0, 1, 0)", LOSS_COLUMNS, " + ")} AS n_filled
FROM ({FINITE_LOSSES_SQL}) t"""


def null_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of missing values in each column of the monthly reports."""
    return null_counts(table(spark, folder, "performance")).selectExpr(
        "column_name", "n_rows", "n_nulls", "null_ratio", "any_null AS has_nulls"
    )


NULL_RATIOS_SQL = f"""
SELECT cell.name AS column_name, count(*) AS n_rows, count(*) FILTER (cell.gap) AS n_nulls,
    n_nulls / n_rows AS null_ratio, n_nulls > 0 AS has_nulls
FROM (SELECT unnest({_missing_flags_sql(PERFORMANCE_SCHEMA.names)}) AS cell FROM performance) GROUP BY 1"""


def drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write active and terminated loans' reports without all-null columns; return null counts."""
    root = DataRoot.scratch(spark, "pruned-reports")
    return prune_reports(root, get_table_path(folder, "performance")).drop("null_ratio")


DROP_NULL_COLUMNS_SQL = f"""
SELECT if(zero_balance_code IS NULL, 'running', 'ended') AS slice_name, cell.name AS column_name,
    count(*) AS n_rows, count(*) FILTER (cell.gap) AS n_nulls,
    n_nulls = n_rows AS all_null, n_nulls > 0 AS any_null
FROM (SELECT zero_balance_code, unnest({_missing_flags_sql(PERFORMANCE_SCHEMA.names)}) AS cell FROM performance)
GROUP BY 1, 2"""


def missingness_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Run chi-squared tests for dependent missingness between marker columns and other columns."""
    return missingness_dependence(table(spark, folder, "performance"), MARKER_COLUMNS)


_MISSINGNESS_PATTERNS_SQL = f"""
    SELECT {_missing_flags_sql(MARKER_COLUMNS)} AS ones, {_missing_flags_sql(PERFORMANCE_SCHEMA.names)} AS twos,
        count(*) AS k
    FROM performance GROUP BY 1, 2"""

MISSINGNESS_CHI2_SQL = f"""
WITH counts AS (
    SELECT one.name AS column_1, two.name AS column_2, sum(k) AS n,
        sum(if(NOT one.gap AND NOT two.gap, k, 0))::BIGINT AS a,
        sum(if(NOT one.gap AND two.gap, k, 0))::BIGINT AS b,
        sum(if(one.gap AND NOT two.gap, k, 0))::BIGINT AS c,
        sum(if(one.gap AND two.gap, k, 0))::BIGINT AS d
    FROM (SELECT *, unnest(twos) AS two FROM (SELECT *, unnest(ones) AS one FROM ({_MISSINGNESS_PATTERNS_SQL})))
    GROUP BY 1, 2
)
SELECT column_1, column_2, a AS n_neither, b AS n_only_2, c AS n_only_1, d AS n_both,
    coalesce(n * pow(greatest(0, abs(a * d - b * c) - n / 2), 2)
        / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0) AS chi2,
    chi2 > 3.841458820694124 AS dependent
FROM counts WHERE b + d > 0"""
