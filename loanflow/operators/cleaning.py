"""Normalize missing values to null, then flag and impute them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, ifnull, lit, nullif, when

from loanflow.functions.columns import column, float_columns, quoted
from loanflow.functions.numbers import finite, is_finite
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    LENDER_COLUMNS,
    MISSING_CODES,
    NUMERIC_FEATURES,
)

MISSING_LEVEL = "missing"
SELLER_SERVICER_MATCH = "seller_servicer_match"


def missing_flag(name: str) -> str:
    """Return the name of the missing-value indicator that `flag_and_fill` adds for a column."""
    return f"was_missing_{name}"


def cast_features(loans: DataFrame) -> DataFrame:
    """Cast numeric features to bigint and categorical features to string, preserving nulls."""
    target_types = dict.fromkeys(NUMERIC_FEATURES, "bigint")
    target_types |= dict.fromkeys(CATEGORICAL_FEATURES, "string")
    dtypes = dict(loans.dtypes)
    return loans.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in target_types.items()
            if dtypes[name] != dtype
        }
    )


def codes_to_null(
    df: DataFrame, codes: Mapping[str, int | str] = MISSING_CODES
) -> DataFrame:
    """Replace each column's missing-value code with null."""
    return df.withColumns(
        {name: nullif(column(name), lit(code)) for name, code in codes.items()}
    )


def columns_match(left_col: str, right_col: str) -> Column:
    """Return 1 where two columns are equal or both null (null-safe equality), otherwise 0."""
    return expr(f"int({quoted(left_col)} <=> {quoted(right_col)})")


def flag_and_fill(
    df: DataFrame, columns: Sequence[str], fill_value: int | float | str
) -> DataFrame:
    """Add a 0/1 ``was_missing_<column>`` indicator for each column, then fill its nulls."""
    value = lit(fill_value)
    return df.withColumns(
        {missing_flag(name): expr(f"int({quoted(name)} IS NULL)") for name in columns}
        | {name: ifnull(column(name), value) for name in columns}
    )


def clean_loans(loans: DataFrame) -> DataFrame:
    """Fill nulls and missing-value codes in the features, and add missing-value indicators.

    Also flags loans whose seller and servicer match. Requires no fitting and no shuffle.
    """
    normalized_df = codes_to_null(cast_features(loans))
    flagged_df = normalized_df.withColumn(
        SELLER_SERVICER_MATCH, columns_match(*LENDER_COLUMNS)
    )
    filled_df = flag_and_fill(flagged_df, CATEGORICAL_FEATURES, MISSING_LEVEL)
    return flag_and_fill(filled_df, NUMERIC_FEATURES, 0)


def non_finite_to_null(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column.

    If given, ``count_as`` names a column that counts the replaced values in each row.
    """
    float_cols = float_columns(df)
    updates = {name: finite(name) for name in float_cols}
    if count_as:
        updates[count_as] = _count_true([~is_finite(name) for name in float_cols])
    return df.withColumns(updates)


def impute_means(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Fill nulls, NaN and infinities with the mean of the column's finite values.

    A column without finite values becomes null. If given, ``count_as`` names a column that counts
    the imputed values in each row.
    """
    values = {name: finite(name) for name in columns}
    means = dict(
        zip(columns, df.agg(*(avg(value) for value in values.values())).first())
    )
    updates = {name: coalesce(values[name], lit(means[name])) for name in columns}
    if count_as:
        imputable_cols = [name for name in columns if means[name] is not None]
        updates[count_as] = _count_true(
            [values[name].isNull() for name in imputable_cols]
        )
    return df.withColumns(updates)


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
