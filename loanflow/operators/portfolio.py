"""Loan portfolio reports on default rates and maturities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from loanflow.functions.columns import nested_literal
from loanflow.functions.loans import is_default, year_month_label, year_of
from loanflow.operators.cleaning import clean_loans
from loanflow.operators.levels import LEVEL_KEY, stack_levels
from loanflow.operators.metrics import ranking_metrics
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    CREDIT_SCORE,
    DEFAULTED,
    FIRST_PAYMENT,
    SPLIT_FLAG,
    LOAN_ID,
    REPORTING_MONTH,
    PROGRESS,
    SCORE,
)


def default_rate_by_split(dataset: DataFrame) -> DataFrame:
    """Compute the size, default rate, mean progress and date range of each dataset split."""
    return dataset.groupBy(SPLIT_FLAG).agg(
        *_default_aggregates(),
        avg(PROGRESS).alias("mean_progress"),
        F.min(FIRST_PAYMENT).alias("first_month"),
        F.max(FIRST_PAYMENT).alias("last_month"),
    )


def default_rate_by_level(
    dataset: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each cleaned level's default rate per split, and its ``lift`` over the split rate."""
    split_rates = dict(dataset.groupBy(SPLIT_FLAG).avg(DEFAULTED).collect())
    split_rate = nested_literal(split_rates, "map<string, double>")[col(SPLIT_FLAG)]
    return (
        stack_levels(clean_loans(dataset), columns, [SPLIT_FLAG, DEFAULTED])
        .groupBy(*LEVEL_KEY, SPLIT_FLAG)
        .agg(*_default_aggregates())
        .withColumn("lift", try_divide("default_rate", split_rate))
    )


def credit_score_ranking(dataset: DataFrame) -> DataFrame:
    """Compute ranking metrics per split for the negated credit score, treating missing as 0."""
    scores = clean_loans(dataset).withColumn(SCORE, -col(CREDIT_SCORE).cast("double"))
    return ranking_metrics(scores, [SPLIT_FLAG]).withColumnRenamed("n_rows", "n_loans")


def defaults_by_cohort(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Count reports and loans in default per first-payment month and reporting year.

    Reports are aggregated to one row per loan and year before the join to avoid hot keys.
    """
    loan_years = reports.groupBy(
        LOAN_ID, year_of(REPORTING_MONTH).alias("reporting_year")
    ).agg(count("*").alias("n_rows"), count_if(is_default()).alias("n_default_rows"))
    return (
        loan_years.join(loans.select(LOAN_ID, FIRST_PAYMENT), LOAN_ID)
        .groupBy(FIRST_PAYMENT, "reporting_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_default_rows").alias("n_default_rows"),
            count("*").alias("n_loans"),
            count_if(col("n_default_rows") > 0).alias("n_default_loans"),
        )
        .withColumn("default_loan_share", col("n_default_loans") / col("n_loans"))
    )


def maturities_by_year(loans: DataFrame) -> DataFrame:
    """Count loans with a reported credit score by maturity year."""
    return (
        loans.filter("maturity_date IS NOT NULL")
        .groupBy(year_month_label("maturity_date").alias("maturity_year"))
        .agg(count(CREDIT_SCORE).alias("n_loans"))
    )


def _default_aggregates() -> list[Column]:
    return [
        count("*").alias("n_loans"),
        F.sum(DEFAULTED).alias("n_defaults"),
        avg(DEFAULTED).alias("default_rate"),
    ]
