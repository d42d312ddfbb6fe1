"""Survival analysis of loan exits by age, accounting for right-censored loans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, product, when

from loanflow.functions.loans import is_default, month_number, year_of
from loanflow.schemas import FIRST_PAYMENT, LOAN_ID, REPORTING_MONTH, ZERO_BALANCE_CODE


def loan_exits(reports: DataFrame) -> DataFrame:
    """Return each loan's ``exit_month`` and ``outcome``: 'default', 'ended' or 'censored'.

    A loan exits in its first month with a default or a zero-balance code. If both occur in that
    month, the default takes precedence. Without either, it is censored in its last reported month.
    """
    month = col(REPORTING_MONTH)
    event_months_df = reports.groupBy(LOAN_ID).agg(
        F.min(when(is_default(), month)).alias("first_default"),
        F.min(when(col(ZERO_BALANCE_CODE).isNotNull(), month)).alias("first_end"),
        F.max(month).alias("last_report"),
    )
    return event_months_df.selectExpr(
        LOAN_ID,
        "coalesce(least(first_default, first_end), last_report) AS exit_month",
        "CASE exit_month WHEN first_default THEN 'default' WHEN first_end THEN 'ended'"
        " ELSE 'censored' END AS outcome",
    )


def vintage_curves(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the cumulative incidence of default and termination by vintage and age at exit.

    The vintage is the first-payment year. The two outcomes are competing risks (Aalen and Johansen,
    1978): ``survival``, ``cum_default`` and ``cum_ended`` sum to 1. Reports are aggregated to one
    row per loan before the join, and each cumulative product spans only a vintage's ages in months.
    """
    age = (month_number("exit_month") - month_number(FIRST_PAYMENT)).alias("age_months")
    exit_counts_df = (
        loan_exits(reports)
        .join(loans.select(LOAN_ID, FIRST_PAYMENT), LOAN_ID)
        .groupBy(year_of(FIRST_PAYMENT).alias("vintage_year"), age)
        .agg(
            expr("count_if(outcome = 'default') AS n_defaults"),
            expr("count_if(outcome = 'ended') AS n_ended"),
            expr("count_if(outcome = 'censored') AS n_censored"),
        )
    )
    age_window = Window.partitionBy("vintage_year").orderBy("age_months")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    n_exits = expr("n_defaults + n_ended + n_censored")
    conditional_survival = expr("(n_at_risk - n_defaults - n_ended) / n_at_risk")
    survival_df = (
        exit_counts_df.withColumn("n_at_risk", F.sum(n_exits).over(at_risk_window))
        .withColumn("survival", product(conditional_survival).over(age_window))
        .withColumn("survived", lag("survival", default=1.0).over(age_window))
    )
    return survival_df.select(
        *(
            "vintage_year",
            "age_months",
            "n_at_risk",
            "n_defaults",
            "n_ended",
            "n_censored",
        ),
        "survival",
        expr("sum(n_defaults / n_at_risk * survived)")
        .over(age_window)
        .alias("cum_default"),
        expr("sum(n_ended / n_at_risk * survived)").over(age_window).alias("cum_ended"),
    )
