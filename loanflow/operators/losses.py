"""Realized default losses as a share of the original principal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from loanflow.functions.numbers import is_finite
from loanflow.schemas import DEFAULTED, LOAN_ID, REPORTING_MONTH

AMOUNT = "amount"
REALIZED_SHARE = "realized_share"


def final_losses(reports: DataFrame) -> DataFrame:
    """Return each loan's latest reported ``actual_loss``, breaking ties by the lowest value.

    Losses are negative. Few reports have one, and each task shuffles at most one row per loan.
    """
    sort_key = struct(-col(REPORTING_MONTH).cast("bigint"), "actual_loss")
    return (
        reports.filter(col("actual_loss").isNotNull() & is_finite("actual_loss"))
        .groupBy(LOAN_ID)
        .agg(F.min(sort_key)["actual_loss"].alias("actual_loss"))
    )


def with_realized_shares(dataset: DataFrame, reports: DataFrame) -> DataFrame:
    """Keep labelled loans with a positive ``amount`` and add ``realized_share``, the fraction lost.

    The share is between 0 and 1. It is 0 if the loan did not default or has no reported loss.
    """
    loans = dataset.withColumn(AMOUNT, col("original_unpaid_principal_balance"))
    share_sql = (
        f"if({DEFAULTED} = 1 AND actual_loss < 0, least(-actual_loss / {AMOUNT}, 1), 0)"
    )
    return (
        loans.filter(col(AMOUNT) > 0)
        .join(final_losses(reports), LOAN_ID, "left")
        .withColumn(REALIZED_SHARE, expr(share_sql))
        .drop("actual_loss")
    )
