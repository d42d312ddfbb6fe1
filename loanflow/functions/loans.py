"""Row-level column expressions for loan records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from loanflow.functions.columns import quoted
from loanflow.schemas import (
    LOAN_AGE,
    DEFAULT_ZERO_BALANCE_CODES,
    PERFORMING_STATUSES,
    REMAINING_MONTHS,
    DELINQUENCY_STATUS,
    ZERO_BALANCE_CODE,
)


def is_default() -> Column:
    """Flag monthly reports in default. Never null: an unrecognized status counts as a default."""
    is_performing = col(DELINQUENCY_STATUS).isin(*PERFORMING_STATUSES)
    has_default_code = col(ZERO_BALANCE_CODE).isin(*DEFAULT_ZERO_BALANCE_CODES)
    return when(has_default_code, True).when(is_performing, False).otherwise(True)


def progress() -> Column:
    """Return the elapsed fraction of the loan term, unclipped; null if the term is 0 or missing."""
    return expr(f"try_divide({LOAN_AGE}, bigint({LOAN_AGE}) + {REMAINING_MONTHS})")


def year_of(month_col: str) -> Column:
    """Extract the year from a YYYYMM number."""
    return expr(f"int(floor({quoted(month_col)} / 100))")


def month_number(month_col: str) -> Column:
    """Convert a YYYYMM number to a month index that is consecutive across years."""
    return 12 * year_of(month_col) + expr(f"pmod({quoted(month_col)}, 100)")


def year_month_label(month_col: str) -> Column:
    """Convert a YYYYMM number to its year label, e.g. 203904 to '203900'."""
    return expr(f"concat(left(string({quoted(month_col)}), 4), '00')")
