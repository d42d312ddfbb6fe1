"""Data quality checks and state transitions for monthly loan histories.

Reports are aggregated to one row per loan and month before any sort, so even a heavily skewed loan
contributes only one row per month to its window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lead,
    lit,
    when,
)

from loanflow.frames import SOURCE_PARTITION_COL, repartition_with_salt
from loanflow.functions.columns import name_at
from loanflow.functions.loans import is_default, month_number, year_of
from loanflow.operators.labels import HORIZON
from loanflow.operators.ranking import with_bounded_running_totals
from loanflow.schemas import (
    LOAN_ID,
    REPORTING_MONTH,
    DELINQUENCY_STATUS,
    ZERO_BALANCE_CODE,
)
from loanflow.session import compute_num_tasks

# In order of precedence: if a month's reports conflict, the state listed first applies.
STATES = ("default", "ended", "late_2", "late_1", "current", "other", "unreported")


def audit_histories(reports: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute data quality metrics for each loan's reports, for use before labelling.

    Counts months that are missing between the first and last report, duplicated, or conflicting
    (reported as both default and non-default). ``n_rows_after_end`` counts reports after the first
    month with a zero-balance code. ``n_horizon_months`` counts the months covered by the first
    ``horizon`` rows.
    """
    monthly_counts = reports.groupBy(LOAN_ID, REPORTING_MONTH).agg(
        count("*").alias("n_rows"),
        count_if(is_default()).alias("n_defaults"),
        count(ZERO_BALANCE_CODE).alias("n_ends"),
    )
    running_totals = with_bounded_running_totals(
        monthly_counts, ["n_rows", "n_ends"], [REPORTING_MONTH], [LOAN_ID]
    )
    month_span = (
        F.max(month_number(REPORTING_MONTH)) - F.min(month_number(REPORTING_MONTH)) + 1
    )
    return running_totals.groupBy(LOAN_ID).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_months"),
        F.min(REPORTING_MONTH).alias("first_month"),
        F.max(REPORTING_MONTH).alias("last_month"),
        (month_span - count("*")).alias("n_missing_months"),
        expr("count_if(n_rows > 1) AS n_repeated_months"),
        expr("count_if(n_defaults BETWEEN 1 AND n_rows - 1) AS n_conflicting_months"),
        expr("sum(if(n_ends_running > n_ends, n_rows, 0)) AS n_rows_after_end"),
        expr(f"count_if(n_rows_running - n_rows < {horizon}) AS n_horizon_months"),
    )


def state_transitions(reports: DataFrame) -> DataFrame:
    """Count transitions between `STATES` from one calendar month to the next, per year.

    If the next month has no report, the transition is to 'unreported'; gaps are never skipped. The
    task count scales with the number of reports to keep per-task memory bounded.
    """
    conditions = [is_default(), isnotnull(ZERO_BALANCE_CODE)]
    conditions += [col(DELINQUENCY_STATUS) == status for status in ("2", "1", "0")]
    state = coalesce(
        *map(when, conditions, range(len(conditions))), lit(len(conditions))
    )
    n_tasks = compute_num_tasks(reports.sparkSession, reports.count())
    monthly_states = (
        repartition_with_salt(
            reports.select(LOAN_ID, REPORTING_MONTH, state.alias("state")),
            LOAN_ID,
            n_tasks,
        )
        .groupBy(LOAN_ID, SOURCE_PARTITION_COL, REPORTING_MONTH)
        .agg(F.min("state").alias("state"))
        .repartition(n_tasks, LOAN_ID)
        .groupBy(LOAN_ID, REPORTING_MONTH)
        .agg(F.min("state").alias("state"))
    )

    loan_window = Window.partitionBy(LOAN_ID).orderBy(REPORTING_MONTH)
    has_next_month = (
        lead(month_number(REPORTING_MONTH)).over(loan_window)
        == month_number(REPORTING_MONTH) + 1
    )
    next_state = when(has_next_month, lead("state").over(loan_window)).otherwise(
        STATES.index("unreported")
    )
    transitions = (
        monthly_states.select(
            year_of(REPORTING_MONTH).alias("reporting_year"),
            "state",
            next_state.alias("next_state"),
        )
        .groupBy("reporting_year", "state", "next_state")
        .agg(count("*").alias("n_moves"))
    )
    from_state_total = F.sum("n_moves").over(
        Window.partitionBy("reporting_year", "state")
    )
    return transitions.select(
        "reporting_year",
        name_at(STATES, "state").alias("from_state"),
        name_at(STATES, "next_state").alias("to_state"),
        "n_moves",
        (col("n_moves") / from_state_total).alias("move_share"),
    )
