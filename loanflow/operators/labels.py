"""Default and progress labels derived from each loan's earliest monthly reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from loanflow.frames import materialize, materialize_columns
from loanflow.functions.loans import is_default, progress
from loanflow.operators.combine import union_all, semi_join, anti_join
from loanflow.operators.ranking import top_n_per_key
from loanflow.schemas import DEFAULTED, HAS_PROGRESS, LOAN_ID, PROGRESS, REPORT_ORDER

# Length of the observation window per loan, in reports (rows) rather than calendar months.
HORIZON = 60

# The only report columns needed for labelling.
LABEL_INPUTS = (LOAN_ID, *REPORT_ORDER)


def flag_defaults(reports: DataFrame) -> DataFrame:
    """Add ``defaulted`` (0 or 1) and ``progress`` to every monthly report."""
    return reports.withColumns(
        {DEFAULTED: is_default().cast("int"), "progress": progress()}
    )


def observed_reports(
    reports: DataFrame,
    horizon: int = HORIZON,
    keys: Sequence[str] = (LOAN_ID,),
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Return the label inputs of each loan's first ``horizon`` reports, numbered by ``row_no``.

    Any ``tie_breaks`` columns are also kept and used to break ties in the report order.
    """
    sort_cols = [*REPORT_ORDER, *tie_breaks]
    order = [asc_nulls_last(name) for name in sort_cols]
    return top_n_per_key(
        reports.select(*keys, *sort_cols), keys, order, horizon, "row_no"
    )


def label_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute labels from a loan's observed reports."""
    in_default = is_default()
    return [
        F.max(in_default.cast("int")).alias(DEFAULTED),
        bool_or(~in_default).alias(HAS_PROGRESS),
        F.max(when(~in_default, progress())).alias(PROGRESS),
    ]


def label_loans(
    reports: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = (LOAN_ID,)
) -> DataFrame:
    """Compute both labels for each loan, using one scan of six columns and one shuffle.

    ``defaulted`` is 1 if any observed report is a default. ``undefaulted_progress`` is the
    maximum progress over non-default reports, including those after a cure. ``has_progress``
    indicates whether any non-default report was observed.
    """
    return (
        observed_reports(reports, horizon, keys).groupBy(*keys).agg(*label_aggregates())
    )


def extend_labels(
    labels: DataFrame, reports: DataFrame, new_reports: DataFrame
) -> DataFrame:
    """Incrementally update the stored ``labels`` of ``reports`` with ``new_reports``.

    Equivalent to `label_loans` on the union of both, but only loans with new reports are
    relabelled, from their full histories. Reports with a null loan ID are always relabelled,
    because null join keys never match.
    """
    reports = reports.select(*LABEL_INPUTS)
    new_reports = materialize_columns(new_reports.select(*LABEL_INPUTS))
    affected_ids = materialize(new_reports.select(LOAN_ID).distinct())
    has_null_id = col(LOAN_ID).isNull()
    histories = union_all(
        semi_join(reports, affected_ids), reports.filter(has_null_id), new_reports
    )
    return union_all(
        anti_join(labels.filter(~has_null_id), affected_ids), label_loans(histories)
    )


def attach_labels(
    loans: DataFrame, labels: DataFrame, require_progress: bool = True
) -> DataFrame:
    """Inner-join both labels onto the loans. Both inputs must have one row per loan.

    Loans that were in default in every observed report have no progress label and are dropped,
    unless ``require_progress`` is False.
    """
    valid_labels = labels.filter(HAS_PROGRESS) if require_progress else labels
    return loans.join(valid_labels.select(LOAN_ID, DEFAULTED, PROGRESS), LOAN_ID)


def unlabelled_loans(
    loans: DataFrame, reports: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return the loan IDs that `attach_labels` drops, each with a reason and a report count."""
    histories = label_loans(reports, horizon).join(
        reports.groupBy(LOAN_ID).count(), LOAN_ID
    )
    originated = loans.select(LOAN_ID, lit(True).alias("originated"))
    reason = (
        when(col("count").isNull(), "no_history")
        .when(col("originated").isNull(), "no_origination")
        .when(~col(HAS_PROGRESS), "only_defaults")
    )
    return (
        originated.join(histories, LOAN_ID, "full")
        .select(
            LOAN_ID,
            reason.alias("reason"),
            zeroifnull("count").alias("n_rows"),
            DEFAULTED,
        )
        .filter("reason IS NOT NULL")
    )


def defaults_by_horizon(reports: DataFrame, max_horizon: int = HORIZON) -> DataFrame:
    """Count observed and defaulted loans at each horizon from 1 to ``max_horizon``.

    Loans are pre-aggregated by history length and first default, so the table that is exploded
    over the horizons has a bounded size.
    """
    history_counts = (
        observed_reports(reports, max_horizon)
        .groupBy(LOAN_ID)
        .agg(
            F.max("row_no").alias("length"),
            F.min(when(is_default(), col("row_no"))).alias("first_default"),
        )
        .groupBy("length", "first_default")
        .count()
    )
    horizon_counts = (
        history_counts.withColumn(
            "horizon", explode(sequence(lit(1), lit(max_horizon)))
        )
        .groupBy("horizon")
        .agg(
            F.sum("count").alias("n_loans"),
            expr("sum(if(length >= horizon, count, 0)) AS n_observed"),
            expr("sum(if(first_default <= horizon, count, 0)) AS n_defaults"),
        )
    )
    horizons = reports.sparkSession.range(1, max_horizon + 1).selectExpr(
        "int(id) AS horizon"
    )
    return (
        horizons.join(horizon_counts, "horizon", "left")
        .fillna(0)
        .withColumn("default_rate", try_divide("n_defaults", "n_loans"))
    )
