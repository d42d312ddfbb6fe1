"""Data profiling: summary statistics and distributions, written as tables rather than charts."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when

from loanflow.frames import materialize, materialize_columns
from loanflow.functions.columns import numeric_columns
from loanflow.operators.correlation import correlation_matrix
from loanflow.operators.distributions import (
    density_curves,
    histogram_on_edges,
    histograms,
    yearly_histograms,
)
from loanflow.operators.missingness import (
    drop_null_columns,
    missingness_dependence,
    null_counts,
)
from loanflow.operators.portfolio import maturities_by_year
from loanflow.operators.sampling import draw_sample
from loanflow.operators.splits import SEED
from loanflow.operators.summary import describe, summarize
from loanflow.schemas import (
    CREDIT_SCORE,
    FIRST_PAYMENT,
    LOAN_ID,
    LOSS_COLUMNS,
    MARKER_COLUMNS,
    MISSING_CODES,
    REPORTING_MONTH,
    MONTH_COLUMNS,
    ZERO_BALANCE_CODE,
)
from loanflow.session import run_concurrently
from loanflow.sources.csv_files import read_csv
from loanflow.sources.loan_files import read_loans, read_reports
from loanflow.sources.storage import DataRoot

SUMMARY = "summary"
ORIGINATION_PROFILE = "origination_profile"
PERFORMANCE_PROFILE = "performance_profile"

# Bin edges for first-payment months. The few loans at or beyond the last edge are outliers.
FIRST_PAYMENT_EDGES = (200900, 201000, 201100, 201150)

PREVIEW_ROWS = 5

_QUARTILE_RANK_ERROR = 0.01
_SAMPLE_ROWS_PER_FILE = 2_000_000


def select_histogram_inputs(loans: DataFrame) -> DataFrame:
    """Select numeric columns for histograms, nulling sentinels and outliers that distort them."""
    columns = [name for name in numeric_columns(loans) if name != "maturity_date"]
    first_payment = col(FIRST_PAYMENT)
    return loans.select(*columns).withColumns(
        {
            CREDIT_SCORE: nullif(CREDIT_SCORE, lit(MISSING_CODES[CREDIT_SCORE])),
            FIRST_PAYMENT: when(first_payment < FIRST_PAYMENT_EDGES[-1], first_payment),
        }
    )


def first_payment_counts(loans: DataFrame) -> DataFrame:
    """Return the loan count (``n_loans``) for each bin defined by `FIRST_PAYMENT_EDGES`."""
    counts_df = histogram_on_edges(loans, FIRST_PAYMENT, FIRST_PAYMENT_EDGES)
    return counts_df.withColumnRenamed("n_rows", "n_loans")


def preview_reports(reports: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` reports by loan and month, breaking ties on the other columns.

    Only the two key columns are fully scanned. Filtering on them avoids a full scan of the rest.
    """
    keys = (
        reports.select(LOAN_ID, REPORTING_MONTH)
        .orderBy(LOAN_ID, REPORTING_MONTH)
        .take(n_rows)
    )
    loan_ids = {key[LOAN_ID] for key in keys}
    months = {key[REPORTING_MONTH] for key in keys}
    candidates_df = reports.filter(
        col(LOAN_ID).isin(loan_ids) & col(REPORTING_MONTH).isin(months)
    )
    return candidates_df.orderBy(
        LOAN_ID, REPORTING_MONTH, struct(*reports.columns)
    ).limit(n_rows)


def profile_origination(
    root: DataRoot, origination: str, text: bool = False
) -> DataFrame:
    """Profile all loans. Write the distributions and per-column summary, and return the summary."""
    loans = read_loans(root.spark, root.input_path(origination), text)
    output = root.child(ORIGINATION_PROFILE)
    steps = [_write_loan_summary, _write_loan_distributions]
    summary_df, _ = run_concurrently(
        root.spark, [partial(step, output, loans) for step in steps]
    )
    return summary_df


def profile_performance(
    root: DataRoot,
    performance: str,
    text: bool = False,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Summarize all monthly reports and profile a sample in detail.

    Writes a preview, the sample with its distributions, missingness dependence and loss
    correlations, and the per-column summary, which is returned. Quartiles have at most 1% rank
    error. Raw files are parsed once into Parquet, since later scans need only some columns.
    """
    path = root.input_path(performance)
    output = root.child(PERFORMANCE_PROFILE)
    reports = read_reports(root.spark, path, text)
    if text:
        reports = materialize_columns(reports)
    (sampled_df, n_rows), statistics, _ = run_concurrently(
        root.spark,
        [
            partial(draw_sample, reports, fraction, seed),
            partial(describe, reports, rank_error=_QUARTILE_RANK_ERROR),
            lambda: output.write("preview", preview_reports(reports)),
        ],
    )
    n_files = max(1, math.ceil(n_rows * fraction / _SAMPLE_ROWS_PER_FILE))
    sample = output.write("sample", sampled_df.coalesce(n_files))
    profile_tables = {
        "yearly_histograms": yearly_histograms(sample, MONTH_COLUMNS),
        "missingness": missingness_dependence(sample, MARKER_COLUMNS),
        "correlations": correlation_matrix(sample, LOSS_COLUMNS),
    }
    summary_df, *_ = run_concurrently(
        root.spark,
        [
            partial(_write_report_summary, output, statistics, sample, n_rows),
            partial(_write_report_distributions, output, sample),
            partial(output.write_all, profile_tables),
        ],
    )
    return summary_df


def summarize_csv(
    root: DataRoot, source: str = "input", output: str = SUMMARY
) -> DataFrame:
    """Write and return exact summary statistics for the numeric columns of CSV files."""
    root.protect([source], [output])
    return root.write(output, describe(read_csv(root.spark, root.input_path(source))))


def prune_reports(root: DataRoot, performance: str, how: str = "all") -> DataFrame:
    """Write reports to separate ``running`` and ``ended`` tables, dropping null columns from each.

    ``how`` is passed to `drop_null_columns`. Returns the null counts of each non-empty slice.
    """
    slice_name = when(col(ZERO_BALANCE_CODE).isNull(), "running").otherwise("ended")
    reports = read_reports(root.spark, root.input_path(performance))
    counts_df = materialize(
        null_counts(reports.withColumn("slice_name", slice_name), ["slice_name"])
    )
    root.write_all(
        {
            name: drop_null_columns(
                reports.filter(slice_name == name),
                how,
                counts_df.filter(col("slice_name") == name),
            )
            for name in ("running", "ended")
        }
    )
    return counts_df


def _write_loan_summary(output: DataRoot, loans: DataFrame) -> DataFrame:
    null_stats_df = null_counts(loans).select("column_name", "n_rows", "null_ratio")
    return output.write(
        SUMMARY, null_stats_df.join(describe(loans), "column_name", "left")
    )


def _write_loan_distributions(output: DataRoot, loans: DataFrame) -> None:
    numeric_df = select_histogram_inputs(loans)
    summaries = summarize(numeric_df, numeric_df.columns)
    output.write_all(
        {
            "histograms": histograms(numeric_df, summaries),
            "density_curves": density_curves(numeric_df, summaries),
            "first_payments": first_payment_counts(loans),
            "maturities": maturities_by_year(loans),
        }
    )


def _write_report_summary(
    output: DataRoot, statistics: DataFrame, sample: DataFrame, n_rows: int
) -> DataFrame:
    summary_df = (
        null_counts(sample)
        .join(statistics, "column_name", "left")
        .selectExpr(
            "column_name",
            f"{n_rows}L AS n_rows",
            *statistics.columns[1:],
            "n_rows AS n_sample",
            "null_ratio AS sample_null_ratio",
        )
    )
    return output.write(SUMMARY, summary_df)


def _write_report_distributions(output: DataRoot, sample: DataFrame) -> None:
    summaries = summarize(sample, numeric_columns(sample))
    non_month_summaries = [
        summary for summary in summaries if summary.column_name not in MONTH_COLUMNS
    ]
    output.write_all(
        {
            "histograms": histograms(sample, non_month_summaries),
            "density_curves": density_curves(sample, summaries, exact=False),
        }
    )
