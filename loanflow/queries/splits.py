"""Queries for the modelling table and alternative split strategies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow.frames import materialize
from loanflow.operators import splits
from loanflow.operators.labels import label_loans
from loanflow.operators.sampling import sample_rows
from loanflow.plans.prepare import PreparationJob
from loanflow.queries.ingest import (
    TYPED_ORIGINATION_LINES_SQL,
    TYPED_PERFORMANCE_LINES_SQL,
)
from loanflow.queries.labels import BUILD_LABELS_SQL, labels_sql
from loanflow.queries.tables import (
    each,
    get_raw_loan_files,
    get_typed_loan_files,
    table,
)
from loanflow.schemas import (
    DEFAULTED,
    FIRST_PAYMENT,
    SPLIT_FLAG,
    LOAN_ID,
    MODEL_COLUMNS,
)
from loanflow.sources.storage import DataRoot

AS_OF_DATE = date(2014, 1, 1)


def dataset_sql(loans_source: str, labels_query: str) -> str:
    """Build SQL for the modelling table from a loans table or subquery and a labels query."""
    return f"""
    WITH marked AS (
        SELECT {each("{c}", MODEL_COLUMNS)},
            row_number() OVER (ORDER BY first_payment_date DESC, {LOAN_ID} DESC)
                <= least(1000, count(*) OVER () // 10) AS held_out
        FROM {loans_source}
    )
    SELECT * EXCLUDE (held_out, has_progress),
        CASE WHEN held_out THEN 'test'
            WHEN row_number() OVER (PARTITION BY held_out ORDER BY first_payment_date, {LOAN_ID})
                <= 9 * count(*) OVER (PARTITION BY held_out) // 10 THEN 'train'
            ELSE 'val' END AS flag
    FROM marked JOIN ({labels_query}) USING ({LOAN_ID}) WHERE has_progress"""


def dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the same rows as `build_dataset` without writing the label tables."""
    labels = label_loans(table(spark, folder, "performance"))
    return splits.build_modelling_table(table(spark, folder, "origination"), labels)


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modelling table: label loans, hold out the latest and split the rest by time."""
    return PreparationJob(
        DataRoot.scratch(spark, "dataset"), get_typed_loan_files(folder)
    ).dataset()


BUILD_DATASET_SQL = dataset_sql("origination", BUILD_LABELS_SQL)


def build_dataset_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modelling table directly from raw files."""
    return PreparationJob(
        DataRoot.scratch(spark, "dataset"), get_raw_loan_files(folder)
    ).dataset()


LATEST_ORIGINATION_LINES_SQL = f"""
SELECT * FROM ({TYPED_ORIGINATION_LINES_SQL})
QUALIFY line_id = max(line_id) OVER (PARTITION BY {LOAN_ID})"""

BUILD_DATASET_FROM_TEXT_SQL = dataset_sql(
    f"({LATEST_ORIGINATION_LINES_SQL})", labels_sql(f"({TYPED_PERFORMANCE_LINES_SQL})")
)


def _read_loan_dates(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "origination").select(LOAN_ID, FIRST_PAYMENT)


TIME_RANKS_SQL = f"""
SELECT {LOAN_ID}, first_payment_date, count(*) OVER () AS n,
    row_number() OVER (ORDER BY first_payment_date, {LOAN_ID}) AS time_rank
FROM origination"""


def latest_loans_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1,000 most recent loans as a fixed-size test set."""
    return splits.latest_rows(
        _read_loan_dates(spark, folder), splits.DatasetSplit.test_size
    )


LATEST_LOANS_HOLDOUT_SQL = f"""
SELECT {LOAN_ID}, first_payment_date, (n + 1 - time_rank)::INT AS recency_rank
FROM ({TIME_RANKS_SQL}) WHERE recency_rank <= 1000"""


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split loans 90/10 by exact chronological rank, and write the splits and their sizes."""
    root = DataRoot.scratch(spark, "time-split")
    loans = _read_loan_dates(spark, folder)
    split_loans = root.write("split", splits.ranked_split(loans, splits.TRAIN_VAL))
    root.write("split_sizes", splits.split_sizes(split_loans))
    return split_loans


TIME_SPLIT_SQL = f"""
SELECT {LOAN_ID}, first_payment_date, time_rank, time_rank / n AS rank_fraction,
    if(time_rank <= 9 * n // 10, 'train', 'val') AS flag
FROM ({TIME_RANKS_SQL})"""


def time_split_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Split loans chronologically 80/10/10 into train, test and validation, in that order."""
    return splits.ordered_split(_read_loan_dates(spark, folder), splits.TRAIN_TEST_VAL)


TIME_SPLIT_THREE_WAY_SQL = f"""
SELECT {LOAN_ID}, first_payment_date,
    CASE WHEN time_rank <= 8 * n // 10 THEN 'train' WHEN time_rank <= 9 * n // 10 THEN 'test'
        ELSE 'val' END AS flag
FROM ({TIME_RANKS_SQL})"""


def time_split_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Split loans chronologically 90/10, with at most 0.1% rank error at the cutoff."""
    return splits.ordered_split(
        _read_loan_dates(spark, folder), splits.TRAIN_VAL, rank_error=0.001
    )


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split loans exactly 80/20 into train and test."""
    return splits.random_split(_read_loan_dates(spark, folder), splits.TRAIN_TEST)


def out_of_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split new loans by received date as of `AS_OF_DATE`, with warm-up and ageing gaps."""
    new_loans = materialize(
        table(spark, folder, "new_loans").select(LOAN_ID, "received_at").distinct()
    )
    split_loans = splits.out_of_time_split(
        new_loans, "received_at", splits.OutOfTimePeriods(AS_OF_DATE)
    )
    return split_loans.select(LOAN_ID, SPLIT_FLAG)


OUT_OF_TIME_SPLIT_SQL = f"""
WITH loans AS (SELECT DISTINCT {LOAN_ID}, received_at FROM new_loans)
SELECT {LOAN_ID}, if(row_number() OVER (ORDER BY received_at, {LOAN_ID})
    <= round(0.8 * count(*) OVER ()), 'train', 'test') AS flag
FROM loans
WHERE received_at >= (SELECT min(received_at)::DATE + 180 FROM loans)
    AND received_at < DATE '2013-04-16'
UNION ALL
SELECT {LOAN_ID}, 'val' FROM loans
WHERE received_at >= DATE '2013-06-25' AND received_at < DATE '2013-10-23'"""


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign labelled loans to five folds, stratified by the default label."""
    labels = label_loans(table(spark, folder, "performance")).select(LOAN_ID, DEFAULTED)
    return splits.stratified_folds(materialize(labels))


def sample_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 10% sample of the monthly reports."""
    return sample_rows(table(spark, folder, "performance"), 0.1)
