"""Look up individual loans in the stored monthly reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from loanflow.frames import create_small_df
from loanflow.schemas import LOAN_ID, PERFORMANCE_SCHEMA
from loanflow.sources.buckets import open_bucketed, filter_by_loans
from loanflow.sources.storage import DataRoot

HISTORIES_TABLE = "loan_histories"


def loan_histories(
    root: DataRoot, loans: DataFrame | Iterable[str], reports_table: str = "performance"
) -> DataFrame:
    """Return all reports for the given loans, including duplicates, reading only their buckets.

    ``loans`` is an iterable of loan IDs or a DataFrame of any size containing them. Unknown IDs
    return no rows.
    """
    if not isinstance(loans, DataFrame):
        loans = create_small_df(
            root.spark, ({LOAN_ID: loan_id} for loan_id in loans), f"{LOAN_ID} string"
        )
    return filter_by_loans(
        open_bucketed(root, reports_table, PERFORMANCE_SCHEMA), loans
    )
