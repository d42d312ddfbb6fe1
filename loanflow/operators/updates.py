"""Deduplication and upsert of full-row corrections to the monthly reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from loanflow.frames import materialize
from loanflow.operators.combine import anti_join
from loanflow.operators.ranking import top_n_per_key
from loanflow.schemas import LOAN_ID, REPORTING_MONTH

REPORT_KEY = (LOAN_ID, REPORTING_MONTH)
UPDATE_ID = "update_id"
RECEIVED_AT = "received_at"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the last received correction per loan and month, breaking ties by highest ID."""
    return top_n_per_key(updates, REPORT_KEY, [desc(RECEIVED_AT), desc(UPDATE_ID)], 1)


def apply_updates(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest correction per loan and month, replacing all reports with that key.

    The result includes ``update_id`` and ``received_at``, which are null on uncorrected rows. On
    later merges, its corrections are deduplicated together with the new ones, so replayed or
    stale updates have no effect.
    """
    if UPDATE_ID in reports.columns:
        is_corrected = col(UPDATE_ID).isNotNull()
        updates = updates.unionByName(
            reports.filter(is_corrected).select(*updates.columns)
        )
        reports = reports.filter(~is_corrected)
    latest_df = materialize(latest_updates(updates))
    unchanged_df = anti_join(reports, latest_df.select(*REPORT_KEY))
    return unchanged_df.unionByName(latest_df, allowMissingColumns=True)
