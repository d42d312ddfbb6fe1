"""Queries that apply a corrections feed to the monthly reports and their labels."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.combine import natural_join, add_source_column, union_all
from loanflow.operators.labels import label_loans
from loanflow.operators.updates import RECEIVED_AT, UPDATE_ID
from loanflow.plans import corrections
from loanflow.plans.labels import LabelTables
from loanflow.queries.labels import BUILD_LABELS_SQL, labels_sql
from loanflow.queries.tables import each, get_table_path, table
from loanflow.schemas import (
    LOAN_ID,
    REPORTING_MONTH,
    PERFORMANCE_SCHEMA,
    DELINQUENCY_STATUS,
)
from loanflow.sources.storage import DataRoot

# Matches the newer corrections, which `refresh_labels_twice` applies before the older ones.
_IS_RECENT = f"CAST({RECEIVED_AT} AS DATE) >= DATE '2019-10-01'"


def unchanged_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrections identical to an existing report, with one row per matching report."""
    noop_updates = natural_join(
        table(spark, folder, "performance"), table(spark, folder, "performance_updates")
    )
    return noop_updates.select(
        UPDATE_ID, LOAN_ID, REPORTING_MONTH, "current_actual_upb", DELINQUENCY_STATUS
    )


UNCHANGED_UPDATES_SQL = f"""
SELECT update_id, u.{LOAN_ID}, u.{REPORTING_MONTH}, u.current_actual_upb, u.{DELINQUENCY_STATUS}
FROM performance_updates u JOIN performance p
    ON {each("u.{c} IS NOT DISTINCT FROM p.{c}", PERFORMANCE_SCHEMA.names, " AND ")}"""


def upsert_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all corrections into the monthly reports and write the result."""
    input_paths = get_table_path(folder, "performance"), get_table_path(
        folder, "performance_updates"
    )
    return corrections.upsert_reports(
        DataRoot.scratch(spark, "upsert"), *input_paths
    ).drop(RECEIVED_AT)


def _latest_updates_sql(updates: str) -> str:
    return f"""
    SELECT {each("{c}", PERFORMANCE_SCHEMA.names)}, update_id FROM {updates}
    QUALIFY row_number() OVER (
        PARTITION BY {LOAN_ID}, {REPORTING_MONTH} ORDER BY received_at DESC, update_id DESC) = 1"""


def _upsert_sql(updates: str) -> str:
    return f"""
    SELECT *, NULL::BIGINT AS update_id FROM performance ANTI JOIN {updates} USING ({LOAN_ID}, {REPORTING_MONTH})
    UNION ALL ({_latest_updates_sql(updates)})"""


LATEST_UPDATES_SQL = _latest_updates_sql("performance_updates")

UPSERT_PERFORMANCE_SQL = _upsert_sql("performance_updates")


def refresh_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the initial labels, refresh them from the corrections, and return the changes."""
    reports = table(spark, folder, "performance")
    label_tables = LabelTables(DataRoot.scratch(spark, "label-refresh"))
    label_tables.write(label_loans(reports))
    return corrections.refresh_labels(
        label_tables, reports, table(spark, folder, "performance_updates")
    )


def _label_changes_sql(old_labels: str, new_labels: str, updates: str) -> str:
    return f"""
    SELECT {LOAN_ID}, old.defaulted AS old_defaulted, new.defaulted, new.has_progress,
        new.undefaulted_progress,
        CASE WHEN old.defaulted IS NULL THEN 'new'
            WHEN old.defaulted <> new.defaulted THEN 'flipped' ELSE 'same' END AS label_change
    FROM ({new_labels}) new LEFT JOIN ({old_labels}) old USING ({LOAN_ID})
    WHERE {LOAN_ID} IN (SELECT {LOAN_ID} FROM {updates})"""


CORRECTED_LABELS_SQL = labels_sql(f"({UPSERT_PERFORMANCE_SQL})")

REFRESH_LABELS_SQL = _label_changes_sql(
    BUILD_LABELS_SQL, CORRECTED_LABELS_SQL, "performance_updates"
)


def refresh_labels_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Run `refresh_labels` in two batches: newer corrections, then older, late-arriving ones."""
    reports = table(spark, folder, "performance")
    updates = table(spark, folder, "performance_updates")
    label_tables = LabelTables(DataRoot.scratch(spark, "label-refresh"))
    label_tables.write(label_loans(reports))
    changes = {
        batch_no: corrections.refresh_labels(
            label_tables, reports, updates.filter(batch_filter)
        )
        for batch_no, batch_filter in enumerate([_IS_RECENT, f"NOT {_IS_RECENT}"], 1)
    }
    return union_all(*add_source_column(changes, "batch_no"))


_RECENT_UPDATES_SQL = f"(SELECT * FROM performance_updates WHERE {_IS_RECENT})"
_LATE_ARRIVING_UPDATES_SQL = (
    f"(SELECT * FROM performance_updates WHERE NOT {_IS_RECENT})"
)
_FIRST_BATCH_LABELS_SQL = labels_sql(f"({_upsert_sql(_RECENT_UPDATES_SQL)})")

REFRESH_LABELS_TWICE_SQL = f"""
SELECT 1 AS batch_no, * FROM ({_label_changes_sql(BUILD_LABELS_SQL, _FIRST_BATCH_LABELS_SQL, _RECENT_UPDATES_SQL)})
UNION ALL SELECT 2, * FROM ({_label_changes_sql(_FIRST_BATCH_LABELS_SQL, CORRECTED_LABELS_SQL, _LATE_ARRIVING_UPDATES_SQL)})"""
