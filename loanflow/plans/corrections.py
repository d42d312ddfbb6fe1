"""Apply batches of corrections to the stored reports and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.types import StructType

from loanflow.frames import materialize
from loanflow.operators.combine import shared_columns
from loanflow.operators.labels import HORIZON, label_loans
from loanflow.operators.updates import (
    RECEIVED_AT,
    REPORT_KEY,
    UPDATE_ID,
    apply_updates,
    latest_updates,
)
from loanflow.plans.labels import REVISED_LABELS, LabelTables, label_bucket
from loanflow.schemas import (
    DEFAULTED,
    HAS_PROGRESS,
    LOAN_ID,
    PERFORMANCE_UPDATES_SCHEMA,
    PROGRESS,
    REPORT_ORDER,
)
from loanflow.sources.buckets import (
    BUCKET,
    N_BUCKETS,
    get_bucket_count,
    open_bucketed,
    filter_by_loans,
    write_bucketed,
)
from loanflow.sources.keyed_table import KeyedTable
from loanflow.sources.storage import DataRoot

MERGED_TABLE = "performance_merged"

# Compact pending revisions into the two label tables above this fraction of loans or batch count.
_MAX_PENDING_SHARE = 0.05
_MAX_PENDING_BATCHES = 24

# Only the correction columns needed to compute labels.
_CORRECTION_SCHEMA = StructType(
    [
        PERFORMANCE_UPDATES_SCHEMA[name]
        for name in (LOAN_ID, *REPORT_ORDER, UPDATE_ID, RECEIVED_AT)
    ]
)


def upsert_reports(
    root: DataRoot, reports_table: str, updates_table: str, output: str = MERGED_TABLE
) -> DataFrame:
    """Write the corrected reports to a new table, bucketed by loan, and return it.

    The inputs are not modified, so an interrupted run is safe to retry. If the reports are
    already bucketed, only the corrected rows are shuffled.
    """
    root.protect([reports_table, updates_table], [output])
    reports = open_bucketed(root, reports_table)
    updates = root.read(updates_table, PERFORMANCE_UPDATES_SCHEMA)
    bucket_columns = [BUCKET] if get_bucket_count(reports) == N_BUCKETS else []
    merged_df = apply_updates(
        reports.select(*shared_columns(reports, updates), *bucket_columns), updates
    )
    return write_bucketed(root, output, merged_df).drop(BUCKET)


def refresh_labels(
    tables: LabelTables, reports: DataFrame, updates: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Relabel only the loans affected by ``updates``, and return their old and new labels.

    ``reports`` must be the reports the labels were first built from. The latest corrections from
    earlier batches are persisted and deduplicated together with the new ones, so
    ``tables.read()`` matches a full rebuild regardless of batch order.

    Cost scales with the affected loans. With reports from `open_bucketed`, only their partitions
    and row groups are read. Only their labels are written, until enough revisions are pending to
    trigger compaction of their buckets.

    A revision is fully staged before the tables are modified. Rerunning the latest batch, even
    after an interruption, completes that revision and returns the same result.
    """
    _commit_revision(tables)
    batch_df = materialize(latest_updates(updates.select(*_CORRECTION_SCHEMA.names)))
    (digest,) = batch_df.selectExpr(
        f"array(count(*), bit_xor(xxhash64(*)), {horizon})"
    ).first()
    if digest != tables.status["batch"]:
        revision = tables.status["revision"] + 1
        _stage_revision(tables, revision, reports, batch_df, horizon)
        tables.note(
            {"revision": revision, "batch": digest} | _stage_buckets(tables, revision)
        )
        _commit_revision(tables)
    return tables.revisions().read(f"{tables.status['revision']}/{REVISED_LABELS}")


def _stage_revision(
    tables: LabelTables,
    revision: int,
    reports: DataFrame,
    batch_df: DataFrame,
    horizon: int,
) -> None:
    """Stage the latest corrections and the old and new labels for a revision's loans."""
    staging_root = tables.revisions().child(str(revision))
    affected_loans = materialize(batch_df.select(LOAN_ID).distinct())
    applied_df = _applied_corrections_table(tables).lookup(affected_loans, on=[LOAN_ID])
    latest_df = staging_root.write(
        "winners", latest_updates(batch_df.unionByName(applied_df))
    )
    affected_reports = filter_by_loans(
        reports.drop(*{*reports.columns} - {*batch_df.columns, BUCKET}), affected_loans
    )
    corrected_reports = apply_updates(affected_reports, latest_df)

    stored_labels = filter_by_loans(
        tables.read(_collect_bucket_ids(affected_loans)), affected_loans
    )
    old_labels = stored_labels.select(LOAN_ID, col(DEFAULTED).alias("old_defaulted"))
    change_type = (
        when(col("old_defaulted").isNull(), "new")
        .when(col("old_defaulted") != col(DEFAULTED), "flipped")
        .otherwise("same")
    )
    relabelled_df = label_loans(corrected_reports, horizon).join(
        old_labels, LOAN_ID, "left"
    )
    staging_root.store(
        REVISED_LABELS,
        relabelled_df.select(
            LOAN_ID,
            "old_defaulted",
            DEFAULTED,
            HAS_PROGRESS,
            PROGRESS,
            change_type.alias("label_change"),
        ),
    )


def _stage_buckets(tables: LabelTables, revision: int) -> dict:
    """Leave a revision pending, or stage compaction of all pending ones. Return the new status."""
    pending = [*tables.status.get("pending", []), revision]
    revised_labels = tables.revised(pending)
    within_size_limit = (
        revised_labels.count() <= _MAX_PENDING_SHARE * tables.n_settled_loans()
    )
    if within_size_limit and len(pending) <= _MAX_PENDING_BATCHES:
        return {"pending": pending, "unfinished": []}
    buckets = _collect_bucket_ids(revised_labels)
    tables.revisions().store(f"{revision}/labels", tables.read(buckets, pending))
    return {"pending": [], "unfinished": buckets}


def _commit_revision(tables: LabelTables) -> None:
    """Commit the latest staged revision to the tables, if not already committed. Idempotent."""
    status = tables.status
    revisions = tables.revisions()
    applied_table = _applied_corrections_table(tables)
    revision = status["revision"]
    if revision and applied_table.version != revision:
        applied_table.upsert(
            revisions.read(f"{revision}/winners", _CORRECTION_SCHEMA), revision
        )
    if status["unfinished"]:
        tables.replace_buckets(
            revisions.read(f"{revision}/labels"), status["unfinished"]
        )
        tables.note({"unfinished": []})


def _collect_bucket_ids(loans: DataFrame) -> list[int]:
    return sorted(loans.agg(collect_set(label_bucket())).first()[0])


def _applied_corrections_table(tables: LabelTables) -> KeyedTable:
    """Return the table holding the current correction for each loan and month."""
    return KeyedTable(
        tables.revisions().child("applied"),
        _CORRECTION_SCHEMA,
        REPORT_KEY,
        label_bucket(),
    )
