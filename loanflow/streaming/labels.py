"""Incrementally update labels from monthly reports that may arrive late or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, inline, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanflow.frames import SOURCE_PARTITION_COL, materialize, repartition_with_salt
from loanflow.operators.combine import add_source_column, union_all
from loanflow.operators.labels import HORIZON, label_aggregates, observed_reports
from loanflow.schemas import (
    DEFAULTED,
    HAS_PROGRESS,
    LOAN_ID,
    PERFORMANCE_SCHEMA,
    PROGRESS,
    REPORT_ORDER,
)
from loanflow.session import compute_num_tasks
from loanflow.sources.buckets import compute_bucket
from loanflow.sources.keyed_table import KeyedTable
from loanflow.sources.storage import DataRoot
from loanflow.streaming.runner import start

LIVE_LABELS = "live_labels"

# Task sizing assumes at most this many stored reports per loan, regardless of the horizon.
_MAX_TERM_MONTHS = 480

_REPORT_STRUCT_TYPE = StructType(
    [PERFORMANCE_SCHEMA[name] for name in REPORT_ORDER]
).simpleString()
_SCHEMA = (
    f"{LOAN_ID} string, {DEFAULTED} int, {HAS_PROGRESS} boolean, {PROGRESS} double,"
    f" observed array<{_REPORT_STRUCT_TYPE}>"
)


def start_labelling(
    reports: DataFrame,
    root: DataRoot,
    horizon: int = HORIZON,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, upsert labels for the loans whose observed reports changed.

    A report outside a loan's first ``horizon`` reports can never re-enter that window, so only
    those are kept as state, alongside the labels. Each batch is trimmed to the horizon within
    salted partitions before grouping by loan, which a keyed state operator would not do for a hot
    key. The task count scales with the size of the batch and its state, bounding memory per task.

    Loans that only receive reports beyond their horizon are not rewritten. In a seasoned
    portfolio, this applies to most loans each month.
    """
    table = _open_table(root)

    def compute_label_updates(batch: DataFrame) -> DataFrame:
        affected_loans = materialize(batch.groupBy(LOAN_ID).count())
        max_rows = F.sum(col("count") + min(horizon, _MAX_TERM_MONTHS))
        n_tasks = compute_num_tasks(
            root.spark, affected_loans.agg(zeroifnull(max_rows)).first()[0]
        )
        incoming = observed_reports(
            repartition_with_salt(batch, LOAN_ID, n_tasks),
            horizon,
            [LOAN_ID, SOURCE_PARTITION_COL],
        )
        existing = table.lookup(affected_loans, n_tasks=n_tasks).select(
            LOAN_ID, inline("observed")
        )
        combined = union_all(
            *add_source_column(
                {False: existing, True: incoming.drop("row_no", SOURCE_PARTITION_COL)},
                "is_new",
            )
        )
        observed = observed_reports(
            combined.repartition(n_tasks, LOAN_ID), horizon, tie_breaks=["is_new"]
        )
        state = collect_list(struct(*REPORT_ORDER)).alias("observed")
        has_changed = bool_or("is_new").alias("has_changed")
        loans = observed.groupBy(LOAN_ID).agg(*label_aggregates(), state, has_changed)
        return loans.filter("has_changed").drop("has_changed")

    writer = reports.select(LOAN_ID, *REPORT_ORDER).writeStream.foreachBatch(
        table.sink(compute_label_updates)
    )
    return start(writer, root, LIVE_LABELS, interval)


def read_current_labels(root: DataRoot) -> DataFrame:
    """Read the labels as of the last committed batch, with the same schema as `label_loans`."""
    return _open_table(root).read().drop("observed")


def _open_table(root: DataRoot) -> KeyedTable:
    return KeyedTable(
        root.child(LIVE_LABELS), _SCHEMA, [LOAN_ID], compute_bucket(col(LOAN_ID))
    )
