"""Upsert a stream of corrections into a stored copy of the monthly reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanflow.frames import materialize
from loanflow.operators.updates import (
    RECEIVED_AT,
    REPORT_KEY,
    UPDATE_ID,
    latest_updates,
)
from loanflow.schemas import (
    REPORTING_MONTH,
    PERFORMANCE_SCHEMA,
    PERFORMANCE_UPDATES_SCHEMA,
)
from loanflow.sources.keyed_table import KeyedTable
from loanflow.sources.storage import DataRoot
from loanflow.streaming.runner import start

LIVE_REPORTS = "live_performance"

_SCHEMA = StructType(
    [
        *PERFORMANCE_SCHEMA,
        PERFORMANCE_UPDATES_SCHEMA[UPDATE_ID],
        PERFORMANCE_UPDATES_SCHEMA[RECEIVED_AT],
    ]
)


def start_correction_upserts(
    updates: DataFrame,
    root: DataRoot,
    initial_reports: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of corrections, seeding the table with ``initial_reports`` on first run.

    Stored corrections keep their timestamp and ID for comparison with later arrivals, so
    out-of-order and duplicate deliveries do not change the result. The table is partitioned by
    month, and a batch only touches the partitions it corrects.
    """
    table = _open_table(root)
    if table.version is None:
        table.replace(initial_reports.to(_SCHEMA), 0)

    def resolve_latest_updates(batch: DataFrame) -> DataFrame:
        incoming = materialize(latest_updates(batch))
        existing = table.lookup(incoming, where=f"{UPDATE_ID} IS NOT NULL")
        return latest_updates(incoming.unionByName(existing))

    writer = updates.select(*_SCHEMA.names).writeStream.foreachBatch(
        table.sink(resolve_latest_updates)
    )
    return start(writer, root, LIVE_REPORTS, interval)


def read_current_reports(root: DataRoot) -> DataFrame:
    """Read the reports as of the last committed batch. Corrected rows have an ``update_id``."""
    return _open_table(root).read()


def _open_table(root: DataRoot) -> KeyedTable:
    return KeyedTable(
        root.child(LIVE_REPORTS), _SCHEMA, REPORT_KEY, col(REPORTING_MONTH)
    )
