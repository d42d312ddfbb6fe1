"""Streaming scoring of new loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loanflow.frames import materialize
from loanflow.plans.score import Scorer, deduplicate_loans
from loanflow.schemas import CREDIT_SCORE, LOAN_ID, MODEL_COLUMNS, SCORE
from loanflow.sources.buckets import compute_bucket
from loanflow.sources.keyed_table import KeyedTable
from loanflow.sources.storage import DataRoot
from loanflow.streaming.runner import start

LIVE_SCORES = "live_scores"


def start_scoring(
    loans: DataFrame, root: DataRoot, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends a score for each new loan, using the scorer saved under ``root``.

    Already scored loans are dropped by an anti-join against the score table, which avoids
    unbounded streaming state.
    """
    scorer = Scorer.load(root)
    table = _open_table(root)

    def score_new_loans(batch: DataFrame) -> DataFrame:
        deduped = materialize(deduplicate_loans(batch))
        return scorer.score(deduped.join(table.lookup(deduped), LOAN_ID, "left_anti"))

    writer = loans.select(*MODEL_COLUMNS).writeStream.foreachBatch(
        table.sink(score_new_loans)
    )
    return start(writer, root, LIVE_SCORES, interval)


def read_current_scores(root: DataRoot) -> DataFrame:
    """Return one score per loan, as of the last completed micro-batch."""
    return _open_table(root).history()


def _open_table(root: DataRoot) -> KeyedTable:
    schema = f"{LOAN_ID} string, {CREDIT_SCORE} bigint, {SCORE} double"
    return KeyedTable(
        root.child(LIVE_SCORES), schema, [LOAN_ID], compute_bucket(col(LOAN_ID))
    )
