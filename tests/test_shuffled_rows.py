"""Test how many report rows are shuffled when the updates are too large to broadcast."""

import pytest

from loanflow.operators import combine
from loanflow.operators.updates import apply_updates
from loanflow.schemas import LOAN_ID, REPORTING_MONTH
from loanflow.session import BROADCAST_BYTES_KEY
from tests.comparing import assert_same_rows


@pytest.fixture
def reports(spark):
    return spark.range(20_000).selectExpr(
        f"string(id DIV 10) {LOAN_ID}", f"id % 10 {REPORTING_MONTH}", "id upb"
    )


@pytest.fixture
def updates(reports):
    return reports.filter("upb % 20 = 0").selectExpr(
        "*", "upb update_id", "1 received_at"
    )


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Record the input row count of each subsequent shuffle join."""
    configure({BROADCAST_BYTES_KEY: 4000})
    row_counts = []
    original_join = combine._salted_join

    def spy_salted_join(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(combine, "_salted_join", spy_salted_join)
    return row_counts


def test_natural_join_shuffles_few_unmatched_rows(reports, updates, shuffled):
    assert_same_rows(combine.natural_join(reports, updates), updates)
    assert 1000 <= sum(shuffled) < 1200


def test_upsert_shuffles_few_unchanged_reports(reports, updates, shuffled):
    downcast_updates = updates.withColumn(
        REPORTING_MONTH, updates[REPORTING_MONTH].cast("int")
    )
    merged = apply_updates(reports, downcast_updates).drop("received_at")
    assert_same_rows(merged, reports.selectExpr("*", "if(upb % 20 = 0, upb, NULL)"))
    assert 1000 <= sum(shuffled) < 1200
