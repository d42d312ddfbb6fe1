from datetime import datetime

import pytest

from loanflow.frames import materialize
from loanflow.operators.labels import (
    attach_labels,
    defaults_by_horizon,
    extend_labels,
    label_loans,
)
from loanflow.operators.updates import apply_updates
from loanflow.plans.corrections import refresh_labels, upsert_reports
from loanflow.queries.tables import get_table_path
from loanflow.queries.tables import table as stored_table
from loanflow.schemas import (
    LOAN_AGE,
    LOAN_ID,
    REPORTING_MONTH,
    REMAINING_MONTHS,
    DELINQUENCY_STATUS,
)
from loanflow.session import BROADCAST_BYTES_KEY
from loanflow.sources.buckets import (
    BUCKET,
    partition_for_bucketed_write,
    open_bucketed,
    write_bucketed,
)
from tests.comparing import assert_same_rows, get_physical_plan

REPORT_SCHEMA = (
    f"{LOAN_ID} string, {REPORTING_MONTH} int, {LOAN_AGE} int, {REMAINING_MONTHS} int, {DELINQUENCY_STATUS} string,"
    " zero_balance_code int"
)
UPDATE_SCHEMA = f"{REPORT_SCHEMA}, update_id bigint, received_at timestamp_ntz"


def history(loan_id, statuses, last_code=None):
    return [
        (
            loan_id,
            1000 + age,
            age,
            360 - age,
            status,
            last_code if age == len(statuses) - 1 else None,
        )
        for age, status in enumerate(statuses)
    ]


def update(loan_id, month, status, update_id, day=1):
    return (loan_id, month, 0, 360, status, None, update_id, datetime(2019, 7, day))


def test_label_loans_matches_hand_computed_labels(table):
    reports = [
        *history("behind", ["0", "1", "2"]),
        *history("cured", ["0", "3", "0"]),
        *history("sold by lender", ["0", "0"], last_code=9),
        *history("never paid", ["3"]),
        *history("beyond horizon", ["0"] * 60 + ["3"]),
        *history("paid off", ["XX", "R", "   "], last_code=1),
        *history("null status", ["0", None]),
        *history("unknown status", ["0", "RA"]),
        *history("repeats fill horizon", ["0"] * 30 + ["3"]) * 2,
        ("no term", 1000, 0, 0, "0", None),
    ]
    assert_same_rows(
        label_loans(table(reports[::-1], REPORT_SCHEMA)),
        [
            ("behind", 0, True, 2 / 360),
            ("cured", 1, True, 2 / 360),
            ("sold by lender", 1, True, 0.0),
            ("never paid", 1, False, None),
            ("beyond horizon", 0, True, 59 / 360),
            ("paid off", 0, True, 2 / 360),
            ("null status", 1, True, 0.0),
            ("unknown status", 1, True, 0.0),
            ("repeats fill horizon", 0, True, 29 / 360),
            ("no term", 0, True, None),
        ],
    )


def test_label_loans_prunes_columns_and_limits_histories_before_single_shuffle(
    spark, odd_book
):
    plan = get_physical_plan(label_loans(stored_table(spark, odd_book, "performance")))
    assert plan.count("Exchange") == 1
    assert "60, Partial" in plan.partition("Exchange")[2]
    assert "current_actual_upb" not in plan


def test_attach_labels_optionally_keeps_loans_without_progress(table):
    labels = label_loans(
        table(history("A", ["3"]) + history("B", ["0"]), REPORT_SCHEMA)
    )
    loans = table([("A",), ("B",), ("C",)], f"{LOAN_ID} string")
    assert_same_rows(attach_labels(loans, labels), [("B", 0, 0.0)])
    labelled_df = attach_labels(loans, labels, require_progress=False)
    assert_same_rows(labelled_df, [("A", 1, None), ("B", 0, 0.0)])


def test_defaults_by_horizon_returns_all_horizons_for_empty_input(table):
    expected = [(1, 0, 0, 0, None), (2, 0, 0, 0, None)]
    assert_same_rows(defaults_by_horizon(table([], REPORT_SCHEMA), 2), expected)


def test_apply_updates_keeps_latest_by_received_at_then_update_id(either_size, table):
    reports = table(history("A", ["0", "0"]) * 2, REPORT_SCHEMA)
    updates = [update("A", 1000, "1", 9), update("A", 1000, "2", 1, day=2)]
    updates += [update("A", 1000, None, 2, day=2)] * 2 + [update("B", 1000, "0", 3)]
    merged = apply_updates(reports, table(updates, UPDATE_SCHEMA))
    assert_same_rows(
        merged.select(LOAN_ID, REPORTING_MONTH, DELINQUENCY_STATUS, "update_id"),
        [("A", 1000, None, 2), ("B", 1000, "0", 3)] + [("A", 1001, "0", None)] * 2,
    )
    assert_same_rows(apply_updates(merged, table(updates[:1], UPDATE_SCHEMA)), merged)


def test_upsert_reports_is_idempotent(root, odd_book):
    updates_path = get_table_path(odd_book, "performance_updates")
    upserted_df = upsert_reports(
        root, get_table_path(odd_book, "performance"), updates_path, "once"
    )
    assert_same_rows(upsert_reports(root, "once", updates_path, "twice"), upserted_df)


def test_bucketed_upsert_does_not_shuffle_unchanged_reports(table, root):
    write_bucketed(
        root,
        "reports",
        table(history("A", ["0", "0"]) + history("B", ["0"]), REPORT_SCHEMA),
    )
    updates = table(
        [update("A", 1000, "3", 1), update("C", 1000, "0", 2)], UPDATE_SCHEMA
    )
    bucketed_df = partition_for_bucketed_write(
        apply_updates(open_bucketed(root, "reports"), updates)
    )
    plan_above_scan, _, _ = get_physical_plan(bucketed_df).partition(
        "PartitionFilters: [isnotnull(row_hash"
    )
    assert "Union" in plan_above_scan and "Exchange" not in plan_above_scan
    assert_same_rows(
        bucketed_df.select(LOAN_ID, BUCKET),
        partition_for_bucketed_write(bucketed_df.select(LOAN_ID)),
    )


@pytest.mark.parametrize(
    "limit", [1 << 20, 200, 0], ids=["broadcast", "bloom filter", "shuffle"]
)
def test_extend_labels_relabels_only_loans_with_new_reports(
    table, configure, monkeypatch, limit
):
    def spy_label_loans(histories):
        relabelled_ids.update(
            loan_id for (loan_id,) in histories.select(LOAN_ID).collect()
        )
        return label_loans(histories)

    existing_rows = history("untouched", ["0", "3"]) + history(
        "pushed out", ["0"] * 59 + ["3"]
    )
    existing_rows += history("defaults", ["0", "0"]) + history(None, ["3"])
    new_rows = (
        history("pushed out", ["0"])
        + history("defaults", ["3"])
        + history("new", ["0"]) * 2
    )
    reports = table(existing_rows, REPORT_SCHEMA)
    new_reports = table(new_rows + history(None, ["0"]), REPORT_SCHEMA)
    relabelled_ids = set()
    configure({BROADCAST_BYTES_KEY: limit})
    monkeypatch.setattr("loanflow.operators.labels.label_loans", spy_label_loans)
    extended = extend_labels(materialize(label_loans(reports)), reports, new_reports)
    assert_same_rows(extended, label_loans(reports.union(new_reports)))
    assert relabelled_ids == {"pushed out", "defaults", "new", None}
