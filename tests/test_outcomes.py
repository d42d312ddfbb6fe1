"""Test loan outcomes and realized losses against hand-computed values."""

from loanflow.operators.losses import with_realized_shares
from loanflow.operators.survival import vintage_curves
from loanflow.schemas import LOAN_ID, REPORTING_MONTH, DELINQUENCY_STATUS
from tests.comparing import assert_same_rows
from tests.odd_book import INF, NAN


def test_realized_share_uses_min_actual_loss_of_latest_month_capped_at_principal(table):
    cases = {
        "revised": (
            1,
            100,
            [(1, -90.0), (2, -20.0), (2, -30.0), (3, NAN), (4, None)],
            0.3,
        ),
        "more than lent": (1, 100, [(1, -250.0), (2, -INF)], 1.0),
        "gain": (1, 100, [(1, 5.0)], 0.0),
        "unreported": (1, 100, [], 0.0),
        "no default": (0, 100, [(1, -50.0)], 0.0),
        "nothing lent": (1, 0, [(1, -50.0)], None),
        "unknown amount": (1, None, [], None),
    }
    loans = table(
        [(loan_id, *case[:2]) for loan_id, case in cases.items()],
        f"{LOAN_ID} string, defaulted int, original_unpaid_principal_balance bigint",
    )
    rows = [(loan_id, *report) for loan_id, case in cases.items() for report in case[2]]
    reports = table(
        rows, f"{LOAN_ID} string, {REPORTING_MONTH} int, actual_loss double"
    )
    shares = with_realized_shares(loans, reports)
    expected = [
        (loan_id, case[3]) for loan_id, case in cases.items() if case[3] is not None
    ]
    assert_same_rows(shares.select(LOAN_ID, "realized_share"), expected)


def test_censored_loans_leave_risk_set_without_counting_as_events(table):
    reports = [
        ("silent", 200912, "0", None),
        *[("both", 201001, "0", 1), ("both", 201001, "3", None)] * 2,
        *[("paid off", 201002, "0", 1), ("paid off", 201003, "3", None)],
        *[("running", 200912, "0", None), ("running", 201002, "1", None)],
        ("not originated", 201001, "3", None),
    ]
    loans = [
        (loan_id, 200912)
        for loan_id in ("silent", "both", "paid off", "running", "unreported")
    ]
    curves = vintage_curves(
        table(loans, f"{LOAN_ID} string, first_payment_date int"),
        table(
            reports,
            f"{LOAN_ID} string, {REPORTING_MONTH} int, {DELINQUENCY_STATUS} string, zero_balance_code int",
        ),
    )
    assert_same_rows(
        curves,
        [
            (2009, 0, 4, 0, 0, 1, 1.0, 0.0, 0.0),
            (2009, 1, 3, 1, 0, 0, 2 / 3, 1 / 3, 0.0),
            (2009, 2, 2, 0, 1, 1, 1 / 3, 1 / 3, 1 / 3),
        ],
    )
