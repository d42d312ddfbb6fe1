"""Small hand-computed test cases, independent of the constants and logic in the library's SQL."""

import math
from statistics import fmean, variance

import pytest

from loanflow.operators import diagnostics, histories, portfolio
from loanflow.operators.cleaning import clean_loans
from loanflow.operators.drift import population_stability
from loanflow.operators.labels import unlabelled_loans
from loanflow.operators.levels import level_counts, unseen_levels, value_counts
from loanflow.plans.profile import preview_reports
from loanflow.plans.score import tune_thresholds
from loanflow.schemas import (
    LOAN_ID,
    MODEL_INPUT_SCHEMA,
    REPORTING_MONTH,
    PERFORMANCE_SCHEMA,
    SCORED_LOANS_SCHEMA,
    DELINQUENCY_STATUS,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def dataset(table):
    loans_df = table(
        [
            ("A", 200901, 800, "R", "x", "x", "train", 0, 0.5),
            ("B", 200903, 600, "R", "x", "X", "train", 1, None),
            ("C", 200901, 9999, "9", None, None, "train", 0, 0.1),
            ("D", 200902, 700, None, None, "y", "train", 0, 0.3),
            ("E", 201001, None, "B", "y", "y", "val", 1, 0.2),
        ],
        f"{LOAN_ID} string, first_payment_date int, credit_score bigint, channel string,"
        " seller_name string, servicer_name string, flag string, defaulted int,"
        " undefaulted_progress double",
    )
    return loans_df.unionByName(table([], MODEL_INPUT_SCHEMA), allowMissingColumns=True)


@pytest.fixture
def reports(table):
    rows = [
        ("A", 200911, "0", None),
        ("A", 200912, "0", None),
        ("A", 200912, "1", None),
        ("A", 201001, "2", None),
        ("A", 201001, "3", None),
        ("A", 201003, "0", 1),
        ("A", 201004, "XX", None),
        ("B", 200904, "RA", None),
        ("C", 201001, "0", None),
        ("Z", 201001, "0", None),
    ]
    schema = f"{LOAN_ID} string, {REPORTING_MONTH} int, {DELINQUENCY_STATUS} string, zero_balance_code int"
    return table(rows[::-1], schema).to(PERFORMANCE_SCHEMA)


def test_sentinel_values_and_nulls_are_flagged_and_filled(dataset):
    columns = [
        "credit_score",
        "was_missing_credit_score",
        "channel",
        "was_missing_channel",
    ]
    assert_same_rows(
        clean_loans(dataset).select(LOAN_ID, *columns, "seller_servicer_match"),
        [
            ("A", 800, 0, "R", 0, 1),
            ("B", 600, 0, "R", 0, 0),
            ("C", 0, 1, "missing", 1, 1),
            ("D", 700, 0, "missing", 1, 0),
            ("E", 0, 1, "B", 0, 1),
        ],
    )


def test_levels_are_counted_and_compared_exactly(dataset):
    counts_df = value_counts(dataset, ["channel"]).drop("column_name")
    assert_same_rows(counts_df, [("R", 2, 0.5), ("9", 1, 0.25), ("B", 1, 0.25)])
    known_levels_df = level_counts(
        dataset.filter(f"{LOAN_ID} = 'A'"), ["servicer_name"]
    )
    unseen_levels_df = unseen_levels(dataset, known_levels_df, ["servicer_name"]).drop(
        "column_name"
    )
    assert_same_rows(unseen_levels_df, [("X", 1, 0.2), ("y", 2, 0.4)])


def test_default_rates_by_split_and_level(dataset):
    assert_same_rows(
        portfolio.default_rate_by_split(dataset),
        [
            ("train", 4, 1, 0.25, 0.3, 200901, 200903),
            ("val", 1, 1, 1.0, 0.2, 201001, 201001),
        ],
    )
    assert_same_rows(
        portfolio.default_rate_by_level(dataset, ["channel"]).drop("column_name"),
        [
            ("R", "train", 2, 1, 0.5, 2.0),
            ("missing", "train", 2, 0, 0.0, 0.0),
            ("B", "val", 1, 1, 1.0, 1.0),
        ],
    )


def test_missing_credit_score_ranks_as_highest_risk(dataset):
    expected = [("train", 4, 1, 2 / 3, 0.5), ("val", 1, 1, None, 1.0)]
    assert_same_rows(portfolio.credit_score_ranking(dataset), expected)


def test_unlabelled_loans_reports_each_reason(dataset, reports):
    assert_same_rows(
        unlabelled_loans(dataset, reports),
        [
            ("B", "only_defaults", 1, 1),
            ("D", "no_history", 0, None),
            ("E", "no_history", 0, None),
            ("Z", "no_origination", 1, 0),
        ],
    )


def test_defaults_by_cohort_counts_reports_and_loans(dataset, reports):
    assert_same_rows(
        portfolio.defaults_by_cohort(dataset, reports),
        [
            (200901, 2009, 3, 0, 1, 0, 0.0),
            (200901, 2010, 5, 1, 2, 1, 0.5),
            (200903, 2009, 1, 1, 1, 1, 1.0),
        ],
    )


def test_maturities_by_year_counts_non_null_credit_scores(table):
    rows = [(203901, 700), (203912, 9999), (204001, None), (None, 700)]
    maturities_df = portfolio.maturities_by_year(
        table(rows, "maturity_date int, credit_score int")
    )
    assert_same_rows(maturities_df, [("203900", 2), ("204000", 0)])


def test_preview_breaks_ties_on_remaining_columns(reports):
    preview_rows = (
        preview_reports(reports, 4)
        .select(REPORTING_MONTH, DELINQUENCY_STATUS)
        .collect()
    )
    assert preview_rows == [(200911, "0"), (200912, "0"), (200912, "1"), (201001, "2")]


def test_history_audit_detects_each_anomaly_type(reports):
    audit_df = histories.audit_histories(reports, horizon=4).filter(f"{LOAN_ID} < 'C'")
    expected = [
        ("A", 7, 5, 200911, 201004, 1, 2, 1, 1, 3),
        ("B", 1, 1, 200904, 200904, 0, 0, 0, 0, 1),
    ]
    assert_same_rows(audit_df, expected)


def test_state_transitions_span_year_boundaries_but_not_missing_months(reports):
    assert_same_rows(
        histories.state_transitions(reports.filter(f"{LOAN_ID} != 'B'")),
        [
            (2009, "current", "late_1", 1, 1.0),
            (2009, "late_1", "default", 1, 1.0),
            (2010, "default", "unreported", 1, 1.0),
            (2010, "ended", "other", 1, 1.0),
            (2010, "other", "unreported", 1, 1.0),
            (2010, "current", "unreported", 2, 1.0),
        ],
    )


def test_population_stability_for_numeric_and_categorical_columns(dataset):
    def psi(*proportions):
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    train_df = dataset.filter("flag = 'train'")
    new_df = dataset.filter(f"{LOAN_ID} IN ('A', 'E')")
    assert_same_rows(
        population_stability(train_df, new_df, ["credit_score"], ["channel"]),
        [
            ("credit_score", 4, 2, 4, 2 * psi((0.25, 0.5), (0.25, 0.0001))),
            ("channel", 4, 2, 3, psi((0.5, 0.0001), (0.0001, 0.5))),
        ],
    )
    empty_input_psi_df = population_stability(
        train_df, new_df.limit(0), ["credit_score"], []
    )
    assert_same_rows(empty_input_psi_df, [("credit_score", 4, 0, 4, None)])


def make_scored_rows(model, split, labels, scores):
    return [(str(i), model, split, *pair) for i, pair in enumerate(zip(labels, scores))]


def test_tied_scores_share_a_decile(table):
    rows = make_scored_rows(
        "m", "val", [0, 1, 0, 1, None], [0.25, 0.25, 0.25, 1.0, 0.0]
    )
    assert_same_rows(
        diagnostics.calibration_by_decile(table(rows, SCORED_LOANS_SCHEMA), ["flag"]),
        [
            ("val", 1, 3, 1, 0.25, 0.25, 0.25, 1 / 3, -1 / 12),
            ("val", 8, 1, 1, 1.0, 1.0, 1.0, 1.0, 0.0),
        ],
    )


def test_tuning_uses_validation_split_and_breaks_ties_by_highest_threshold(table, root):
    rows = make_scored_rows("m", "val", [1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6])
    rows += make_scored_rows(
        "m", "test", [1, 1, 0], [0.1, 0.2, 0.3]
    ) + make_scored_rows("n", "val", [0], [0.5])
    root.write("scores", table(rows, SCORED_LOANS_SCHEMA))
    assert_same_rows(
        tune_thresholds(root, "scores"),
        [
            ("m", "val", 0.9, 1, 0, 1, 2, 1.0, 0.5, 2 / 3),
            ("m", "test", 0.9, 0, 0, 2, 1, None, 0.0, 0.0),
        ],
    )
    assert_same_rows(root.read("cutoffs"), [("m", 0.9)])


def test_compare_aucs_matches_hand_computed_delong_test(table):
    labels = [1, 1, 0, 0]
    rows = make_scored_rows("a", "val", labels, [4.0, 2.0, 2.0, 1.0]) * 2
    rows += make_scored_rows("b", "val", labels, [1.0, 4.0, 3.0, 2.0])
    positive_a = [1, 0.75]
    negative_a = [0.75, 1]
    positive_b = [0, 1]
    negative_b = [0.5, 0.5]
    placements_by_class = (positive_a, positive_b), (negative_a, negative_b)
    variances = (
        variance([a[0] - b[0], a[1] - b[1]]) / 2 for a, b in placements_by_class
    )
    assert_same_rows(
        diagnostics.compare_aucs(table(rows, SCORED_LOANS_SCHEMA)),
        [
            (
                "val",
                "a",
                "b",
                4,
                2,
                fmean(positive_a),
                fmean(positive_b),
                math.sqrt(sum(variances)),
                False,
            )
        ],
    )
