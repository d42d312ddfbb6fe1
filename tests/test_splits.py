import math
from collections import Counter
from datetime import date, datetime

import pytest

from loanflow.operators import splits
from loanflow.queries import splits as queries
from loanflow.schemas import SPLIT_FLAG, LOAN_ID, MODEL_INPUT_SCHEMA
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql
from tests.odd_book import N_LOANS


@pytest.fixture
def loans(spark):
    def make_loans(n):
        return spark.range(n).selectExpr(
            f"lpad(id, 4, '0') AS {LOAN_ID}",
            "int(200901 + id DIV 4) AS first_payment_date",
        )

    return make_loans


def collect_column_ordered_by_loan(df, col_name=SPLIT_FLAG):
    return [row[col_name] for row in df.orderBy(LOAN_ID).collect()]


def test_boundary_row_belongs_to_earlier_split(loans):
    split_df = splits.ordered_split(loans(10), splits.TRAIN_TEST_VAL)
    assert collect_column_ordered_by_loan(split_df) == ["train"] * 8 + ["test", "val"]
    assert "Exchange" not in get_physical_plan(split_df)


def test_split_fractions_are_exact_and_must_sum_to_one(loans):
    split_df = splits.ordered_split(loans(100), {"a": 0.29, "b": 0.71})
    assert_same_rows(splits.split_sizes(split_df), [("a", 29), ("b", 71)])
    with pytest.raises(ValueError, match="add up to 1"):
        splits.ordered_split(loans(1), {"a": 0.5, "b": 0.4})


@pytest.mark.parametrize(("n", "flags"), [(0, []), (1, ["val"]), (2, ["train", "val"])])
def test_splits_handle_empty_and_tiny_tables(loans, n, flags):
    assert (
        collect_column_ordered_by_loan(splits.ordered_split(loans(n), splits.TRAIN_VAL))
        == flags
    )
    assert (
        collect_column_ordered_by_loan(splits.ranked_split(loans(n), splits.TRAIN_VAL))
        == flags
    )
    assert splits.latest_rows(loans(n), 5).count() == n


def test_holdout_is_selected_before_labels_are_joined(either_size, loans):
    labels = loans(12).selectExpr(
        LOAN_ID,
        "0 AS defaulted",
        "true AS has_progress",
        "double(NULL) AS undefaulted_progress",
    )
    split = splits.DatasetSplit(test_size=3, max_test_share=1)
    dataset = splits.build_modelling_table(
        loans(13).to(MODEL_INPUT_SCHEMA), labels, split
    )
    assert collect_column_ordered_by_loan(dataset) == ["train"] * 9 + [
        "val",
        "test",
        "test",
    ]


def test_time_ordered_folds_are_contiguous_and_balanced(either_size, loans):
    folds = splits.time_ordered_folds(loans(100), 6)
    assert collect_column_ordered_by_loan(folds, "fold_no") == [
        6 * i // 100 for i in range(100)
    ]


def test_out_of_time_split_filters_first_and_uses_midnight_boundaries(table):
    timestamps = {
        "filtered": datetime(2020, 1, 1),
        "first": datetime(2021, 1, 1, 18),
        "warming up": datetime(2021, 1, 2, 23, 59),
        "a": datetime(2021, 1, 3),
        "b": datetime(2021, 1, 3),
        "c": datetime(2021, 1, 19, 23, 59),
        "ageing": datetime(2021, 1, 20),
        "d": datetime(2021, 1, 23),
        "unsettled": datetime(2021, 1, 28),
        "undated": None,
    }
    split_df = splits.out_of_time_split(
        table(list(timestamps.items()), f"{LOAN_ID} string, at timestamp_ntz"),
        "at",
        splits.OutOfTimePeriods(
            date(2021, 1, 31), ageing_days=3, validation_days=5, warm_up_days=2
        ),
        filters=[f"{LOAN_ID} != 'filtered'"],
    )
    expected = [("a", "train"), ("b", "train"), ("c", "test"), ("d", "val")]
    assert_same_rows(split_df.select(LOAN_ID, SPLIT_FLAG), expected)


def test_random_assignments_depend_on_seed_not_row_order(either_size, loans):
    labelled_df = loans(200).selectExpr(
        LOAN_ID, "int(first_payment_date % 5 = 0) AS defaulted"
    )
    for split_fn in (
        lambda df, seed: splits.random_split(df, splits.TRAIN_TEST, seed),
        lambda df, seed: splits.stratified_folds(df, seed=seed),
    ):
        baseline_rows = set(collect_rows(split_fn(labelled_df, 1)))
        assert (
            set(collect_rows(split_fn(labelled_df.repartition(5), 1))) == baseline_rows
        )
        assert set(collect_rows(split_fn(labelled_df, 2))) != baseline_rows


def test_random_split_has_exact_sizes_and_is_unbiased_across_months(
    spark, either_size, odd_book
):
    split_df = queries.random_split(spark, odd_book).toPandas()
    assert Counter(split_df.flag) == {"train": N_LOANS * 4 // 5, "test": N_LOANS // 5}
    for _, month_df in split_df.groupby("first_payment_date"):
        assert abs(
            (month_df.flag == "test").sum() - len(month_df) / 5
        ) <= 1.5 * math.sqrt(len(month_df))


def test_approximate_time_split_has_single_boundary_within_tolerance(
    spark, either_size, odd_book
):
    split_df = queries.time_split_approx(spark, odd_book).toPandas()
    flags = list(split_df.sort_values(["first_payment_date", LOAN_ID]).flag)
    assert len(flags) == N_LOANS
    assert flags == sorted(flags)
    assert abs(flags.count("train") - 0.9 * N_LOANS) <= 0.001 * N_LOANS


def test_stratified_folds_distribute_each_class_evenly(spark, either_size, odd_book):
    folds = queries.stratified_folds(spark, odd_book).collect()
    _, labels = run_sql(odd_book, queries.BUILD_LABELS_SQL)
    assert_same_rows([row[:2] for row in folds], [row[:2] for row in labels])
    for label in (0, 1):
        fold_sizes = Counter(row.fold_no for row in folds if row.defaulted == label)
        assert set(fold_sizes) == set(range(5))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
