import math
from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from loanflow.functions.numbers import log_scale_bin, yates_chi2
from loanflow.operators.cleaning import impute_means, non_finite_to_null
from loanflow.operators.correlation import (
    correlation_matrix,
    correlation_with,
    imputation_shift,
)
from loanflow.operators.distributions import (
    density_curves,
    histogram_on_edges,
    histograms,
    yearly_histograms,
)
from loanflow.operators.missingness import (
    drop_null_columns,
    missingness_dependence,
    null_counts,
)
from loanflow.operators.summary import describe, moments, summarize
from loanflow.queries import profiling
from loanflow.queries.tables import get_table_path
from tests.comparing import assert_same_rows, run_sql
from tests.odd_book import INF, NAN


@pytest.fixture(scope="module")
def numbers():
    """Build columns that stress numerical stability and sketch accuracy, with varying null rates."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "normal": base,
            "far.from zero": 1e9 + 1e3 * (base + rng.normal(size=600)),
            "wide": rng.choice([-1, 1], 600) * 10.0 ** rng.uniform(-30, 30, 600),
            "tied": np.where(base < 0.3, 0.0, np.round(base, 1)),
        }
    )
    return pdf.mask(rng.random(pdf.shape) < [0, 0.2, 0.5, 0.01])


@pytest.fixture
def numbers_df(spark, numbers, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    return spark.createDataFrame(numbers).repartition(3)


def read_sorted_finite_values(data_dir, column):
    values = pd.read_parquet(get_table_path(data_dir, "performance"), columns=[column])[
        column
    ].astype(float)
    return np.sort(values[np.isfinite(values)])


def assert_quartiles_within(row, values, rank_error):
    for probability, quartile in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
        if len(values):
            lower_bound = np.quantile(values, probability - rank_error, method="lower")
            assert (
                lower_bound
                <= quartile
                <= np.quantile(values, probability + rank_error, method="higher")
            )
        else:
            assert quartile is None


def test_describe_matches_hand_computed_statistics(table):
    values = [1.0, 2.0, 3.0, 4.0, None, NAN, -INF]
    df = table(
        [(x, 0.1, 7 if x == 1 else None, None, "text") for x in values],
        "x double, flat double, once int, never int, text string",
    )
    assert_same_rows(
        describe(df),
        [
            ("x", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("flat", 7, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
            ("once", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("never", 0, *[None] * 7),
        ],
    )
    assert describe(df.select("text")).isEmpty()


def test_summaries_match_pandas(either_size, numbers, numbers_df):
    stat_names = ["count", "mean", "std", "min", "max", "25%", "50%", "75%"]
    for summary in summarize(numbers_df, list(numbers)):
        name, *statistics = astuple(summary)
        assert statistics == pytest.approx(
            list(numbers[name].describe()[stat_names]), rel=1e-10, abs=0
        )


def test_log_scale_bins_preserve_order_across_double_range(table):
    positive = [5e-324, 1e-300, 0.999, 1.0, 1.01, 1.7e308]
    df = table([(x,) for x in [*(-x for x in positive), 0.0, *positive]], "x double")
    bin_ids = [
        bin_id for (bin_id,) in df.orderBy("x").select(log_scale_bin("x")).collect()
    ]
    assert bin_ids == sorted(set(bin_ids))


def test_approximate_quartiles_stay_within_rank_error(spark, odd_book):
    rows = profiling.quartiles_approx(spark, odd_book).collect()
    assert len(rows) == 24
    for row in rows:
        values = read_sorted_finite_values(odd_book, row.column_name)
        assert row.n_values == len(values)
        assert_quartiles_within(row, values, 0.001)


def test_rank_error_bound_holds_for_dense_bins(spark):
    df = spark.range(20000).selectExpr("1000 + sqrt(id) AS x")
    values = 1000 + np.sqrt(np.arange(20000))
    assert_quartiles_within(describe(df, rank_error=0.02).first(), values, 0.02)


def test_profile_is_exact_on_full_data_and_within_tolerance_on_sample(spark, odd_book):
    reports = pd.read_parquet(get_table_path(odd_book, "performance"))
    profile_df = profiling.profile_performance(spark, odd_book)
    rows_by_column = {row.column_name: row for row in profile_df.collect()}
    assert set(rows_by_column) == set(reports)
    for name, row in rows_by_column.items():
        assert row.n_rows == len(reports)
        assert abs(row.n_sample - len(reports) / 10) <= math.sqrt(len(reports))
        assert row.sample_null_ratio == pytest.approx(
            reports[name].isna().mean(), abs=0.05
        )
        if name in profiling.REPORT_NUMERIC_COLUMNS:
            values = read_sorted_finite_values(odd_book, name)
            assert row.n_values == len(values)
            assert row.mean_value == (
                pytest.approx(values.mean()) if len(values) else None
            )
            assert_quartiles_within(row, values, 0.01)
        else:
            assert row[2:10] == (None,) * 8


def test_histograms_match_numpy(numbers, numbers_df):
    bins = histograms(numbers_df, summarize(numbers_df, ["normal"])).collect()
    counts, edges = np.histogram(numbers.normal, bins="auto")
    assert_same_rows(
        [(row.bin_no, row.bin_low, row.n_rows) for row in bins],
        [(i, float(edges[i]), int(count)) for i, count in enumerate(counts) if count],
    )


def test_constant_and_null_columns_have_at_most_one_bin_and_no_density_curve(table):
    df = table([(3, None)] * 2, "flat int, never int")
    summaries = summarize(df, df.columns)
    assert_same_rows(histograms(df, summaries), [("flat", 0, 1, 2.5, 1.0, 2)])
    assert density_curves(df, summaries).isEmpty()


def test_extreme_outlier_falls_in_last_bin(table):
    df = table([(x,) for x in (1.0, 2.0, 3.0, 4.0, 1e30)], "x double")
    bins_df = histograms(df, summarize(df, ["x"])).selectExpr(
        "bin_no = n_bins - 1", "n_rows"
    )
    assert_same_rows(bins_df, [(False, 4), (True, 1)])


def test_histograms_with_explicit_edges_and_yearly_bins(table):
    df = table([(200812,), (200900,), (200912,), (201201,), (None,)], "month int")
    assert_same_rows(
        histogram_on_edges(df, "month", [200900, 201000, 201201]),
        [(200900, 201000, 2), (201000, 201201, 0)],
    )
    assert_same_rows(
        yearly_histograms(df, ["month"]).drop("column_name"),
        [(200800, 200900, 1), (200900, 201200, 2), (201200, 201300, 1)],
    )
    with pytest.raises(ValueError, match="rising"):
        histogram_on_edges(df, "month", [2, 2])


def test_density_curves_match_gaussian_kde_formula(numbers, numbers_df):
    for row in density_curves(
        numbers_df, moments(numbers_df, ["normal", "tied"])
    ).collect():
        distances = (row.x - numbers[row.column_name].dropna()) / row.bandwidth
        expected = np.exp(-(distances**2) / 2).mean() / (
            row.bandwidth * math.sqrt(2 * math.pi)
        )
        assert row.density == pytest.approx(expected, rel=1e-9, abs=1e-30)


def test_approximate_densities_match_exact_within_tolerance(spark, odd_book):
    approx_rows = profiling.kernel_density_approx(spark, odd_book).collect()
    _, exact_rows = run_sql(odd_book, profiling.EXACT_REPORT_DENSITY_SQL)
    assert_same_rows([row[:4] for row in approx_rows], [row[:4] for row in exact_rows])
    exact_density = {row[:2]: row[4] for row in exact_rows}
    peak_density = {
        name: max(exact_density[name, i] for i in range(200))
        for name, _ in exact_density
    }
    assert all(
        abs(row.density - exact_density[row[:2]]) <= 0.003 * peak_density[row[0]]
        for row in approx_rows
    )


def test_correlations_match_pandas(numbers, numbers_df):
    non_null = numbers.notna().astype(int)
    expected = numbers.corr()
    pair_counts = non_null.T @ non_null
    rows = [
        (a, b, int(pair_counts[a][b]), float(expected[a][b]))
        for a in numbers
        for b in numbers
    ]
    assert_same_rows(correlation_matrix(numbers_df, list(numbers)), rows)
    assert_same_rows(
        correlation_with(numbers_df, list(numbers), "tied"),
        [(a, len(numbers), n, r) for a, b, n, r in rows if b == "tied"],
    )


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(table):
    df = table([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, INF)], "x double, y double")
    assert_same_rows(
        correlation_matrix(df, ["x", "y"], upper_only=True), [("x", "y", 3, None)]
    )
    assert_same_rows(correlation_with(df, ["x"], "y"), [("x", 4, 3, None)])
    assert_same_rows(correlation_matrix(df.limit(0), ["x"]), [("x", "x", 0, None)])


def test_imputation_shift_matches_explicit_mean_imputation(numbers, numbers_df):
    target = "far.from zero"
    before = numbers.corr()[target]
    after = numbers.fillna(numbers.mean()).corr()[target]
    assert_same_rows(
        imputation_shift(numbers_df, list(numbers), target).drop(
            "n_pairs", "corr_shift"
        ),
        [(name, float(before[name]), float(after[name])) for name in numbers],
    )


def test_non_finite_values_are_replaced_and_counted(table):
    df = table(
        [(1.0, NAN), (3.0, None), (-INF, INF), (None, None)], "x double, y double"
    )
    cleaned_df = non_finite_to_null(df, "n")
    assert_same_rows(
        cleaned_df, [(1.0, None, 1), (3.0, None, 0), (None, None, 2), (None, None, 0)]
    )
    assert non_finite_to_null(cleaned_df, "n").where("n > 0").isEmpty()
    assert_same_rows(
        impute_means(df, ["x", "y"], "n"),
        [(1.0, None, 0), (3.0, None, 0)] + [(2.0, None, 1)] * 2,
    )


def test_drop_null_columns_supports_all_and_any(table):
    df = table([("", None, NAN), (" ", 1, None)], "full string, some int, none double")
    assert drop_null_columns(df, "all").columns == ["full", "some"]
    assert drop_null_columns(df, "any").columns == ["full"]
    assert_same_rows(
        null_counts(df.limit(0)).select("n_rows", "null_ratio"), [(0, None)] * 3
    )


def test_chi_square_matches_hand_computed_value(table):
    rows = [(1, 1)] * 10 + [(1, None)] * 20 + [(None, 1)] * 30 + [(None, None)] * 40
    result_df = missingness_dependence(table(rows, "a int, b int"), ["a"]).where(
        "column_2 = 'b'"
    )
    assert_same_rows(result_df, [("a", "b", 10, 20, 30, 40, 25 / 56, False)])


def test_chi_square_handles_large_counts_and_zero_marginals(table):
    n = 10**12
    counts_df = table(
        [(n, 0, 0, n), (0, 0, 5, 5)], "a bigint, b bigint, c bigint, d bigint"
    )
    assert_same_rows(counts_df.select(yates_chi2(*"abcd")), [(2.0 * n,), (0.0,)])
