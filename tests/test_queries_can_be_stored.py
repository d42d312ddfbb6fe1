"""Parquet round-trip tests for random, approximate and schema-inferring queries without reference SQL."""

from functools import partial

import pytest

from loanflow.queries import encoding, ingest, metrics, profiling, splits
from loanflow.session import run_concurrently
from tests.comparing import stored

QUERIES_WITHOUT_SQL = [
    profiling.profile_performance,
    profiling.quartiles_approx,
    profiling.kernel_density_approx,
    ingest.bucket_performance,
    ingest.read_csv_inferred,
    splits.time_split_approx,
    splits.random_split,
    splits.stratified_folds,
    splits.sample_performance,
    encoding.one_hot_columns,
    metrics.ranking_metrics_approx,
]


@pytest.fixture(scope="module")
def round_trips(spark, odd_book):
    """Return each query's dtypes and row count before and after a Parquet round trip."""

    def run_round_trip(query):
        result = query(spark, odd_book)
        return [(df.dtypes, df.count()) for df in (result, stored(result))]

    tasks = [partial(run_round_trip, query) for query in QUERIES_WITHOUT_SQL]
    return dict(zip(QUERIES_WITHOUT_SQL, run_concurrently(spark, tasks, parallelism=4)))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_parquet_round_trip_preserves_schema_and_row_count(round_trips, query):
    (dtypes, n_rows), reloaded = round_trips[query]
    assert n_rows > 0 and reloaded == (dtypes, n_rows)
