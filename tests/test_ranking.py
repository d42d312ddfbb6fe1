import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from loanflow.operators.ranking import (
    top_n_per_key,
    build_rank_predicates,
    with_rank,
    with_running_totals,
)
from tests.comparing import assert_same_rows, largest_partition_share
from tests.odd_book import EDGE_CASE_NAMES

ORDER = ["month", "name"]


@pytest.fixture
def keys():
    """Return sorted (month, name) keys, skewed towards one month."""
    rng = random.Random(1)
    names = [f"{name}{suffix}" for name in EDGE_CASE_NAMES for suffix in range(60)]
    return sorted((rng.choice([5, 5, 5, 5, 1, 9]), name) for name in names)


@pytest.fixture
def shuffled(table, keys):
    return table(random.Random(2).sample(keys, len(keys)), "month int, name string")


def test_ranks_are_exact(either_size, shuffled, keys):
    ranked = with_rank(shuffled, ORDER, "rank", len(keys))
    assert_same_rows(ranked, [(*key, rank) for rank, key in enumerate(keys, 1)])


def test_ranking_avoids_partition_skew(as_if_large, uncoalesced, shuffled, keys):
    assert largest_partition_share(with_rank(shuffled, ORDER, "rank", len(keys))) < 0.35


def test_rank_predicates_are_exact(either_size, shuffled, keys):
    ranks = [0, 1, 20, 333, len(keys) - 1, len(keys)]
    for rank, predicate in zip(
        ranks, build_rank_predicates(shuffled, ORDER, ranks, len(keys))
    ):
        assert_same_rows(shuffled.filter(predicate), keys[:rank])


@pytest.mark.parametrize("rank_error", [0.001, 0.05])
def test_approximate_rank_predicates_stay_within_error_bound(
    as_if_large, shuffled, keys, rank_error
):
    (predicate,) = build_rank_predicates(shuffled, ORDER, [500], len(keys), rank_error)
    matched_rows = shuffled.filter(predicate).collect()
    assert abs(len(matched_rows) - 500) <= rank_error * len(keys)
    assert_same_rows(matched_rows, keys[: len(matched_rows)])


def test_rank_predicates_keep_microsecond_precision_in_dst_gap(
    either_size, table, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2013, 3, 10, 2, 30)
    rows = [
        (None,),
        *((dst_gap_time + timedelta(microseconds=offset),) for offset in range(99)),
    ]
    df = table(rows, "at timestamp_ntz")
    predicates = build_rank_predicates(df, ["at"], [1, 37], len(rows))
    assert [df.filter(predicate).count() for predicate in predicates] == [1, 37]


def test_with_rank_handles_empty_input(either_size, table):
    assert with_rank(table([], "month int, name string"), ORDER, "rank", 0).isEmpty()


@pytest.mark.parametrize("groups", [["group"], []], ids=["grouped", "whole table"])
def test_running_totals_are_exact(either_size, table, groups):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), i / 7, rng.randrange(9))
        for i in range(400)
    ]
    expected = []
    for group_key in {row[: len(groups)] for row in rows}:
        group_rows = [row for row in rows if row[: len(groups)] == group_key]
        totals = list(accumulate(n for _, _, n in group_rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group_rows, totals)
        ]
    df = table(rng.sample(rows, len(rows)), "group string, at double, n int")
    assert_same_rows(with_running_totals(df, ["n"], ["at"], groups), expected)


def test_running_totals_avoid_partition_skew(spark, as_if_large, uncoalesced):
    df = spark.range(1000).selectExpr("'hot' AS group", "id", "1 AS n")
    assert (
        largest_partition_share(with_running_totals(df, ["n"], ["id"], ["group"]))
        < 0.35
    )


@pytest.mark.parametrize("n", [3, 1001], ids=["limited by Spark", "salted"])
def test_top_n_per_key_handles_hot_key(spark, n):
    df = spark.range(0, 5000, 1, 4).selectExpr("if(id < 2, 'rare', 'hot') AS key", "id")
    expected = [
        ("rare", 1, 1),
        ("rare", 0, 2),
        *(("hot", 5000 - rank, rank) for rank in range(1, n + 1)),
    ]
    assert_same_rows(top_n_per_key(df, ["key"], [desc("id")], n, "place"), expected)
