import pytest

from loanflow.operators.combine import (
    join_with_suffixes,
    lookup_join,
    measure_table_size,
    natural_join,
    union_all,
    union_shared_columns,
)
from loanflow.session import BROADCAST_BYTES_KEY
from tests.comparing import assert_same_rows, largest_partition_share, get_physical_plan
from tests.odd_book import NAN


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a tenth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 2000, 1, 16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1500, 3).selectExpr("int(id) AS key", "string(id) AS text")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(either_size, skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    as_if_large, uncoalesced, skewed, lookup
):
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(skewed, lookup, ["key"])) < 0.3


def test_lookup_is_broadcast_only_within_size_threshold(configure, skewed, lookup):
    n_bytes = measure_table_size(lookup).n_bytes
    configure({BROADCAST_BYTES_KEY: n_bytes})
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup, ["key"])
    )
    configure({BROADCAST_BYTES_KEY: n_bytes - 1})
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, lookup, ["key"]))


def test_table_size_includes_long_nested_values(spark):
    wide = spark.range(3).selectExpr(
        "struct(repeat('x', 5000))", "array(repeat('y', 5000))"
    )
    assert measure_table_size(wide).n_bytes > 30000
    assert measure_table_size(wide.limit(0)).n_bytes == 0


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="unmatched"):
        lookup_join(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize(
    "limit", [10**6, 200, 0], ids=["broadcast", "hashes only", "shuffled"]
)
def test_natural_join_is_null_safe_and_nan_safe(table, configure, limit):
    configure({BROADCAST_BYTES_KEY: limit})
    large = table(
        [("a", None), ("a", None), ("a", NAN), (None, 0.0)], "k string, x double"
    )
    small = table(
        [(None, "a", 1), (None, "a", 1), (NAN, "a", 2), (-0.0, None, 3), (NAN, "A", 4)],
        "x double, k string, id int",
    )
    expected = [("a", None, 1)] * 4 + [("a", NAN, 2), (None, 0.0, 3)]
    assert_same_rows(natural_join(large, small), expected)


def test_join_adds_suffixes_to_overlapping_columns(table):
    left = table([(1, 2, 3)], "k int, a int, b int")
    right = table([(1, 4)], "k int, a int")
    joined = join_with_suffixes(left, right, "k")
    assert joined.first().asDict() == {"k": 1, "a_x": 2, "b": 3, "a_y": 4}


def test_unions_match_columns_by_name_and_keep_duplicates(table):
    first = table([(1, 2)], "a int, b int")
    second = table([(2, 9, 1)], "b int, c int, a int")
    assert_same_rows(union_all(first, second.drop("c"), first), [(1, 2)] * 3)
    assert_same_rows(union_shared_columns(second, first), [(2, 1)] * 2)
