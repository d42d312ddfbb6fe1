import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, xxhash64

from loanflow.llm.queries import byte_shards
from loanflow.llm.sharding import (
    ShardingConfig,
    assign_shards,
    find_splitters,
    write_shards,
)
from tests.comparing import assert_same_rows, largest_partition_share, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA


def record_size_bytes(text):
    return len((text or "").encode()) + 1


def assert_balanced_and_contiguous(rows, config=ShardingConfig()):
    """Assert that ``(shard, slot, size)`` rows form size-balanced shards with contiguous slots."""
    mean_size = sum(size for *_, size in rows) / config.n_shards
    max_deviation = max(config.tolerance * mean_size, *(size for *_, size in rows)) + 1
    assert {shard for shard, *_ in rows} <= set(range(config.n_shards))
    for shard_id in range(config.n_shards):
        shard_rows = [(slot, size) for shard, slot, size in rows if shard == shard_id]
        assert sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(size for _, size in shard_rows) - mean_size) <= max_deviation


def collect_placements(sharded):
    return [
        (row.shard, row.slot, record_size_bytes(row.text)) for row in sharded.collect()
    ]


def test_splitters_have_exact_cumulative_byte_and_row_counts(table):
    rows = [(f"{n**3:016X}", 1 + n % 7) for n in range(3000)]
    config = ShardingConfig(n_shards=3, tolerance=0.01, range_bytes=1000)
    splitters = find_splitters(table(rows, "key string, size bigint"), config)
    assert len(splitters) >= 11
    for splitter in splitters:
        preceding_sizes = [size for key, size in rows if key < splitter.key]
        assert (splitter.n_bytes, splitter.n_rows) == (
            sum(preceding_sizes),
            len(preceding_sizes),
        )
        assert abs(splitter.n_bytes - splitter.target) <= splitter.slack


def test_shards_are_globally_sorted_with_one_shuffle_and_no_python_udfs(spark):
    docs = spark.range(-500, 1500).selectExpr(
        "id AS doc_id", "repeat('é', id % 300) AS text"
    )
    config = ShardingConfig(n_shards=5, range_bytes=20_000)
    sharded = assign_shards(docs, config)
    plan = get_physical_plan(sharded)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    expected = docs.orderBy(xxhash64(lit(config.seed), "text"), "doc_id").collect()
    assert sharded.orderBy("shard", "slot").select(*docs.columns).collect() == expected
    assert_balanced_and_contiguous(collect_placements(sharded), config)
    assert_same_rows(assign_shards(docs.repartition(3), config), sharded)


@pytest.mark.parametrize(
    "doc_id", ["id", "if(id % 3 = 0, NULL, id)"], ids=["copies", "repeats"]
)
def test_hot_key_is_split_across_shards_but_small_groups_are_not(spark, doc_id):
    text = "if(id % 3 = 0, 'hot', string(id DIV 3)) AS text"
    config = ShardingConfig(tolerance=0.02, range_bytes=1000)
    sharded = assign_shards(
        spark.range(6000).selectExpr(f"{doc_id} AS doc_id", text), config
    )
    assert_balanced_and_contiguous(collect_placements(sharded), config)
    shard_counts = Counter(
        row.text for row in sharded.select("text", "shard").distinct().collect()
    )
    assert {text for text, count in shard_counts.items() if count > 1} == {"hot"}
    assert largest_partition_share(sharded) < 0.07


def test_writes_edge_case_duplicate_and_null_rows_with_input_columns(
    table, with_clashes, root
):
    rows = [
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:9],
        (None, None),
        (None, "x"),
        (-(2**63), "x"),
        (2**63 - 1, "x"),
    ]
    docs = with_clashes(table(rows, TEXTS_SCHEMA)).withColumn(
        "size", create_map(lit(1), lit(2))
    )
    stored = write_shards(docs, root)
    assert_same_rows(stored.drop("shard", "slot"), docs.drop("shard"))
    assert_balanced_and_contiguous(collect_placements(stored))


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 8), (1, 8), (3, 1)])
def test_writes_empty_and_small_tables(table, root, n_rows, n_shards):
    stored = write_shards(
        table(EDGE_CASE_ROWS[:n_rows], TEXTS_SCHEMA),
        root,
        sharding=ShardingConfig(n_shards),
    )
    assert sorted(row.slot for row in stored.collect()) == list(range(n_rows))


def test_shard_files_are_sorted_by_slot(spark, root, tmp_path):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(docs, root, sharding=ShardingConfig(n_shards=2, range_bytes=500))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) >= 4 and slots == list(range(len(slots)))


def test_sample_corpus_round_trips_through_balanced_shards(
    spark, sample_book, sample_rows
):
    report = byte_shards(spark, sample_book)
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in sample_rows("documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(report.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(report.select("shard", "slot", "size").collect())
