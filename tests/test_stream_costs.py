"""Test micro-batch I/O and parallelism. Data that must be skipped is deliberately corrupted."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from loanflow.models.boosting import BoostingSettings
from loanflow.operators.labels import label_loans
from loanflow.plans.score import Scorer, deduplicate_loans
from loanflow.queries.splits import dataset
from loanflow.queries.tables import table as stored_table
from loanflow.schemas import (
    LOAN_ID,
    REPORTING_MONTH,
    PERFORMANCE_SCHEMA,
    DELINQUENCY_STATUS,
)
from loanflow.sources.keyed_table import KeyedTable
from loanflow.streaming.labels import LIVE_LABELS, read_current_labels, start_labelling
from loanflow.streaming.runner import read_parquet_stream, await_streams
from loanflow.streaming.scoring import LIVE_SCORES, read_current_scores, start_scoring
from tests.comparing import assert_same_rows


def run_stream(df, root, start_query, **options):
    df.write.mode("append").parquet(root.path("inbox"))
    await_streams(
        [
            start_query(
                read_parquet_stream(root.spark, root.path("inbox"), df.schema),
                root,
                **options,
            )
        ]
    )


def corrupt_row_groups_without(directory, keys) -> int:
    """Corrupt the first column of row groups containing none of ``keys`` and return their count."""
    n_corrupted = 0
    for file in directory.rglob("*.parquet"):
        content = bytearray(file.read_bytes())
        parquet_file = pq.ParquetFile(file)
        for group_index in range(parquet_file.num_row_groups):
            if keys.isdisjoint(parquet_file.read_row_group(group_index)[0].to_pylist()):
                chunk = parquet_file.metadata.row_group(group_index).column(0)
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                size = chunk.total_compressed_size
                content[start : start + size] = bytes(size)
                n_corrupted += 1
        file.write_bytes(content)
        file.with_name(f".{file.name}.crc").unlink()
    return n_corrupted


def test_sparse_key_lookup_reads_only_matching_row_groups(spark, root, table, tmp_path):
    schema = "key string, value bigint"
    keyed_table = KeyedTable(
        root, schema, ["key"], pmod(F.hash("key"), 4), row_group_rows=200
    )
    keyed_table.replace(
        spark.range(0, 40_000, 2).selectExpr("printf('%05d', id) key", "id value"), 0
    )
    existing_ids = range(0, 40_000, 1600)
    missing_ids = range(801, 40_000, 1600)
    lookup_keys = {f"{i:05}" for i in [*existing_ids, *missing_ids]}
    assert corrupt_row_groups_without(tmp_path, lookup_keys) >= 75
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        keyed_table.read().collect()

    matched_df = keyed_table.lookup(
        table([(key, 0) for key in [*lookup_keys, None]], schema)
    )
    assert_same_rows(matched_df, [(f"{i:05}", i) for i in existing_ids])
    assert keyed_table.lookup(table([], schema)).collect() == []
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 500_000


def test_rewrites_only_loans_with_changes_within_horizon(either_size, root, table):
    def make_reports(rows):
        return table(
            rows,
            f"{LOAN_ID} string, {REPORTING_MONTH} int, {DELINQUENCY_STATUS} string",
        ).to(PERFORMANCE_SCHEMA)

    seasoned_loans = ["beyond", "repeated", "late"]
    initial_rows = [
        (loan_id, month, "0")
        for loan_id in seasoned_loans
        for month in (200902, 200903)
    ]
    run_stream(
        make_reports([*initial_rows, ("young", 200903, "0")]),
        root,
        start_labelling,
        horizon=2,
    )
    noop_updates = [("beyond", 200904, "3"), ("repeated", 200903, "0")]
    effective_updates = [
        ("late", 200901, "3"),
        ("young", 200904, "3"),
        ("new", 200904, "0"),
    ]
    run_stream(
        make_reports(noop_updates + effective_updates), root, start_labelling, horizon=2
    )
    run_stream(make_reports(noop_updates), root, start_labelling, horizon=2)

    changes_df = root.read(
        f"{LIVE_LABELS}/*[23]-changes/*", f"{LOAN_ID} string, defaulted int"
    )
    assert_same_rows(changes_df, [("late", 1), ("young", 1), ("new", 0)])
    assert_same_rows(
        read_current_labels(root), label_loans(root.read("inbox"), horizon=2)
    )


def test_unseen_loans_are_scored_without_reading_stored_scores(
    spark, root, odd_book, tmp_path
):
    scorer = Scorer.fit(dataset(spark, odd_book), BoostingSettings(n_rounds=1))
    scorer.save(root)
    loans_df = deduplicate_loans(stored_table(spark, odd_book, "new_loans"))
    is_late = pmod(F.hash(LOAN_ID), 20) == 0
    run_stream(loans_df.filter(~is_late), root, start_scoring)
    corrupt_row_groups_without(tmp_path / LIVE_SCORES, set())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_current_scores(root).collect()

    run_stream(loans_df.filter(is_late), root, start_scoring)
    expected_df = scorer.score(loans_df.filter(is_late))
    appended_df = root.read(f"{LIVE_SCORES}/*2-changes").select(expected_df.columns)
    assert appended_df.count() > 5
    assert_same_rows(appended_df, expected_df)


def test_batch_parallelism_scales_with_input_and_state_size(
    spark, as_if_large, root, monkeypatch
):
    partition_counts = []
    original_upsert = KeyedTable.upsert

    def upsert_spy(keyed_table, rows, version):
        rows = rows.checkpoint()
        partition_counts.append(rows.rdd.getNumPartitions())
        original_upsert(keyed_table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    for start_id in (4000, 0):
        reports_df = spark.range(start_id, start_id + 4000).selectExpr(
            f"string(id % 10) {LOAN_ID}",
            f"int(id) {REPORTING_MONTH}",
            f"if(id IN (1, 4002), '3', '0') {DELINQUENCY_STATUS}",
        )
        run_stream(reports_df.to(PERFORMANCE_SCHEMA), root, start_labelling)
    assert min(partition_counts) >= 23
    assert_same_rows(read_current_labels(root), label_loans(root.read("inbox")))
