import math
from collections import Counter
from types import SimpleNamespace

import pytest

from loanflow.frames import get_shared_dir
from loanflow.queries.ingest import bucket_performance
from loanflow.queries.tables import table as stored_table
from loanflow.schemas import LOAN_ID, REPORTING_MONTH
from loanflow.session import run_concurrently
from loanflow.sources.buckets import read_bucketed, write_bucketed
from loanflow.sources.storage import DataRoot
from tests.comparing import assert_same_rows, run_sql


def test_scratch_roots_are_unique_and_under_checkpoint_dir(spark):
    first, second = (DataRoot.scratch(spark, "job").location for _ in range(2))
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/etc", "s3a://bucket"])
def test_output_paths_must_be_inside_data_root(root, name):
    with pytest.raises(ValueError, match="inside the data root"):
        root.path(name)


def test_outputs_cannot_overwrite_inputs(root, tmp_path):
    root.protect(["raw_2011"], ["raw"])
    for source in ("raw", "raw/q1.txt", f"file:{tmp_path}/raw"):
        with pytest.raises(ValueError, match="would replace the input"):
            root.protect([source], ["raw"])


def test_write_overwrites_only_previous_job_outputs(spark, root, tmp_path):
    input_file = tmp_path / "raw" / "q1.txt"
    input_file.parent.mkdir()
    input_file.write_text("kept")
    with pytest.raises(FileExistsError, match="not the output of a job"):
        root.write("raw", spark.range(1))
    assert input_file.read_text() == "kept"

    root.write("ours", spark.range(5))
    assert root.write("ours", spark.range(2)).count() == 2


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(9).count, lambda: "quick"]) == [
        9,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_bucketed_table_round_trips_after_overwrite(spark, root, odd_book, tmp_path):
    reports_df = stored_table(spark, odd_book, "performance")
    write_bucketed(root, "reports", reports_df, n_buckets=9)
    write_bucketed(root, "reports", reports_df, n_buckets=4)
    assert len(list((tmp_path / "reports").glob("row_hash=*"))) == 4
    assert_same_rows(read_bucketed(root, "reports"), reports_df)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, root, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    write_bucketed(
        root, "pool", spark.range(0, 40000, 1, 8).selectExpr(f"'P' AS {LOAN_ID}", "id")
    )
    assert len(list((tmp_path / "pool").glob("row_hash=*/*.parquet"))) >= 6


def test_each_loan_maps_to_one_bucket_and_buckets_are_balanced(spark, odd_book):
    assignments = bucket_performance(spark, odd_book).collect()
    sql = f"SELECT {LOAN_ID}, count(*), min({REPORTING_MONTH}), max({REPORTING_MONTH}) FROM performance GROUP BY 1"
    assert_same_rows(
        [(loan_id, *rest) for loan_id, _, *rest in assignments],
        run_sql(odd_book, sql)[1],
    )
    bucket_sizes = Counter(row.row_hash for row in assignments)
    assert set(bucket_sizes) == set(range(50))
    assert all(
        abs(size - len(assignments) / 50) <= math.sqrt(len(assignments))
        for size in bucket_sizes.values()
    )
