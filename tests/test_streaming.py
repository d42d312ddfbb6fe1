"""Test that streaming jobs match their batch equivalents after each input file, restart and replay."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length

from loanflow.features.preparation import FeaturePreparation
from loanflow.models.boosting import BoostingSettings, fit_default_model
from loanflow.models.training_set import TrainingSet
from loanflow.operators.labels import label_loans
from loanflow.operators.updates import apply_updates
from loanflow.plans.score import Scorer, deduplicate_loans
from loanflow.queries.splits import dataset
from loanflow.queries.tables import get_table_path
from loanflow.queries.tables import table as stored_table
from loanflow.sources.delimited import (
    PERFORMANCE_LAYOUT,
    parse_lines,
    get_rejected_lines,
)
from loanflow.sources.keyed_table import KeyedTable
from loanflow.streaming.convert import start_conversion
from loanflow.streaming.corrections import (
    read_current_reports,
    start_correction_upserts,
)
from loanflow.streaming.labels import read_current_labels, start_labelling
from loanflow.streaming.profile import (
    read_current_profile,
    start_profiling,
    compute_yearly_profile,
)
from loanflow.streaming.runner import (
    read_text_stream,
    read_parquet_stream,
    await_streams,
)
from loanflow.streaming.scoring import read_current_scores, start_scoring
from tests.comparing import assert_same_rows


@pytest.fixture
def deliveries(spark, odd_book, tmp_path):
    """Return a helper that streams a table one file at a time and yields the cumulative input.

    The second batch's commit files are deleted to simulate a crash between writing the output and
    committing the batch, which forces a replay on restart.
    """

    def stream_files(table_name, start_queries):
        input_dir = tmp_path / "inbox"
        schema = stored_table(spark, odd_book, table_name).schema
        input_dir.mkdir()
        for batch_id, file in enumerate(
            sorted(Path(get_table_path(odd_book, table_name)).iterdir())
        ):
            (input_dir / file.name).write_bytes(file.read_bytes())
            await_streams(
                start_queries(read_parquet_stream(spark, str(input_dir), schema))
            )
            if batch_id == 1:
                commit_files = list(tmp_path.glob("checkpoints/**/commits/*1*"))
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()
            else:
                yield spark.read.parquet(str(input_dir))

    return stream_files


def test_conversion_writes_each_line_exactly_once(root, deliveries):
    for lines_df in deliveries(
        "performance_lines", lambda stream: [start_conversion(stream, root)]
    ):
        stored_df = root.read("arrived_performance").drop("batch_no", "row_hash")
        assert_same_rows(stored_df, parse_lines(lines_df, PERFORMANCE_LAYOUT))
        rejected_df = root.read("rejected/arrived_performance").drop("batch_no")
        assert_same_rows(rejected_df, get_rejected_lines(lines_df, PERFORMANCE_LAYOUT))


def test_skewed_loan_is_read_once_and_written_by_multiple_tasks(
    spark, root, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    configure({"spark.sql.files.minPartitionNum": "8"})
    line_expr = f"concat('POOL|200901|', id, '{'|' * 29}')"
    spark.range(0, 40000, 1, 8).selectExpr(line_expr).write.text(root.path("inbox"))
    query = start_conversion(read_text_stream(spark, root.path("inbox")), root)
    await_streams([query])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 40000
    assert (
        len(list((tmp_path / "arrived_performance").glob("*/row_hash=*/*.parquet")))
        >= 6
    )


def test_labels_update_on_late_arriving_reports(either_size, root, deliveries):
    for reports_df in deliveries(
        "performance", lambda stream: [start_labelling(stream, root)]
    ):
        assert_same_rows(read_current_labels(root), label_loans(reports_df))


def test_profile_counts_each_report_exactly_once(root, deliveries):
    for reports_df in deliveries(
        "performance", lambda stream: [start_profiling(stream, root)]
    ):
        assert_same_rows(read_current_profile(root), compute_yearly_profile(reports_df))


def test_corrections_apply_in_any_order_and_preserve_other_rows(
    spark, root, odd_book, deliveries
):
    stored_df = stored_table(spark, odd_book, "performance")

    def start_queries(stream):
        return [start_correction_upserts(stream, root, stored_df)]

    for updates_df in deliveries("performance_updates", start_queries):
        assert_same_rows(
            read_current_reports(root), apply_updates(stored_df, updates_df)
        )


def test_streaming_scores_match_in_memory_scorer(spark, root, odd_book, deliveries):
    loans_df = dataset(spark, odd_book)
    preparation = FeaturePreparation().fit(loans_df)
    training_set = TrainingSet.of(preparation.transform(loans_df), preparation.features)
    model = fit_default_model(training_set, BoostingSettings(n_rounds=2)).calibrated(
        training_set
    )
    scorer = Scorer(preparation, model)
    scorer.save(root)
    for new_loans_df in deliveries(
        "new_loans", lambda stream: [start_scoring(stream, root)]
    ):
        assert_same_rows(
            read_current_scores(root), scorer.score(deduplicate_loans(new_loans_df))
        )


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def keyed(self, root):
        return KeyedTable(root, self.SCHEMA, ["key"], max_changes=2)

    def test_new_table_is_empty(self, keyed):
        assert keyed.version is None
        assert keyed.read().isEmpty()

    def test_changes_are_compacted_into_new_snapshot(self, keyed, table):
        keyed.replace(table([("a", 0), ("a", 0), ("b", 0), ("b", 0)], self.SCHEMA), 0)
        for version, key in enumerate("aca", 1):
            keyed.upsert(table([(key, version)], self.SCHEMA), version)
        assert_same_rows(keyed.read(), [("a", 3), ("b", 0), ("b", 0), ("c", 2)])
        assert keyed.history().count() == 5

    def test_partially_written_batch_is_ignored_until_replayed(
        self, keyed, table, tmp_path
    ):
        write_batch = keyed.sink(lambda batch_df: batch_df)
        write_batch(table([("a", 1)], self.SCHEMA), 0)
        write_batch(table([("a", 2)], self.SCHEMA), 1)
        (tmp_path / "._state.1.json.crc").unlink()
        (tmp_path / "_state.1.json").write_text('{"number": 1, "sta')
        assert_same_rows(keyed.read(), [("a", 1)])
        write_batch(table([("a", 2)], self.SCHEMA), 1)
        assert_same_rows(keyed.read(), [("a", 2)])

    def test_single_key_batch_reads_and_compacts_only_its_partition(self, root, table):
        keyed = KeyedTable(root, self.SCHEMA, ["key"], length("key"), max_changes=2)
        keyed.replace(
            table([("a", 0), ("bb", 0), ("cc", 0), ("ddd", 0)], self.SCHEMA), 0
        )
        keyed.upsert(table([("a", 1), ("bb", 1)], self.SCHEMA), 1)
        batch_df = table([("bb", 2)], self.SCHEMA)
        files_before = set(keyed.history().inputFiles())

        matched_df = keyed.lookup(batch_df)
        assert_same_rows(matched_df, [("bb", 1)])
        assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
            "part=2"
        }

        keyed.upsert(batch_df, 2)
        files_after = set(keyed.history().inputFiles())
        assert {Path(file).parent.name for file in files_before ^ files_after} == {
            "part=2"
        }
        assert [Path(file).parts[-3] for file in files_after - files_before] == [
            "0000000002-snapshot"
        ]
        assert_same_rows(keyed.read(), [("a", 1), ("bb", 2), ("cc", 0), ("ddd", 0)])

    def test_rejects_checkpoint_from_another_table(self, keyed, table):
        with pytest.raises(RuntimeError, match="do not belong together"):
            keyed.sink(lambda batch_df: batch_df)(table([], self.SCHEMA), 5)
