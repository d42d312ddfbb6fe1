"""End-to-end CLI tests that run jobs by name, in sequence, starting from text files on disk."""

import json

import pandas as pd
import pytest

from loanflow.cli import main
from loanflow.plans.score import Scorer
from loanflow.queries.ingest import READ_PERFORMANCE_SQL
from loanflow.queries.labels import labels_sql
from loanflow.queries.splits import BUILD_DATASET_FROM_TEXT_SQL
from loanflow.queries.tables import get_table_path
from loanflow.schemas import PERFORMANCE_SCHEMA
from loanflow.sources.buckets import read_bucketed
from loanflow.sources.storage import DataRoot
from loanflow.streaming.corrections import read_current_reports
from loanflow.streaming.labels import read_current_labels
from loanflow.streaming.profile import read_current_profile, compute_yearly_profile
from loanflow.streaming.scoring import read_current_scores
from tests.comparing import assert_matches_sql, assert_same_rows

RAW_FILE_ARGS = [
    "--origination-file",
    "raw/origination",
    "--performance-file",
    "raw/performance",
]
TINY_SEARCH_ARGS = [
    "--random-trials=1",
    "--guided-trials=0",
    "--max-rounds=3",
    "--max-depth=3",
]
EXACT_STAT_COLUMNS = [
    "column_name",
    "n_rows",
    "n_values",
    "mean_value",
    "min_value",
    "max_value",
]
TYPED_REPORTS_SQL = f"SELECT * EXCLUDE (line_id) FROM ({READ_PERFORMANCE_SQL})"


@pytest.fixture(scope="module")
def folder(odd_book, tmp_path_factory):
    folder = tmp_path_factory.mktemp("jobs")
    for name in ("origination", "performance"):
        lines = (
            pd.read_parquet(get_table_path(odd_book, f"{name}_lines"))
            .sort_values("line_id")
            .raw_line
        )
        (folder / "raw" / name).mkdir(parents=True)
        (folder / "raw" / name / "2011.txt").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return folder


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda job, *options: main([job, "--root", str(folder), *options], spark)


@pytest.fixture(scope="module")
def converted(spark, run, folder):
    run("convert", *RAW_FILE_ARGS)
    return DataRoot(spark, str(folder))


def list_output_names(folder):
    return {path.name for path in folder.glob("[!_]*")}


def test_convert_is_idempotent(run, converted, odd_book):
    run("convert", *RAW_FILE_ARGS)
    stored = converted.read("performance")
    assert_matches_sql(
        stored.select(PERFORMANCE_SCHEMA.names), odd_book, TYPED_REPORTS_SQL
    )
    n_lines = len(pd.read_parquet(get_table_path(odd_book, "performance_lines")))
    assert stored.count() + converted.read("rejected/performance").count() == n_lines


def test_check_prints_rejection_reasons(run, capsys):
    run("check", *RAW_FILE_ARGS)
    assert "bad_number" in capsys.readouterr().out


def test_dataset_from_converted_tables_matches_raw_files(run, converted, odd_book):
    run("dataset")
    assert_matches_sql(converted.read("dataset"), odd_book, BUILD_DATASET_FROM_TEXT_SQL)


def test_train_saves_artifacts_required_for_scoring(run, converted, folder, odd_book):
    run("prepare")
    run(
        "search",
        "--resume",
        "--synthesize",
        "--approximate",
        "--stop-after=1",
        *TINY_SEARCH_ARGS,
    )
    run("train", "--resume", "--synthesize", "--approximate", *TINY_SEARCH_ARGS)
    assert converted.read("trials").first().reused
    artifacts = {
        "model",
        "trials",
        "scores",
        "metrics",
        "recall_curves",
        "feature_importance",
    }
    assert artifacts | {"trial_curves", "validation_curve"} <= list_output_names(folder)
    assert json.loads((folder / "best_settings.json").read_text())["n_rounds"] == 3

    run("score", "--input", get_table_path(odd_book, "new_loans"))
    scores = converted.read("new_loan_scores")
    assert scores.where("score BETWEEN 0 AND 1").count() == 300
    run(
        "stream-score",
        "--input",
        get_table_path(odd_book, "new_loans"),
        "--max-files",
        "2",
    )
    assert_same_rows(read_current_scores(converted), scores)
    run("backtest", *RAW_FILE_ARGS)
    backtest_scores = converted.read("backtest/scores").drop("file_name")
    assert_same_rows(backtest_scores, converted.read("scores").drop("flag"))


def test_fitted_model_supports_continue_explain_expected_loss_and_retrain(
    run, converted, folder
):
    run("fit", "--resume", "--rounds=1", "--depth=2")
    run("continue", "--resume", "--max-rounds=2")
    assert len(Scorer.load(converted).model.trees.treeWeights) == 2
    run("explain", "--resume")
    run("expected-loss", "--resume")
    n_loans = converted.read("contributions").where("reason_rank = 1").count()
    assert n_loans >= converted.read("expected_losses").count() > 0.9 * n_loans
    run("retrain", *RAW_FILE_ARGS)
    assert {"model", "feature_state", "decision.json"} <= list_output_names(
        folder / "versions" / "3"
    )


def test_rollback_restores_previous_model(run, converted, odd_book):
    for n_rounds in (1, 2):
        run("fit", "--resume", f"--rounds={n_rounds}", "--depth=2")
    run("rollback", "--input", get_table_path(odd_book, "new_loans"))
    assert Scorer.load(converted).model.settings["n_rounds"] == 1
    assert converted.read("score_changes").count() == 300


def test_histories_filters_converted_reports_by_loan(run, converted, odd_book):
    run("histories", "--loans", "L00001", "L00002")
    sql = (
        f"FROM ({TYPED_REPORTS_SQL}) WHERE loan_sequence_number IN ('L00001', 'L00002')"
    )
    assert_matches_sql(converted.read("loan_histories"), odd_book, sql)


def test_text_and_parquet_variants_have_same_auc(run, converted):
    run("compare", *RAW_FILE_ARGS, *TINY_SEARCH_ARGS)
    aucs = dict(converted.read("comparison").select("model_name", "auc").collect())
    assert len(aucs) == 4 and min(aucs.values()) > 0.8
    assert aucs["original"] == pytest.approx(aucs["original with parquet"])
    baseline = converted.read("credit_score/feature_importance")
    assert_same_rows(baseline.select("feature_name"), [("credit_score",)])


def test_streaming_corrections_match_batch_upsert(run, converted, odd_book):
    updates_path = get_table_path(odd_book, "performance_updates")
    run("upsert", "--updates", updates_path)
    run("stream-corrections", "--input", updates_path, "--max-files", "2")
    assert_same_rows(
        read_current_reports(converted), read_bucketed(converted, "performance_merged")
    )
    assert "row_hash" in converted.read("performance_merged").columns


def test_raw_and_converted_profiles_match_and_write_expected_tables(
    run, converted, folder
):
    for name in ("origination", "performance"):
        run(f"profile-{name}", "--text", f"--{name}", f"raw/{name}")
        text_stats = (
            converted.read(f"{name}_profile/summary")
            .select(EXACT_STAT_COLUMNS)
            .collect()
        )
        run(f"profile-{name}")
        assert_same_rows(
            converted.read(f"{name}_profile/summary").select(EXACT_STAT_COLUMNS),
            text_stats,
        )
    common_tables = {"summary", "histograms", "density_curves"}
    assert list_output_names(folder / "origination_profile") == common_tables | {
        "first_payments",
        "maturities",
    }
    sample_tables = {
        "preview",
        "sample",
        "yearly_histograms",
        "missingness",
        "correlations",
    }
    assert (
        list_output_names(folder / "performance_profile")
        == common_tables | sample_tables
    )
    assert converted.read("performance_profile/preview").count() == 5


def test_prune_preserves_rows_and_drops_columns_by_rule(run, converted):
    run("prune")
    active = converted.read("running")
    terminated = converted.read("ended")
    assert active.count() + terminated.count() == converted.read("performance").count()
    assert "zero_balance_code" in set(terminated.columns) - set(active.columns)
    assert "loan_age" in active.columns
    run("prune", "--how", "any")
    assert "loan_age" not in converted.read("running").columns


def test_summary_is_written_next_to_input_directory(spark, tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "fees.csv").write_text("name,fee\na,1\nb,\nc,3\n")
    main(["summary", "--root", str(tmp_path)], spark)
    summary = spark.read.parquet(str(tmp_path / "summary"))
    assert_same_rows(summary, [("fee", 2, 2.0, 2**0.5, 1.0, 1.5, 2.0, 2.5, 3.0)])


def test_streaming_jobs_can_be_chained(spark, root, folder, odd_book):
    def run(job, source):
        main([job, "--root", root.location, "--input", source], spark)

    run("stream-convert", str(folder / "raw" / "performance"))
    run("stream-labels", "arrived_performance")
    run("stream-profile", "arrived_performance")
    assert_matches_sql(
        read_current_labels(root), odd_book, labels_sql(f"({TYPED_REPORTS_SQL})")
    )
    reports = root.read("arrived_performance").select(PERFORMANCE_SCHEMA.names)
    assert_same_rows(read_current_profile(root), compute_yearly_profile(reports))
