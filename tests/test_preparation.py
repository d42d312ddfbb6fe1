import shutil

import pytest
from pyspark.sql.functions import col, when, xxhash64

from loanflow.features.preparation import FeatureModel
from loanflow.operators.splits import DatasetSplit
from loanflow.plans.prepare import (
    FEATURE_STATE,
    SCALED,
    STAGE_TABLES,
    UNSCALED,
    PreparationJob,
)
from loanflow.queries.features import RESUME_FROM_STAGES_SQL, resume_from_stages
from loanflow.queries.tables import get_typed_loan_files
from loanflow.schemas import LOAN_ID, NON_FEATURE_COLUMNS
from loanflow.sources.loan_files import LoanFiles
from loanflow.sources.storage import DataRoot
from tests.comparing import assert_matches_sql, assert_same_rows

LABEL_TABLES = list(STAGE_TABLES[:2])


@pytest.fixture(scope="module")
def book(odd_book):
    return get_typed_loan_files(odd_book)


@pytest.fixture(scope="module")
def finished_root(spark, tmp_path_factory):
    return DataRoot(spark, str(tmp_path_factory.mktemp("finished")))


@pytest.fixture(scope="module")
def uninterrupted(finished_root, book):
    return PreparationJob(finished_root, book).run()


@pytest.fixture
def copied_root(uninterrupted, finished_root, root):
    shutil.copytree(finished_root.location, root.location, dirs_exist_ok=True)
    return root


def test_train_features_are_min_max_scaled_and_labels_pass_through(uninterrupted):
    features = uninterrupted.model.features
    assert set(uninterrupted.scaled.columns) == {*features, *NON_FEATURE_COLUMNS}
    train = uninterrupted.scaled.where("flag = 'train'").toPandas()[features]
    assert (train.min() == 0).all() and (train.max() == 1).all()


def test_holdout_loans_do_not_leak_into_fitted_state(spark, root, book, uninterrupted):
    holdout_ids = (
        uninterrupted.scaled.where("flag != 'train'")
        .select(LOAN_ID)
        .toPandas()[LOAN_ID]
    )
    is_holdout = col(LOAN_ID).isin(*holdout_ids)

    def overwrite_holdout(df, col_name, value):
        return df.withColumn(col_name, when(is_holdout, value).otherwise(col(col_name)))

    root.write(
        "loans",
        overwrite_holdout(
            overwrite_holdout(book.loans(spark), "dti_ratio", -5), "seller_name", "?"
        ),
    )
    is_last_report = is_holdout & (col("loan_age") == 2)
    zero_balance_code = when(is_last_report, 1).otherwise(col("zero_balance_code"))
    root.write(
        "reports",
        book.reports(spark).withColumn("zero_balance_code", zero_balance_code),
    )

    modified_run = PreparationJob(
        root, LoanFiles(root.path("loans"), root.path("reports"))
    ).run()
    loans = book.loans(spark)
    assert_same_rows(
        modified_run.model.transform(loans), uninterrupted.model.transform(loans)
    )


def test_saved_feature_model_reproduces_scaled_table(
    spark, finished_root, book, uninterrupted
):
    loaded = FeatureModel.load(finished_root.path(FEATURE_STATE))
    loans = book.loans(spark).join(uninterrupted.scaled, LOAN_ID, "left_semi")
    columns = [LOAN_ID, *loaded.features]
    assert_same_rows(
        loaded.transform(loans).select(columns), uninterrupted.scaled.select(columns)
    )


def test_resume_does_not_reread_reports(root, book, uninterrupted, monkeypatch):
    PreparationJob(root, book).labels()
    monkeypatch.setattr(LoanFiles, "reports", None)
    resumed = PreparationJob(root, book, resume=True)
    assert_same_rows(resumed.run().scaled, uninterrupted.scaled)
    assert resumed.reused == LABEL_TABLES


@pytest.mark.parametrize(
    ("unfinished", "reused"),
    [(SCALED, [*LABEL_TABLES, UNSCALED]), (UNSCALED, LABEL_TABLES)],
)
def test_resume_rebuilds_incomplete_and_downstream_stages(
    copied_root, tmp_path, book, uninterrupted, unfinished, reused
):
    (tmp_path / unfinished / "_SUCCESS").unlink()
    resumed = PreparationJob(copied_root, book, resume=True)
    assert_same_rows(resumed.run().scaled, uninterrupted.scaled)
    assert resumed.reused == reused


def test_changed_settings_or_labels_invalidate_saved_stages(copied_root, book):
    split = DatasetSplit(test_size=50)
    first_job = PreparationJob(copied_root, book, split, resume=True)
    first_job.labels()
    assert first_job.reused == []

    second_job = PreparationJob(copied_root, book, split, resume=True)
    assert second_job.run().scaled.where("flag = 'test'").count() <= 50
    assert second_job.reused == LABEL_TABLES


def test_new_input_file_invalidates_saved_labels(spark, root, book):
    reports = book.reports(spark)
    is_first_batch = xxhash64(LOAN_ID) % 2 == 0
    input_files = LoanFiles(book.origination, root.path("reports"))
    reports.where(is_first_batch).write.parquet(input_files.performance)
    PreparationJob(root, input_files).labels()

    reports.where(~is_first_batch).write.mode("append").parquet(input_files.performance)
    resumed = PreparationJob(root, input_files, resume=True)
    assert resumed.labels().count() == reports.select(LOAN_ID).distinct().count()
    assert resumed.reused == []


def test_scaled_table_has_no_features_with_single_train_loan(spark, tmp_path, book):
    subset_files = get_typed_loan_files(str(tmp_path))
    in_subset = col(LOAN_ID).isin("L00003", "L00004")
    book.loans(spark).where(in_subset).write.parquet(subset_files.origination)
    book.reports(spark).where(in_subset).write.parquet(subset_files.performance)
    report = resume_from_stages(spark, str(tmp_path))
    assert_matches_sql(report, str(tmp_path), RESUME_FROM_STAGES_SQL)
    sizes = report.select("stage_name", "n_rows", "n_features")
    assert_same_rows(
        sizes, [(name, 2, 46 * (name == UNSCALED)) for name in STAGE_TABLES]
    )
