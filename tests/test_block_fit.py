"""Test that block-based boosting, used for large training sets, matches MLlib on the same loans."""

import uuid
from dataclasses import replace

import numpy as np
import pytest

from loanflow.frames import materialize
from loanflow.models import block_fit, training_set
from loanflow.models.boosting import BoostingSettings, fit_default_model
from loanflow.models.training_set import WEIGHT, TrainingSet
from loanflow.operators.metrics import ranking_metrics
from loanflow.schemas import LOAN_ID
from tests.comparing import get_physical_plan, collect_rows
from tests.planted import FEATURES, make_synthetic_loans

DEEP_TREE_SETTINGS = BoostingSettings(max_depth=8, n_rounds=3, colsample_bytree=1.0)
SUBSAMPLED_SETTINGS = replace(DEEP_TREE_SETTINGS, subsample=0.7, colsample_bytree=0.6)


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark)


@pytest.fixture(scope="module")
def small(loans):
    return TrainingSet.of(loans, FEATURES, n_folds=2)


@pytest.fixture(scope="module")
def large(small):
    return replace(small, rows=materialize(small.rows.repartition(3)), n_partitions=3)


def run_and_count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def collect_scores(model, loans):
    return dict(collect_rows(model.transform(loans).select(LOAN_ID, "score")))


def test_block_fit_matches_mllib_with_low_branch_threshold(
    small, large, loans, monkeypatch
):
    expected = fit_default_model(small, DEEP_TREE_SETTINGS)
    monkeypatch.setattr(block_fit, "_BRANCH_LOANS", 300)
    model = fit_default_model(large, DEEP_TREE_SETTINGS)
    assert collect_scores(model, loans) == pytest.approx(
        collect_scores(expected, loans), abs=1e-7
    )
    assert model.gain_shares() == pytest.approx(expected.gain_shares())


def test_training_set_uses_single_shuffle(loans, monkeypatch):
    monkeypatch.setattr(training_set, "_MIN_PARTITION_ROWS", 200)
    monkeypatch.setattr(training_set, "materialize", lambda df: df)
    training_df = TrainingSet.of(loans.union(loans), FEATURES).rows
    assert get_physical_plan(training_df).count("Exchange") == 1
    weights = [weight for (weight,) in collect_rows(training_df.select(WEIGHT))]
    assert sum(weights) == 2 * loans.count() and all(
        weight % 2 == 0 for weight in weights
    )
