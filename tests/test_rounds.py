"""Tests for incremental boosting, checked against full MLlib fits, and for resumable searches."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col
from loanflow.models.boosting import BoostingSettings, fit_default_model
from loanflow.models.continuation import extend_model
from loanflow.models.training_set import TrainingSet
from tests.comparing import assert_same_rows
from tests.planted import FEATURES, make_synthetic_loans

UNSAMPLED_SETTINGS = BoostingSettings(
    max_depth=2, min_child_weight=3, n_rounds=5, colsample_bytree=1.0
)
SAMPLED_SETTINGS = replace(UNSAMPLED_SETTINGS, subsample=0.7, colsample_bytree=0.6)


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark)


@pytest.fixture(scope="module")
def folds(loans):
    return TrainingSet.of(loans, FEATURES, n_folds=5)


@pytest.fixture
def fitted_trees(monkeypatch):
    """Record the seed of each subsequent single-tree MLlib fit."""
    seeds = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        seeds.append(estimator.getSeed())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return seeds


def test_early_stopping_counts_existing_rounds_and_can_truncate_them(
    loans, fitted_trees
):
    binarized_df = loans.withColumn("is_risky", (col("risk") > 0.6).cast("int"))
    model = fit_default_model(
        TrainingSet.of(binarized_df, ["is_risky"]),
        replace(UNSAMPLED_SETTINGS, n_rounds=3),
    )
    extended, curve = extend_model(model, binarized_df, binarized_df, patience=3)
    assert [row.kept for row in sorted(curve.collect())] == [True, False, False, False]
    assert (len(fitted_trees), extended.trees.treeWeights) == (1, [1.0])


@pytest.mark.parametrize("kept", ["defaulted = 0", "false"])
def test_no_early_stopping_when_validation_set_is_single_class_or_empty(loans, kept):
    model = fit_default_model(
        TrainingSet.of(loans, FEATURES), replace(UNSAMPLED_SETTINGS, n_rounds=1)
    )
    extended, curve = extend_model(
        model, loans, loans.filter(kept), max_rounds=4, patience=1
    )
    assert_same_rows(curve.select("val_auc", "kept"), [(None, True)] * 4)
    assert extended.trees.treeWeights == [1.0, 0.1, 0.1, 0.1]
