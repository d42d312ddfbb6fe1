"""Test model analyses against a credit-score-only baseline. Most use the edge-case dataset."""

import os
from dataclasses import replace
from functools import partial

import pandas as pd
import pytest
from loanflow.operators.splits import time_ordered_folds
from loanflow.queries import models
from loanflow.queries.splits import (
    BUILD_DATASET_FROM_TEXT_SQL,
    BUILD_DATASET_SQL,
    dataset,
)
from loanflow.schemas import LOAN_ID, TIME_ORDER
from loanflow.session import run_concurrently
from tests import brute_force
from tests.comparing import run_sql, stored

# Defaults in the edge-case dataset depend only on credit score, so no model can beat it by much.
AUC_TOLERANCE = 0.05


def sql_to_pandas(data_dir, sql):
    dtypes, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in dtypes])


@pytest.fixture(scope="module")
def loans(odd_book):
    return sql_to_pandas(odd_book, BUILD_DATASET_SQL)


def run_analyses(spark, data_dir, analyses):
    """Return each analysis's result, running them concurrently as each leaves most cores idle."""
    results = run_concurrently(
        spark, [partial(analysis, spark, data_dir) for analysis in analyses], 6
    )
    return {
        analysis: stored(result).toPandas()
        for analysis, result in zip(analyses, results)
    }


@pytest.fixture(scope="module")
def large_book():
    """Return the path to sample tables with enough defaults per split for tight tolerances."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def large_results(spark, large_book):
    analyses = [
        models.calibrate_default_model,
        models.validation_curve,
        models.expected_loss,
    ]
    return run_analyses(spark, large_book, analyses)


def assert_auc_meets_baseline(scored, loans, by="flag"):
    joined = loans.merge(
        scored, on=[LOAN_ID, "defaulted"], suffixes=("", "_scored"), validate="1:1"
    )
    assert len(joined) == len(loans) == len(scored)
    assert joined.score.between(0, 1).all()
    for _, group in joined.groupby(by):
        assert (
            brute_force.auc(group.defaulted, group.score)
            > brute_force.credit_score_auc(group) - AUC_TOLERANCE
        )


def test_auc_meets_credit_score_baseline_on_large_dataset(large_results, large_book):
    scored = large_results[models.calibrate_default_model]
    joined = sql_to_pandas(large_book, BUILD_DATASET_SQL).merge(scored, validate="1:1")
    assert len(joined) == len(scored)
    aucs = {}
    for flag, group in joined.groupby("flag"):
        aucs[flag] = brute_force.auc(group.defaulted, group.score)
        assert aucs[flag] == pytest.approx(
            brute_force.auc(group.defaulted, group.raw_score)
        )
        assert aucs[flag] >= brute_force.credit_score_auc(group) - 0.01
    curve = large_results[models.validation_curve].sort_values("boosting_round")
    assert len(curve) == 100 and curve.val_auc.iloc[-1] == pytest.approx(aucs["val"])


def test_scores_are_calibrated_on_large_dataset(large_results):
    scored = large_results[models.calibrate_default_model]
    assert scored.sort_values("raw_score").score.is_monotonic_increasing
    train = scored[scored.flag == "train"]
    residuals = train.score - train.defaulted
    assert abs(residuals.mean()) < 0.01
    deciles = 10 * (train.score.rank(method="min") - 1) // len(train)
    assert residuals.groupby(deciles).mean().abs().max() < 0.03
    for _, group in scored.groupby("flag"):
        baseline_brier_score = ((train.defaulted.mean() - group.defaulted) ** 2).mean()
        assert ((group.score - group.defaulted) ** 2).mean() < baseline_brier_score


def test_expected_losses_match_realized_losses_on_large_dataset(large_results):
    losses = large_results[models.expected_loss]
    assert losses.loss_share.between(0, 1).all()
    train = losses[losses.flag == "train"]
    expected_share = (train.score * train.loss_share).mean()
    assert expected_share == pytest.approx(train.realized_share.mean(), rel=0.1)
    defaulted_loans = losses[losses.defaulted == 1]
    baseline_share = defaulted_loans[
        defaulted_loans.flag == "train"
    ].realized_share.mean()
    for flag, group in defaulted_loans.groupby("flag"):
        mse = ((group.realized_share - group.loss_share) ** 2).mean()
        max_mse_ratio = 1 if flag == "train" else 1.05
        assert (
            mse < max_mse_ratio * ((group.realized_share - baseline_share) ** 2).mean()
        )
