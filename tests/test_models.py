from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from loanflow.models.binning import N_BINS, FEATURES_COL, FeatureBins
from loanflow.models.boosting import (
    BoostingSettings,
    DefaultModel,
    feature_importance,
    fit_default_model,
)
from loanflow.models.elimination import eliminate_features
from loanflow.models.training_set import FOLD_WEIGHTS, WEIGHT, TrainingSet
from loanflow.schemas import LOAN_ID
from loanflow.session import ROWS_PER_TASK_KEY
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.planted import FEATURES, make_synthetic_loans

SMALL_MODEL_SETTINGS = BoostingSettings(
    max_depth=3, n_rounds=3, colsample_bytree=1.0, subsample=0.8
)


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark)


@pytest.fixture(scope="module")
def train(loans):
    return TrainingSet.of(loans.where("is_train"), FEATURES, n_folds=2)


@pytest.fixture(scope="module")
def held_out(loans):
    return loans.where("NOT is_train")


@pytest.fixture(scope="module")
def model(train):
    return fit_default_model(train, SMALL_MODEL_SETTINGS)


def test_model_recovers_signal_on_holdout(model, held_out):
    scored = model.transform(held_out).toPandas()
    assert list(scored) == [*held_out.columns, "score"]
    assert scored.score.between(0, 1, inclusive="neither").all()
    optimal_auc = brute_force.auc(scored.defaulted, scored.risk)
    assert brute_force.auc(scored.defaulted, scored.score) > optimal_auc - 0.03


def test_fit_is_independent_of_row_order_and_session_config(
    model, loans, held_out, configure
):
    configure({ROWS_PER_TASK_KEY: "20", "spark.sql.shuffle.partitions": "3"})
    shuffled = TrainingSet.of(loans.where("is_train").repartition(5), FEATURES)
    refitted = fit_default_model(shuffled, SMALL_MODEL_SETTINGS)
    assert_same_rows(refitted.transform(held_out), model.transform(held_out))


def test_large_training_set_uses_multiple_partitions(spark):
    loans = spark.range(330_000).selectExpr(
        f"string(id) AS {LOAN_ID}", "id", "id % 2 AS defaulted"
    )
    train = TrainingSet.of(loans, ["id"])
    assert train.rows.rdd.getNumPartitions() == train.n_partitions == 5


def test_min_leaf_size_respects_settings_on_small_training_set(train):
    small_train = replace(train, n_rows=270, mean_label=0.5)
    settings_grid = [
        replace(SMALL_MODEL_SETTINGS, min_child_weight=weight) for weight in (3, 5, 7)
    ]
    assert [settings.min_leaf_loans(small_train) for settings in settings_grid] == [
        12,
        20,
        28,
    ]
    fractions = [
        settings.tree_params(small_train, 270)["minWeightFractionPerNode"]
        for settings in settings_grid
    ]
    assert np.ceil(270 * np.array(fractions)).tolist() == [12, 20, 28]


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    loans = spark.range(6400).selectExpr(
        f"string(id) AS {LOAN_ID}",
        "id AS even",
        "if(id % 3 = 0, 0, id) AS lumpy",
        "id % 7 AS few",
    )
    bins = FeatureBins.of(loans, ["even", "lumpy", "few"], 6400)
    assert list(bins.edges) == ["even", "lumpy"]
    rows = bins.transform(loans).orderBy("even").collect()
    uniform, skewed, low_cardinality = np.array(
        [row[FEATURES_COL].toArray() for row in rows], int
    ).T
    assert len(set(uniform)) == N_BINS and np.ptp(np.bincount(uniform)) <= 2
    assert (skewed == skewed[0]).tolist() == [row.lumpy == 0 for row in rows]
    assert low_cardinality.tolist() == [row.few for row in rows]


def test_duplicate_rows_are_aggregated_into_per_fold_weights(spark):
    loans = spark.range(30_000).selectExpr(
        f"string(id) AS {LOAN_ID}",
        "id % 2 AS kind",
        "int(id % 10 IN (0, 1, 3, 5)) AS defaulted",
    )
    train = TrainingSet.of(loans, ["kind"], n_folds=3)
    weights = train.rows.select(WEIGHT, FOLD_WEIGHTS).toPandas()
    assert len(weights) <= 1024 and weights[WEIGHT].sum() == 30_000
    assert np.stack(weights[FOLD_WEIGHTS]).sum(axis=0).tolist() == [10_000] * 3
    scored = (
        fit_default_model(train, SMALL_MODEL_SETTINGS)
        .calibrated(train)
        .transform(loans)
    )
    rates = dict(scored.select("kind", "score").distinct().collect())
    assert rates == pytest.approx({0: 0.2, 1: 0.6}, abs=0.002)


def test_saved_calibration_matches_default_rate_and_preserves_ranking(
    model, train, loans, root
):
    calibrated = DefaultModel.load(root.save("model", model.calibrated(train)))
    scored = calibrated.with_both_scores(loans).toPandas()
    assert list(scored.score.rank()) == list(scored.raw_score.rank())
    scored_train = scored[scored.is_train]
    assert scored_train.score.mean() == pytest.approx(
        scored_train.defaulted.mean(), abs=0.002
    )
    assert scored_train.raw_score.mean() > scored_train.defaulted.mean() + 0.02


@pytest.mark.parametrize("name", ["defaulted", "undefaulted_progress", "flag", LOAN_ID])
def test_rejects_labels_and_identifiers_as_features(loans, name):
    with pytest.raises(ValueError, match="cannot be features"):
        TrainingSet.of(loans, ["risk", name])


def test_saved_model_reproduces_scores_and_reports_feature_importance(
    spark, model, held_out, root
):
    path = root.save("model", model)
    loaded = DefaultModel.load(path)
    assert loaded.settings == asdict(SMALL_MODEL_SETTINGS)
    assert_same_rows(loaded.transform(held_out), model.transform(held_out))

    importances = sorted(feature_importance(spark, path, FEATURES).collect())
    assert [row[:2] for row in importances] == [(1, "risk"), (2, "noise")]
    assert sum(row.n_splits for row in importances) == model.trees.toDebugString.count(
        "If ("
    )


def test_split_gains_sum_to_squared_error_reduction(spark, loans, root):
    binned_df = loans.withColumn("risk", floor(4 * col("risk")))
    single_tree_settings = replace(SMALL_MODEL_SETTINGS, n_rounds=1, subsample=1.0)
    model = fit_default_model(TrainingSet.of(binned_df, ["risk"]), single_tree_settings)
    (importance,) = feature_importance(
        spark, root.save("model", model), ["risk"]
    ).collect()
    scored = model.transform(binned_df).toPandas()
    target = 2 * scored.defaulted - 1
    sse_reduction = (
        (target.groupby(scored.score).transform("mean") - target.mean()) ** 2
    ).sum()
    assert (importance.n_splits, importance.mean_gain) == (
        3,
        pytest.approx(sse_reduction / 3),
    )


def test_feature_elimination_keeps_informative_feature(loans, held_out):
    steps = eliminate_features(
        loans.where("is_train"), held_out, FEATURES, 1, 0.3, SMALL_MODEL_SETTINGS
    )
    assert_same_rows(
        steps.where("eliminated OR n_features = 1").select("step_no", "feature_name"),
        [(1, "flat"), (2, "noise"), (3, "risk")],
    )
    assert steps.where("val_auc > 0.8").count() == 6
