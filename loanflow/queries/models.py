"""Queries for model training, validation, hyperparameter tuning and scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanflow.features.preparation import FeatureModel, FeaturePreparation
from loanflow.frames import materialize
from loanflow.functions.columns import nested_literal
from loanflow.models import boosting, validation
from loanflow.models.boosting import (
    RAW_SCORE,
    BoostingSettings,
    DefaultModel,
    fit_calibrated_model,
)
from loanflow.models.elimination import eliminate_features
from loanflow.models.regression import PREDICTED_PROGRESS, fit_share_model
from loanflow.models.training_set import TrainingSet
from loanflow.models.tuning import Search
from loanflow.operators.cleaning import clean_loans
from loanflow.operators.labels import label_loans
from loanflow.operators.metrics import ranking_metrics
from loanflow.operators.splits import FOLD, build_modelling_table, filter_split
from loanflow.plans import losses, retrain, score, train
from loanflow.plans.prepare import PreparationJob
from loanflow.queries.ingest import UNION_PERFORMANCE_SQL
from loanflow.queries.labels import labels_sql
from loanflow.queries.splits import (
    BUILD_DATASET_SQL,
    LATEST_ORIGINATION_LINES_SQL,
    dataset,
    dataset_sql,
)
from loanflow.queries.tables import (
    get_table_path,
    get_raw_loan_files,
    get_typed_loan_files,
    table,
)
from loanflow.schemas import (
    CREDIT_SCORE,
    DEFAULTED,
    SPLIT_FLAG,
    LOAN_ID,
    PROGRESS,
    SCORE,
    TRAIN,
    VAL,
)
from loanflow.sources.storage import DataRoot

# Single fits run all 100 boosting rounds, except an initial version later extended or replaced.
BOOSTING_SETTINGS = BoostingSettings()
INITIAL_ROUNDS = 10

# Every search samples the full range of each hyperparameter. They differ in the number of trials.
FULL_SEARCH = Search(concurrent_trials=8)
QUICK_SEARCH = Search(n_random=2, n_guided=1)
RECORDED_SEARCH = replace(QUICK_SEARCH, long_first_trial=True)
HALVING_SEARCH = replace(FULL_SEARCH, n_random=9, n_guided=0, halving=3)


def prepare_loans(spark: SparkSession, folder: str) -> tuple[FeatureModel, DataFrame]:
    """Return a feature model fitted on train and the transformed loans from all splits.

    Intermediate stages are not saved.
    """
    loans = dataset(spark, folder)
    feature_model = FeaturePreparation().fit(filter_split(loans, TRAIN))
    return feature_model, materialize(feature_model.transform(loans))


def fit_default_scorer(spark: SparkSession, folder: str) -> score.Scorer:
    """Fit the feature model and a calibrated default model on train with `BOOSTING_SETTINGS`."""
    return score.Scorer.fit(
        filter_split(dataset(spark, folder), TRAIN), BOOSTING_SETTINGS
    )


def _fit_on_train_split(loans: DataFrame, features: list[str]) -> DefaultModel:
    return fit_calibrated_model(filter_split(loans, TRAIN), features, BOOSTING_SETTINGS)


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the default model, then predict each labelled loan's default probability."""
    feature_model, loans = prepare_loans(spark, folder)
    model = _fit_on_train_split(loans, feature_model.features)
    DataRoot.scratch(spark, "boosted-trees").save(train.MODEL, model)
    return model.transform(loans).select(LOAN_ID, SPLIT_FLAG, DEFAULTED, SCORE)


def calibrate_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled loan's raw and calibrated scores from a saved and reloaded scorer."""
    root = DataRoot.scratch(spark, "calibration")
    loans = dataset(spark, folder)
    score.Scorer.fit(filter_split(loans, TRAIN), BOOSTING_SETTINGS).save(root)
    scored_df = score.Scorer.load(root).with_scores(loans)
    return root.write(
        train.SCORES, scored_df.select(LOAN_ID, SPLIT_FLAG, DEFAULTED, RAW_SCORE, SCORE)
    )


def train_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a baseline model on credit score alone and return its scores with each split's AUC."""
    root = DataRoot.scratch(spark, "baseline")
    loans = clean_loans(dataset(spark, folder)).select(
        LOAN_ID, SPLIT_FLAG, DEFAULTED, CREDIT_SCORE
    )
    model = _fit_on_train_split(loans, [CREDIT_SCORE])
    root.save(train.MODEL, model)
    scores = root.write(train.SCORES, model.transform(loans))
    auc_by_split = dict(
        train.evaluate(root, scores).select(SPLIT_FLAG, "auc").collect()
    )
    return scores.withColumn(
        "split_auc",
        nested_literal(auc_by_split, "map<string, double>")[col(SPLIT_FLAG)],
    )


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model and return its validation AUC after each boosting round."""
    feature_model, loans = prepare_loans(spark, folder)
    model = _fit_on_train_split(loans, feature_model.features)
    DataRoot.scratch(spark, "validation-curve").save(train.MODEL, model)
    curve = validation.validation_curve(model, filter_split(loans, VAL))
    return curve.withColumnRenamed("auc", "val_auc")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the importance, by mean gain, of each feature the default model splits on."""
    model = fit_default_scorer(spark, folder).model
    path = DataRoot.scratch(spark, "importance").save(train.MODEL, model)
    return boosting.feature_importance(spark, path, model.features)


def stratified_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate `BOOSTING_SETTINGS` with five-fold stratified cross-validation on train."""
    feature_model, loans = prepare_loans(spark, folder)
    training_set = TrainingSet.of(
        filter_split(loans, TRAIN), feature_model.features, n_folds=5
    )
    return validation.cross_validate(training_set, BOOSTING_SETTINGS).table(spark)


def time_series_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Score training loans with models fitted only on earlier loans, and write each fold's AUC."""
    root = DataRoot.scratch(spark, "forward-validation")
    loans = filter_split(dataset(spark, folder), TRAIN)
    scores = root.write(
        train.SCORES, validation.forward_scores(loans, BOOSTING_SETTINGS)
    )
    root.write(train.METRICS, ranking_metrics(scores, [FOLD]))
    return scores


def _run_search_trials(spark: SparkSession, folder: str, search: Search) -> DataFrame:
    root = DataRoot.scratch(spark, "tuning")
    feature_model, loans = prepare_loans(spark, folder)
    training_set = TrainingSet.of(
        filter_split(loans, TRAIN), feature_model.features, n_folds=search.n_folds
    )
    train.tune_settings(root, training_set, search)
    return root.read(train.TRIALS).drop("reused")


def tune_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Run `QUICK_SEARCH`, save its trials and best settings, and return the trials."""
    return _run_search_trials(spark, folder, QUICK_SEARCH).drop(
        "best_round", "rounds_run"
    )


def tune_by_halving(spark: SparkSession, folder: str) -> DataFrame:
    """Run `HALVING_SEARCH`, save its trials and best settings; return each trial's last result."""
    return _run_search_trials(spark, folder, HALVING_SEARCH)


def recursive_feature_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Halve the feature set until five features remain and return each step's validation AUC."""
    feature_model, loans = prepare_loans(spark, folder)
    train_df = filter_split(loans, TRAIN)
    val_df = filter_split(loans, VAL)
    return eliminate_features(
        train_df, val_df, feature_model.features, settings=BOOSTING_SETTINGS
    )


def progress_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled loan's default-free progress and the value predicted at origination."""
    feature_model, loans = prepare_loans(spark, folder)
    training_set = TrainingSet.of(
        filter_split(loans, TRAIN), feature_model.features, label=PROGRESS
    )
    model = fit_share_model(training_set, PREDICTED_PROGRESS)
    DataRoot.scratch(spark, "progress").save("progress_model", model)
    return model.transform(loans).select(
        LOAN_ID, SPLIT_FLAG, PROGRESS, PREDICTED_PROGRESS
    )


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job with `QUICK_SEARCH` and return the tuned model's metrics per split."""
    root = DataRoot.scratch(spark, "training")
    return train.train_and_evaluate(
        root, get_typed_loan_files(folder), search=QUICK_SEARCH
    )


def train_and_evaluate_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run the `train_and_evaluate` job on the raw files."""
    root = DataRoot.scratch(spark, "training")
    return train.train_and_evaluate(
        root, get_raw_loan_files(folder), search=QUICK_SEARCH
    )


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train with `RECORDED_SEARCH` and return the AUC by round for each trial and the final fit."""
    root = DataRoot.scratch(spark, "training")
    train.train_and_evaluate(root, get_typed_loan_files(folder), search=RECORDED_SEARCH)
    return train.training_history(root)


def resume_full_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run half the random trials of `FULL_SEARCH`, resume training and return all trials."""
    root = DataRoot.scratch(spark, "training")
    loan_files = get_typed_loan_files(folder)
    n_initial_trials = FULL_SEARCH.n_random // 2
    train.start_search(
        root,
        PreparationJob(root, loan_files).run(),
        n_initial_trials,
        search=FULL_SEARCH,
    )
    train.train_and_evaluate(root, loan_files, search=FULL_SEARCH, resume=True)
    return train.search_report(root)


def continue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model fitted for `INITIAL_ROUNDS`, then add rounds while validation AUC improves."""
    root = DataRoot.scratch(spark, "continuation")
    loans = dataset(spark, folder)
    retrain.fit_version(
        root, loans, replace(BOOSTING_SETTINGS, n_rounds=INITIAL_ROUNDS)
    )
    return retrain.continue_training(root, loans, BOOSTING_SETTINGS.n_rounds)


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Score recent loans with the champion and challenger models.

    The champion is fitted on the typed tables; the challenger also uses the raw files.
    """
    root = DataRoot.scratch(spark, "promotion")
    loan_files = get_typed_loan_files(folder)
    labels = materialize(label_loans(loan_files.reports(spark)))
    loans = build_modelling_table(table(spark, folder, "origination"), labels)
    retrain.fit_version(root, loans, BOOSTING_SETTINGS)
    return retrain.retrain_and_promote(
        root, loan_files, get_raw_loan_files(folder), book_labels=labels
    )


_COMBINED_LOANS_SQL = f"""(
    SELECT * FROM origination ANTI JOIN ({LATEST_ORIGINATION_LINES_SQL}) USING ({LOAN_ID})
    UNION ALL BY NAME ({LATEST_ORIGINATION_LINES_SQL}))"""

# The loans that `retrain_and_promote` scores with both models.
UNSEEN_RECENT_LOANS_SQL = f"""
WITH combined AS ({dataset_sql(_COMBINED_LOANS_SQL, labels_sql(f"({UNION_PERFORMANCE_SQL})"))})
SELECT {LOAN_ID}, flag, defaulted, (SELECT count(*) FROM combined WHERE flag = 'train') AS n_train
FROM combined ANTI JOIN (FROM ({BUILD_DATASET_SQL}) WHERE flag = 'train') USING ({LOAN_ID})
WHERE flag <> 'train'"""


def model_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back a fully trained model to its initial version and return new-loan score changes."""
    root = DataRoot.scratch(spark, "rollback")
    loans = dataset(spark, folder)
    for settings in (
        replace(BOOSTING_SETTINGS, n_rounds=INITIAL_ROUNDS),
        BOOSTING_SETTINGS,
    ):
        retrain.fit_version(root, loans, settings)
    return retrain.roll_back(root, get_table_path(folder, "new_loans"))


def expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled loan's default probability, loss given default and expected loss."""
    root = DataRoot.scratch(spark, "expected-loss")
    loans = dataset(spark, folder)
    score.Scorer.fit(filter_split(loans, TRAIN), BOOSTING_SETTINGS).save(root)
    return losses.expected_losses(root, loans, table(spark, folder, "performance"))


# The columns of `expected_loss` that do not depend on a model.
REALIZED_LOSS_RATES_SQL = f"""
SELECT {LOAN_ID}, flag, defaulted, original_unpaid_principal_balance AS amount,
    defaulted * least(1, greatest(0, coalesce(-actual_loss, 0) / amount)) AS realized_share
FROM ({BUILD_DATASET_SQL}) LEFT JOIN (
    SELECT {LOAN_ID}, actual_loss FROM performance WHERE isfinite(actual_loss)
    QUALIFY row_number() OVER (
        PARTITION BY {LOAN_ID} ORDER BY monthly_reporting_period DESC, actual_loss) = 1
) USING ({LOAN_ID})
WHERE amount > 0"""


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return feature contributions to each labelled loan's risk, ranked strongest first."""
    root = DataRoot.scratch(spark, "explanation")
    loans = dataset(spark, folder)
    score.Scorer.fit(filter_split(loans, TRAIN), BOOSTING_SETTINGS).save(root)
    return score.explain_scores(root, loans)


def backtest_later_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the typed tables and backtest it on the raw files, with metrics per file."""
    root = DataRoot.scratch(spark, "backtest")
    fit_default_scorer(spark, folder).save(root)
    return score.backtest(root, get_raw_loan_files(folder))


def score_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a scorer, then use it to predict default probabilities for the new loans."""
    root = DataRoot.scratch(spark, "scoring")
    fit_default_scorer(spark, folder).save(root)
    return score.score_new_loans(root, get_table_path(folder, "new_loans"))
