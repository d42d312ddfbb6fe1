"""Main training job: prepare features, then tune, fit and evaluate the loan default model."""

import time
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from loanflow.features.synthesis import derived_features
from loanflow.models.boosting import (
    BoostingSettings,
    feature_importance,
    fit_default_model,
)
from loanflow.models.training_set import TrainingSet
from loanflow.models.tuning import (
    Search,
    TrialLog,
    best_trial,
    trial_curves,
    trial_table,
    tune,
)
from loanflow.models.validation import validation_curve
from loanflow.operators.combine import add_source_column, union_all
from loanflow.operators.metrics import precision_recall_curve, ranking_metrics
from loanflow.operators.splits import DatasetSplit, filter_split
from loanflow.plans.prepare import PreparationJob, PreparedData
from loanflow.plans.versions import make_current
from loanflow.schemas import (
    CREDIT_SCORE,
    DEFAULTED,
    SPLIT_FLAG,
    LOAN_ID,
    SCORE,
    TEST,
    TRAIN,
    VAL,
)
from loanflow.session import run_concurrently
from loanflow.sources.loan_files import LoanFiles
from loanflow.sources.storage import DataRoot

MODEL = "model"
SCORES = "scores"
METRICS = "metrics"
TRIAL_LOG = "trial_log"
TRIALS = "trials"
BEST_SETTINGS = "best_settings.json"
TRIAL_CURVES = "trial_curves"
VALIDATION_CURVE = "validation_curve"
RECALL_CURVES = "recall_curves"
IMPORTANCE = "feature_importance"
COMPARISON = "comparison"


@dataclass(frozen=True)
class FeatureVariant:
    """A feature set: all selected features, those plus derived ones, or the credit score only."""

    baseline: bool = False
    synthesize: bool = False

    def of(self, prepared: PreparedData) -> tuple[DataFrame, list[str]]:
        """Return the loans from all splits with this variant's features, and the feature names."""
        loans = prepared.scaled
        features = prepared.model.features
        if self.synthesize:
            derived = derived_features(loans)
            loans = loans.withColumns(derived)
            features = [*features, *derived]
        return loans, [CREDIT_SCORE] if self.baseline else features


def train_and_evaluate(
    root: DataRoot,
    inputs: LoanFiles,
    variant: FeatureVariant = FeatureVariant(),
    search: Search = Search(),
    split: DatasetSplit = DatasetSplit(),
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline end to end; see `PreparationJob` and `train_prepared`.

    With ``resume``, stages and trials completed by a previous run are skipped.
    """
    prepared = PreparationJob(root, inputs, split, resume).run()
    return train_prepared(root, prepared, variant, search, resume)


def start_search(
    root: DataRoot,
    prepared: PreparedData,
    n_trials: int,
    variant: FeatureVariant = FeatureVariant(),
    search: Search = Search(),
    resume: bool = False,
) -> DataFrame:
    """Run, log and return trials up to ``n_trials``, so a later run can resume the search."""
    train = _build_cv_training_set(*variant.of(prepared), search)
    trial_log = TrialLog(root.child(TRIAL_LOG), resume)
    return trial_table(root.spark, tune(train, search, trial_log, stop_after=n_trials))


def train_prepared(
    root: DataRoot,
    prepared: PreparedData,
    variant: FeatureVariant = FeatureVariant(),
    search: Search = Search(),
    resume: bool = False,
) -> DataFrame:
    """Tune and fit on the training split, and return per-split metrics with ``train_minutes``.

    Writes the trials, the calibrated model, its validation curve and feature importances, all loan
    scores, and the precision-recall curves. The model then becomes current under ``root``.
    """
    loans, features = variant.of(prepared)
    start_time = time.monotonic()
    train = _build_cv_training_set(loans, features, search)
    settings = tune_settings(root, train, search, resume)
    model = fit_default_model(train, settings, search.seed).calibrated(train)
    train_minutes = (time.monotonic() - start_time) / 60

    def save_model() -> None:
        root.write(
            IMPORTANCE,
            feature_importance(root.spark, root.save(MODEL, model), features),
        )

    def write_validation_curve() -> None:
        root.write(VALIDATION_CURVE, validation_curve(model, filter_split(loans, VAL)))

    def score_and_evaluate() -> DataFrame:
        scores = model.transform(loans).select(LOAN_ID, SPLIT_FLAG, DEFAULTED, SCORE)
        return evaluate(root, root.write(SCORES, scores), train_minutes=train_minutes)

    *_, metrics = run_concurrently(
        root.spark, [save_model, write_validation_curve, score_and_evaluate]
    )
    make_current(root, root)
    return metrics


def search_report(root: DataRoot) -> DataFrame:
    """Return a completed run's trials, with the final ``val_auc`` and ``test_auc`` on the best."""
    aucs = dict(root.read(METRICS).select(SPLIT_FLAG, "auc").collect())
    auc_columns = {split: lit(aucs.get(split)).cast("double") for split in (VAL, TEST)}
    return root.read(TRIALS).withColumns(
        {
            f"{split}_auc": when(col("is_best"), auc)
            for split, auc in auc_columns.items()
        }
    )


def training_history(root: DataRoot) -> DataFrame:
    """Return a completed run's cross-validation learning curves, plus the final fit as trial 0."""
    n_rounds = root.read_json(BEST_SETTINGS)["n_rounds"]
    final_curve = root.read(VALIDATION_CURVE).withColumns(
        {"trial_no": lit(0), "planned_rounds": lit(n_rounds), "kept": lit(True)}
    )
    return root.read(TRIAL_CURVES).unionByName(final_curve, allowMissingColumns=True)


def tune_settings(
    root: DataRoot, train: TrainingSet, search: Search, resume: bool = False
) -> BoostingSettings:
    """Run the hyperparameter search, write its trials, and write and return the best settings."""
    trials = tune(train, search, TrialLog(root.child(TRIAL_LOG), resume))
    best_settings = best_trial(trials).settings
    curves = trial_curves(train, trials, search.objective)
    root.write_all({TRIALS: trial_table(root.spark, trials), TRIAL_CURVES: curves})
    root.write_json(BEST_SETTINGS, asdict(best_settings))
    return best_settings


def evaluate(root: DataRoot, scores: DataFrame, **extra_metrics: float) -> DataFrame:
    """Write each split's precision-recall curve and metrics, and return the metrics.

    ``extra_metrics`` are added to the metrics table as constant columns.
    """

    def write_curves() -> None:
        root.write(RECALL_CURVES, precision_recall_curve(scores, [SPLIT_FLAG]))

    def write_metrics() -> DataFrame:
        metrics = ranking_metrics(scores, [SPLIT_FLAG]).withColumnRenamed(
            "n_rows", "n_loans"
        )
        extra_columns = {name: lit(value) for name, value in extra_metrics.items()}
        return root.write(METRICS, metrics.withColumns(extra_columns))

    _, metrics = run_concurrently(root.spark, [write_curves, write_metrics])
    return metrics


def compare_models(
    root: DataRoot,
    text_files: LoanFiles,
    parquet_files: LoanFiles,
    search: Search = Search(),
    split: DatasetSplit = DatasetSplit(),
) -> DataFrame:
    """Train four variants with the same search budget, then write and return their test metrics.

    ``text_files`` and ``parquet_files`` hold the same loans, and each is prepared once. The
    variants train concurrently, so their training times reflect a cluster shared by all four.
    """
    prepared_text, prepared_parquet = run_concurrently(
        root.spark,
        [
            PreparationJob(root.child("from_text"), text_files, split).run,
            PreparationJob(root.child("from_parquet"), parquet_files, split).run,
        ],
    )
    variants = {
        "credit score": (prepared_text, FeatureVariant(baseline=True)),
        "original": (prepared_text, FeatureVariant()),
        "original with parquet": (prepared_parquet, FeatureVariant()),
        "feature eng with parquet": (prepared_parquet, FeatureVariant(synthesize=True)),
    }
    runs = [
        partial(
            train_prepared,
            root.child(name.replace(" ", "_")),
            prepared,
            variant,
            search,
        )
        for name, (prepared, variant) in variants.items()
    ]
    metrics = dict(zip(variants, run_concurrently(root.spark, runs)))
    test_metrics = filter_split(
        union_all(*add_source_column(metrics, "model_name")), TEST
    ).drop(SPLIT_FLAG)
    return root.write(COMPARISON, test_metrics)


def _build_cv_training_set(
    loans: DataFrame, features: list[str], search: Search
) -> TrainingSet:
    train = filter_split(loans, TRAIN)
    return TrainingSet.of(train, features, n_folds=search.n_folds, seed=search.seed)
