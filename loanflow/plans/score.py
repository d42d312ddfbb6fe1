"""Batch inference with a saved model: scoring, explanations, backtesting and threshold tuning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanflow.features.preparation import FeatureModel, FeaturePreparation
from loanflow.frames import materialize
from loanflow.models.boosting import (
    BoostingSettings,
    DefaultModel,
    fit_calibrated_model,
)
from loanflow.models.explanation import explain
from loanflow.operators.combine import lookup_join
from loanflow.operators.diagnostics import (
    MODEL_NAME,
    find_best_thresholds,
    confusion_matrix,
    with_predictions,
)
from loanflow.operators.labels import attach_labels, label_loans
from loanflow.operators.metrics import ranking_metrics
from loanflow.operators.splits import SEED, filter_split
from loanflow.plans.labels import LabelTables
from loanflow.plans.prepare import FEATURE_STATE
from loanflow.plans.train import METRICS, MODEL, SCORES
from loanflow.plans.versions import current_version
from loanflow.schemas import (
    CREDIT_SCORE,
    DEFAULTED,
    SPLIT_FLAG,
    LOAN_ID,
    MODEL_COLUMNS,
    MODEL_INPUT_SCHEMA,
    SCORE,
    SCORED_LOANS_SCHEMA,
    TRAIN,
    VAL,
)
from loanflow.sources.loan_files import LoanFiles, read_loans
from loanflow.sources.storage import DataRoot

NEW_SCORES = "new_loan_scores"
CONTRIBUTIONS = "contributions"
BACKTEST = "backtest"
CUTOFFS, VERDICTS = "cutoffs", "verdicts"


def deduplicate_loans(loans: DataFrame) -> DataFrame:
    """Select the model columns and drop exact duplicates, since a feed can redeliver a loan."""
    return loans.selectExpr(*MODEL_COLUMNS).distinct()


@dataclass(frozen=True)
class Scorer:
    """A fitted feature pipeline and the model trained on its output."""

    preparation: FeatureModel
    model: DefaultModel

    @classmethod
    def fit(
        cls, train: DataFrame, settings: BoostingSettings, seed: int = SEED
    ) -> "Scorer":
        """Fit the features and a calibrated model on a stored table of raw labelled loans."""
        preparation = FeaturePreparation().fit(train)
        prepared = preparation.transform(train)
        model = fit_calibrated_model(prepared, preparation.features, settings, seed)
        return cls(preparation, model)

    @classmethod
    def load(cls, root: DataRoot) -> "Scorer":
        """Load the current version under ``root``. Does not require the training table."""
        return cls.saved_in(current_version(root))

    @classmethod
    def saved_in(cls, root: DataRoot) -> "Scorer":
        """Load the artifacts that `save` or a training run wrote directly to ``root``."""
        return cls(
            FeatureModel.load(root.path(FEATURE_STATE)),
            DefaultModel.load(root.path(MODEL)),
        )

    def save(self, root: DataRoot) -> None:
        """Save the feature pipeline and the model under ``root``."""
        root.save(FEATURE_STATE, self.preparation)
        root.save(MODEL, self.model)

    def with_scores(self, loans: DataFrame) -> DataFrame:
        """Replace raw features with transformed ones and add ``raw_score`` and ``score``."""
        return self.model.with_both_scores(self.preparation.transform(loans))

    def score(self, loans: DataFrame) -> DataFrame:
        """Return each loan's ID, original credit score and default probability."""
        model_input = loans.select(*MODEL_COLUMNS, col(CREDIT_SCORE).alias("delivered"))
        scored = self.with_scores(model_input)
        return scored.select(LOAN_ID, col("delivered").alias(CREDIT_SCORE), SCORE)


def score_new_loans(
    root: DataRoot, new_loans: str, output: str = NEW_SCORES
) -> DataFrame:
    """Score a batch with the model saved under ``root``, then write and return the scores."""
    root.protect([new_loans, FEATURE_STATE, MODEL], [output])
    loans = deduplicate_loans(root.read(new_loans, MODEL_INPUT_SCHEMA))
    return root.write(output, Scorer.load(root).score(loans))


def explain_scores(root: DataRoot, dataset: DataFrame) -> DataFrame:
    """Write and return feature contributions to each labelled loan's log-odds; see `explain`."""
    scorer = Scorer.load(root)
    loans = materialize(scorer.preparation.transform(dataset))
    contributions = explain(
        scorer.model,
        loans,
        filter_split(loans, TRAIN),
        [LOAN_ID, SPLIT_FLAG, DEFAULTED],
    )
    key_columns = [LOAN_ID, "feature_name"]
    return root.write(
        CONTRIBUTIONS,
        contributions.select(*key_columns, *contributions.drop(*key_columns).columns),
    )


def backtest(root: DataRoot, new_files: LoanFiles) -> DataFrame:
    """Label and score out-of-time loans from raw or converted files, without retraining.

    Writes the labels, scores and ranking metrics per origination file under ``backtest``.
    Returns the scores joined with their file's metrics.
    """
    root.protect([new_files.origination, new_files.performance], [BACKTEST])
    scorer = Scorer.load(root)
    output = root.child(BACKTEST)
    labels = LabelTables(output).write(label_loans(new_files.reports(root.spark)))
    loans = read_loans(
        root.spark, new_files.origination, new_files.text, also=["file_name"]
    )
    scored = scorer.with_scores(
        attach_labels(loans.select(*MODEL_COLUMNS, "file_name"), labels)
    )
    scores = output.write(SCORES, scored.select(LOAN_ID, "file_name", DEFAULTED, SCORE))
    file_metrics = output.write(
        METRICS, ranking_metrics(scores, ["file_name"])
    ).selectExpr(
        "file_name", "auc AS file_auc", "average_precision AS file_average_precision"
    )
    scores_with_metrics = lookup_join(scores, file_metrics, ["file_name"])
    return scores_with_metrics.select(
        *scores.columns, "file_auc", "file_average_precision"
    )


def tune_thresholds(root: DataRoot, scores_path: str) -> DataFrame:
    """Write each model's best validation threshold and the resulting prediction for every loan.

    Returns the confusion matrix for each model and split.
    """
    root.protect([scores_path], [CUTOFFS, VERDICTS])
    scored = root.read(scores_path, SCORED_LOANS_SCHEMA)
    thresholds = root.write(CUTOFFS, find_best_thresholds(filter_split(scored, VAL)))
    predictions = root.write(VERDICTS, with_predictions(scored, thresholds))
    return confusion_matrix(predictions, [MODEL_NAME, SPLIT_FLAG, "threshold"])
