"""Model maintenance: continued training, retraining on additional data, and rollback."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanflow.frames import materialize, materialize_columns
from loanflow.models.boosting import BoostingSettings
from loanflow.models.continuation import extend_model
from loanflow.models.stopping import PATIENCE
from loanflow.operators.combine import union_all
from loanflow.operators.labels import LABEL_INPUTS, extend_labels, label_loans
from loanflow.operators.metrics import ranking_metrics
from loanflow.operators.splits import DatasetSplit, build_modelling_table, filter_split
from loanflow.plans.labels import LabelTables
from loanflow.plans.score import Scorer, deduplicate_loans
from loanflow.plans.train import SCORES, VALIDATION_CURVE
from loanflow.plans.versions import (
    current_version,
    earlier_version,
    make_current,
    new_version,
)
from loanflow.schemas import (
    DEFAULTED,
    SPLIT_FLAG,
    LOAN_ID,
    MODEL_COLUMNS,
    MODEL_INPUT_SCHEMA,
    SCORE,
    TRAIN,
    VAL,
)
from loanflow.sources.loan_files import LoanFiles
from loanflow.sources.storage import DataRoot

CONTEST = "contest"
DECISION = "decision.json"
SCORE_CHANGES = "score_changes"


def save_and_score_version(
    version: DataRoot, scorer: Scorer, dataset: DataFrame
) -> DataFrame:
    """Save and reload ``scorer``, then write and return its scores for a modelling table."""
    scorer.save(version)
    scored = Scorer.saved_in(version).with_scores(dataset)
    return version.write(SCORES, scored.select(LOAN_ID, SPLIT_FLAG, DEFAULTED, SCORE))


def fit_version(
    root: DataRoot, dataset: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit features and a model with ``settings``, promote the version, and return its scores."""
    version = new_version(root)
    scores = save_and_score_version(
        version, Scorer.fit(filter_split(dataset, TRAIN), settings), dataset
    )
    make_current(root, version)
    return scores


def continue_training(
    root: DataRoot,
    dataset: DataFrame,
    max_rounds: int = BoostingSettings.n_rounds,
    patience: int = PATIENCE,
) -> DataFrame:
    """Add boosting rounds to the current model with `extend_model` and promote the result.

    ``dataset`` must be the model's original modelling table; a different training set is rejected.
    The previous version is left unchanged. Writes and returns the validation AUC for each round.
    """
    base_version = current_version(root)
    if _compute_train_checksum(base_version.read(SCORES)) != _compute_train_checksum(
        dataset
    ):
        raise ValueError(
            f"the model in {base_version.location} was fitted on other train loans"
        )
    scorer = Scorer.saved_in(base_version)
    loans = materialize(
        scorer.preparation.transform(dataset.filter(col(SPLIT_FLAG).isin(TRAIN, VAL)))
    )
    model, curve = extend_model(
        scorer.model,
        filter_split(loans, TRAIN),
        filter_split(loans, VAL),
        max_rounds,
        patience,
    )
    version = new_version(root)
    save_and_score_version(version, Scorer(scorer.preparation, model), dataset)
    curve = version.write(VALIDATION_CURVE, curve)
    make_current(root, version)
    return curve


def retrain_and_promote(
    root: DataRoot,
    book: LoanFiles,
    new_files: LoanFiles,
    split: DatasetSplit = DatasetSplit(),
    book_labels: DataFrame | None = None,
) -> DataFrame:
    """Retrain with the current settings on ``book`` plus ``new_files``, and promote if better.

    Loans in ``new_files`` are upserted into ``book`` by loan ID; all reports from both are used.
    Champion and challenger, each with its own features, score the validation and test loans that
    neither was trained on. The challenger is ``promoted`` only if its validation AUC is strictly
    higher.

    Promoted or not, the new version stores the labels, both AUCs, the decision and the returned
    scores. If ``book_labels`` (stored `label_loans` output for all reports in ``book``) is given,
    only loans with new reports are relabelled.
    """
    champion_version = current_version(root)
    challenger_version = new_version(root)
    champion = Scorer.saved_in(champion_version)
    dataset = _build_combined_dataset(
        challenger_version, book, new_files, split, book_labels
    )
    train = filter_split(dataset, TRAIN)
    settings = BoostingSettings(**champion.model.settings)
    new_scores = save_and_score_version(
        challenger_version, Scorer.fit(train, settings, champion.model.seed), dataset
    )

    champion_train = filter_split(champion_version.read(SCORES), TRAIN)
    holdout = dataset.filter(col(SPLIT_FLAG) != TRAIN).join(
        champion_train, LOAN_ID, "left_anti"
    )
    comparison = challenger_version.write(
        CONTEST,
        champion.with_scores(holdout)
        .select(LOAN_ID, SPLIT_FLAG, DEFAULTED, col(SCORE).alias("old_score"))
        .join(new_scores.select(LOAN_ID, col(SCORE).alias("new_score")), LOAN_ID),
    )
    old_auc, new_auc = _compute_validation_aucs(comparison)
    promoted = old_auc is not None and new_auc > old_auc
    n_train = train.count()
    decision = {"old_val_auc": old_auc, "new_val_auc": new_auc, "promoted": promoted}
    challenger_version.write_json(
        DECISION,
        decision | {"against": champion_version.location, "later": asdict(new_files)},
    )
    if promoted:
        make_current(root, challenger_version)
    return comparison.selectExpr(
        LOAN_ID,
        SPLIT_FLAG,
        DEFAULTED,
        f"{n_train}L AS n_train",
        "old_score",
        "new_score",
    ).withColumn("promoted", lit(promoted))


def roll_back(root: DataRoot, new_loans: str) -> DataFrame:
    """Roll back to the previous model version, keeping the withdrawn version's directory.

    Writes and returns one row per loan in ``new_loans`` with its ``withdrawn_score``, the restored
    model's ``score`` and the ``score_change``. The previous version becomes current only after it
    has scored every loan, so an interruption or a corrupt version leaves the current one in place.
    """
    root.protect([new_loans], [SCORE_CHANGES])
    previous_version = earlier_version(root)
    restored = Scorer.saved_in(previous_version)
    withdrawn = Scorer.load(root)
    loans = materialize(deduplicate_loans(root.read(new_loans, MODEL_INPUT_SCHEMA)))
    withdrawn_scores = withdrawn.score(loans).withColumnRenamed(
        SCORE, "withdrawn_score"
    )
    comparison = withdrawn_scores.join(
        restored.score(loans).select(LOAN_ID, SCORE), LOAN_ID
    )
    score_change = col(SCORE) - col("withdrawn_score")
    changes = root.write(
        SCORE_CHANGES, comparison.withColumn("score_change", score_change)
    )
    make_current(root, previous_version, withdraw=True)
    return changes


def _build_combined_dataset(
    version: DataRoot,
    book: LoanFiles,
    new_files: LoanFiles,
    split: DatasetSplit,
    book_labels: DataFrame | None,
) -> DataFrame:
    spark = version.spark
    existing_loans, new_loans = (
        files.loans(spark).select(*MODEL_COLUMNS) for files in (book, new_files)
    )
    loans = materialize_columns(
        union_all(existing_loans.join(new_loans, LOAN_ID, "left_anti"), new_loans)
    )
    reports = [files.reports(spark, LABEL_INPUTS) for files in (book, new_files)]
    if book_labels is None:
        labels = label_loans(union_all(*reports))
    else:
        labels = extend_labels(book_labels, *reports)
    return build_modelling_table(loans, LabelTables(version).write(labels), split)


def _compute_validation_aucs(comparison: DataFrame) -> list[float | None]:
    score_columns = ["old_score", "new_score"]
    scores = filter_split(comparison, VAL).unpivot(
        DEFAULTED, score_columns, "model", SCORE
    )
    aucs = dict(ranking_metrics(scores, ["model"]).select("model", "auc").collect())
    return [aucs.get(name) for name in score_columns]


def _compute_train_checksum(loans: DataFrame) -> tuple:
    return (
        filter_split(loans, TRAIN)
        .selectExpr("count(*)", f"bit_xor(xxhash64({LOAN_ID}))")
        .first()
    )
