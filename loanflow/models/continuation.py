"""Continue training a fitted model, with early stopping on a validation set."""

from dataclasses import replace

from pyspark.sql import DataFrame

from loanflow.frames import create_small_df
from loanflow.models.boosting import BOOSTING_ROUND, BoostingSettings, DefaultModel
from loanflow.models.rounds import Booster
from loanflow.models.saved_trees import append_trees
from loanflow.models.stopping import PATIENCE, rounds_due, rounds_to_keep
from loanflow.models.training_set import WEIGHT, TrainingSet
from loanflow.operators.metrics import ranking_metrics
from loanflow.schemas import DEFAULTED

_CURVE_COLUMNS = (
    f"{BOOSTING_ROUND} int, reused boolean, n_loans bigint, n_defaults bigint, val_auc double,"
    " kept boolean"
)


def extend_model(
    model: DefaultModel,
    train_df: DataFrame,
    val_df: DataFrame,
    max_rounds: int = BoostingSettings.n_rounds,
    patience: int = PATIENCE,
) -> tuple[DefaultModel, DataFrame]:
    """Continue boosting ``model`` on ``train_df``, with its settings and existing trees unchanged.

    Training stops at ``max_rounds`` total rounds, or after ``patience`` consecutive rounds
    (including existing ones) without improving the best AUC on ``val_df``. Those rounds are not
    ``kept``. If ``val_df`` is missing a class, AUC is undefined and early stopping is disabled.

    Returns the calibrated model with the retained rounds, and the AUC after every round.
    """
    training_set = TrainingSet.of(train_df, model.features, bins=model.bins)
    booster = Booster.after(model, training_set, val_df)
    new_trees = []
    n_reused = booster.n_rounds
    aucs = _compute_round_aucs(model.staged_scores(val_df, [DEFAULTED]), 0, n_reused)
    while n_new_rounds := rounds_due(aucs, max_rounds, patience):
        rounds = booster.add_rounds(n_new_rounds)
        new_trees += rounds.trees
        aucs += _compute_round_aucs(rounds.ranked, len(aucs), n_new_rounds, WEIGHT)

    n_kept = rounds_to_keep(aucs, patience)
    spark = train_df.sparkSession
    trees = append_trees(spark, model.trees, new_trees, booster.eta, n_kept)
    extended_model = replace(
        model, settings=model.settings | {"n_rounds": n_kept}, trees=trees
    )
    counts = val_df.selectExpr(
        "count(*) n_loans", f"count_if({DEFAULTED} = 1) n_defaults"
    ).first()
    curve = (
        counts.asDict()
        | {BOOSTING_ROUND: round_no, "val_auc": auc}
        | {"reused": round_no <= n_reused, "kept": round_no <= n_kept}
        for round_no, auc in enumerate(aucs, 1)
    )
    return extended_model.calibrated(training_set), create_small_df(
        spark, curve, _CURVE_COLUMNS
    )


def _compute_round_aucs(
    scores_df: DataFrame,
    n_prior_rounds: int,
    n_rounds: int,
    weight_col: str | None = None,
) -> list[float | None]:
    metrics_df = ranking_metrics(scores_df, [BOOSTING_ROUND], weight=weight_col)
    auc_by_round = dict(metrics_df.select(BOOSTING_ROUND, "auc").collect())
    return [
        auc_by_round.get(n_prior_rounds + offset) for offset in range(1, n_rounds + 1)
    ]
