"""Expected loss: probability of default (PD) * loss given default (LGD) * loan amount."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanflow.frames import materialize
from loanflow.models.regression import LOSS_SHARE, ShareModel, fit_share_model
from loanflow.models.training_set import TrainingSet
from loanflow.operators.losses import AMOUNT, REALIZED_SHARE, with_realized_shares
from loanflow.operators.splits import filter_split
from loanflow.plans.score import Scorer
from loanflow.plans.versions import current_version
from loanflow.schemas import DEFAULTED, SPLIT_FLAG, LOAN_ID, SCORE, TRAIN
from loanflow.sources.storage import DataRoot

LOSS_MODEL = "loss_model"
EXPECTED_LOSSES = "expected_losses"


def expected_losses(
    root: DataRoot, dataset: DataFrame, reports: DataFrame
) -> DataFrame:
    """Fit an LGD model, then write and return the ``expected_loss`` of every labelled loan.

    The LGD model is fitted on the defaulted training loans, using the current model's features,
    and saved alongside that model. Predictions use only the reloaded models and origination data.
    """
    version = current_version(root)
    scorer = Scorer.saved_in(version)
    loans = materialize(with_realized_shares(dataset, reports))
    defaulted_df = scorer.preparation.transform(
        filter_split(loans, TRAIN).filter(col(DEFAULTED) == 1)
    )
    training_set = TrainingSet.of(
        materialize(defaulted_df), scorer.preparation.features, label=REALIZED_SHARE
    )
    loss_model = ShareModel.load(
        version.save(LOSS_MODEL, fit_share_model(training_set, LOSS_SHARE))
    )

    predictions_df = loss_model.transform(scorer.with_scores(loans))
    clipped_df = predictions_df.withColumn(
        LOSS_SHARE, expr(f"greatest(0D, least({LOSS_SHARE}, 1D))")
    )
    output_columns = (
        LOAN_ID,
        SPLIT_FLAG,
        DEFAULTED,
        AMOUNT,
        REALIZED_SHARE,
        SCORE,
        LOSS_SHARE,
    )
    expected_loss_expr = f"{SCORE} * {LOSS_SHARE} * {AMOUNT} AS expected_loss"
    return root.write(
        EXPECTED_LOSSES, clipped_df.selectExpr(*output_columns, expected_loss_expr)
    )
