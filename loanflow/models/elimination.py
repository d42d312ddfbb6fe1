"""Recursive feature elimination to find a small feature set that still ranks defaults well."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanflow.frames import create_small_df
from loanflow.models.boosting import BoostingSettings, fit_default_model
from loanflow.models.training_set import TrainingSet
from loanflow.operators.combine import union_all
from loanflow.operators.metrics import ranking_metrics
from loanflow.schemas import DEFAULTED, SCORE

_STEP_COLUMNS = (
    "step_no int, n_features int, feature_name string, importance_rank int, gain_share double,"
    " eliminated boolean"
)


def eliminate_features(
    train_df: DataFrame,
    val_df: DataFrame,
    features: Sequence[str],
    min_features: int = 5,
    drop_share: float = 0.5,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Repeatedly drop the least important ``drop_share`` of features and refit, down to a minimum.

    Returns one row per step and remaining feature, with its fraction of the total split gain,
    whether it is ``eliminated`` after that step, and the step's ``val_auc``. Features are selected
    using ``train_df`` only; ``val_df`` measures the effect on AUC.
    """
    if min_features < 1 or not 0 < drop_share <= 1:
        raise ValueError(
            "need min_features of at least 1 and a drop_share above 0 and up to 1"
        )
    remaining, rows, val_scores = list(features), [], []
    while True:
        step_no = len(val_scores) + 1
        model = fit_default_model(TrainingSet.of(train_df, remaining), settings)
        scored_df = model.transform(val_df)
        val_scores.append(
            scored_df.select(lit(step_no).alias("step_no"), DEFAULTED, SCORE)
        )

        importances = model.gain_shares()
        ranked_features = sorted(remaining, key=importances.get, reverse=True)
        n_kept = max(min_features, math.floor(len(remaining) * (1 - drop_share)))
        rows += [
            {
                "step_no": step_no,
                "n_features": len(remaining),
                "feature_name": name,
                "importance_rank": rank,
                "gain_share": importances[name],
                "eliminated": rank > n_kept,
            }
            for rank, name in enumerate(ranked_features, 1)
        ]
        if n_kept >= len(remaining):
            break
        remaining = [name for name in remaining if name in ranked_features[:n_kept]]

    aucs = ranking_metrics(union_all(*val_scores), ["step_no"]).selectExpr(
        "step_no", "auc val_auc"
    )
    return create_small_df(train_df.sparkSession, rows, _STEP_COLUMNS).join(
        aucs, "step_no", "left"
    )
