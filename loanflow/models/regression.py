"""Regression models for fractional targets: loan progress before default and loss given default."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from loanflow.features.stage import SavedStage
from loanflow.models.binning import N_BINS, FEATURES_COL, FeatureBins
from loanflow.models.training_set import WEIGHT, TrainingSet
from loanflow.operators.splits import SEED

PREDICTED_PROGRESS = "predicted_progress"
LOSS_SHARE = "loss_share"


@dataclass(eq=False)
class ShareModel(Model, SavedStage):
    """Adds a prediction column to loans that have the feature columns required by ``bins``."""

    bins: FeatureBins
    trees: RandomForestRegressionModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.trees.transform(self.bins.transform(dataset)).drop(FEATURES_COL)


def fit_share_model(
    train: TrainingSet,
    prediction_col: str,
    n_trees: int = 30,
    max_depth: int = 5,
    min_leaf_fraction: float = 0.03,
    seed: int = SEED,
) -> ShareModel:
    """Fit a random forest in which every leaf holds at least ``min_leaf_fraction`` of the loans.

    The label is noisy and later loans fall outside the training period, so an average of shallow
    trees, which never extrapolates, is a good fit. All trees are trained in the same few passes.
    """
    estimator = RandomForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=train.label,
        weightCol=WEIGHT,
        predictionCol=prediction_col,
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=N_BINS,
        minWeightFractionPerNode=min_leaf_fraction,
        bootstrap=False,
        seed=seed,
    )
    return ShareModel(train.bins, estimator.fit(train.rows))
