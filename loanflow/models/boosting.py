"""Loan default model: gradient-boosted trees with logistic loss (Friedman, 2001)."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from loanflow.features.stage import SavedStage
from loanflow.frames import create_small_df
from loanflow.functions.columns import column, name_at
from loanflow.models.binning import N_BINS, FEATURES_COL, FeatureBins
from loanflow.models.block_fit import BlockFit, Blocks
from loanflow.models.saved_trees import (
    LOG_ODDS_PER_MARGIN,
    Nodes,
    read_node_table,
    replace_trees,
)
from loanflow.models.training_set import WEIGHT, TrainingSet
from loanflow.operators.splits import SEED
from loanflow.schemas import SCORE

BOOSTING_ROUND = "boosting_round"
RAW_SCORE = "raw_score"
LOG_ODDS = "log_odds"
LEAVES = "_leaves"

# MLlib requires minWeightFractionPerNode to be strictly less than 0.5.
_MAX_LEAF_SHARE = math.nextafter(0.5, 0)

# Raw scores are aggregated into this many equal-width bins to bound the calibration input size.
_CALIBRATION_BINS = 8192

# Weight of the raw score in the calibrated score. Blending preserves the order of loans within an
# isotonic step, and therefore every ranking metric, and avoids scores of exactly 0 or 1.
_RAW_SHARE = 0.01


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters with XGBoost-style names. MLlib has no L1 or L2 penalty on leaf values."""

    eta: float = 0.1
    gamma: float = 0.05
    max_depth: int = 4
    min_child_weight: int = 7
    subsample: float = 1.0
    colsample_bytree: float = 0.6
    n_rounds: int = 100

    def min_leaf_loans(self, train: TrainingSet) -> int:
        """Convert ``min_child_weight`` (a Hessian sum) to loans, at about ``p * (1 - p)`` each."""
        hessian = max(train.mean_label * (1 - train.mean_label), 1 / train.n_rows)
        return math.ceil(self.min_child_weight / hessian)

    def tree_params(
        self, train: TrainingSet, n_loans: float, n_models: int = 1
    ) -> dict:
        """Return the MLlib tree parameters for ``n_models`` datasets of ``n_loans`` each.

        ``gamma`` is a reduction in total loss, whereas MLlib expects a gain per loan.
        """
        min_leaf_fraction = (self.min_leaf_loans(train) - 0.5) / (n_loans * n_models)
        return {
            "featuresCol": FEATURES_COL,
            "weightCol": WEIGHT,
            "maxBins": N_BINS,
            "maxDepth": self.max_depth,
            "minInfoGain": self.gamma / n_loans,
            "minWeightFractionPerNode": min(max(min_leaf_fraction, 0), _MAX_LEAF_SHARE),
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": str(float(self.colsample_bytree)),
        }


@dataclass(eq=False)
class DefaultModel(Model, SavedStage):
    """Adds a ``score`` column to loans that have the ``features`` columns.

    With a ``calibration``, the score is the probability of default. Without one, the ranking is the
    same but low risks are overestimated, as MLlib uses no prior and does not shrink its first tree.
    """

    bins: FeatureBins
    settings: dict
    seed: int
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel | None = None

    @property
    def features(self) -> list[str]:
        """The names of the model's input columns."""
        return self.bins.features

    def calibrated(self, train: TrainingSet) -> "DefaultModel":
        """Return a copy calibrated to the default rates in ``train`` by isotonic regression."""
        score_bins_df = (
            self.with_outputs(train.rows, RAW_SCORE)
            .groupBy(F.round(col(RAW_SCORE) * _CALIBRATION_BINS).alias("cell"))
            .agg(
                expr(f"(min({RAW_SCORE}) + max({RAW_SCORE})) / 2 AS {RAW_SCORE}"),
                expr(f"sum({WEIGHT} * {train.label}) / sum({WEIGHT}) AS label"),
                F.sum(WEIGHT).alias("n_rows"),
            )
        )
        rows = (row.asDict() for row in sorted(score_bins_df.collect()))
        isotonic = IsotonicRegression(
            featuresCol=RAW_SCORE, weightCol="n_rows", predictionCol=SCORE
        )
        fit_df = create_small_df(
            score_bins_df.sparkSession, rows, score_bins_df.schema
        ).coalesce(1)
        return replace(self, calibration=isotonic.fit(fit_df))

    def with_both_scores(self, loans: DataFrame) -> DataFrame:
        """Add both the uncalibrated ``raw_score`` and the final ``score``."""
        scored_df = self.with_outputs(self.bins.transform(loans), RAW_SCORE).drop(
            FEATURES_COL
        )
        if self.calibration is None:
            return scored_df.withColumn(SCORE, col(RAW_SCORE))
        blended_score = (1 - _RAW_SHARE) * col(SCORE) + _RAW_SHARE * col(RAW_SCORE)
        return self.calibration.transform(scored_df.drop(SCORE)).withColumn(
            SCORE, blended_score
        )

    def with_outputs(self, binned_df: DataFrame, *output_names: str) -> DataFrame:
        """Add any of ``raw_score``, ``log_odds`` and `LEAVES` (one per tree) to binned rows."""
        outputs = {
            RAW_SCORE: vector_to_array("probability")[1],
            LOG_ODDS: LOG_ODDS_PER_MARGIN * vector_to_array("rawPrediction")[1],
            LEAVES: vector_to_array(LEAVES).cast("array<int>"),
        }
        output_cols = (outputs[name].alias(name) for name in output_names)
        return self.trees.transform(binned_df).select(
            *map(column, binned_df.columns), *output_cols
        )

    def staged_scores(self, loans: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the uncalibrated ``score`` after each ``boosting_round``.

        A single pass finds each loan's leaves; its log-odds are the cumulative sum of their values.
        """
        nodes = Nodes.of(loans.sparkSession, self.trees)
        leaf_values = nodes.term[nodes.leaves]
        leaf_offsets = nodes.first_leaf

        def compute_cumulative_scores(leaves: pa.Array) -> pa.Array:
            leaf_indices = (
                leaves.flatten().to_numpy().reshape(-1, len(leaf_offsets))
                + leaf_offsets
            )
            scores = 1 / (1 + np.exp(-leaf_values[leaf_indices].cumsum(axis=1)))
            scores_by_loan = pa.FixedSizeListArray.from_arrays(
                scores.ravel(), len(leaf_offsets)
            )
            return scores_by_loan.cast(pa.list_(pa.float64()))

        scores = posexplode(
            arrow_udf(compute_cumulative_scores, "array<double>")(LEAVES)
        )
        return (
            self.with_outputs(self.bins.transform(loans), LEAVES)
            .select(*keep_cols, scores.alias("tree", SCORE))
            .selectExpr(*keep_cols, f"tree + 1 AS {BOOSTING_ROUND}", SCORE)
        )

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or 0 if it is unused."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_both_scores(dataset).drop(RAW_SCORE)


def fit_default_model(
    train: TrainingSet,
    settings: BoostingSettings = BoostingSettings(),
    seed: int = SEED,
) -> DefaultModel:
    """Fit all ``settings.n_rounds`` trees, without early stopping or calibration."""
    tree_params = settings.tree_params(train, train.n_rows)
    estimator = GBTClassifier(
        labelCol=train.label,
        leafCol=LEAVES,
        stepSize=settings.eta,
        maxIter=settings.n_rounds,
        seed=seed,
        **tree_params,
    )
    if not train.is_large:
        return DefaultModel(
            train.bins, asdict(settings), seed, estimator.fit(train.rows)
        )

    # Fit on one row so MLlib validates the parameters and creates a model to hold the trees.
    template_model = estimator.setMaxIter(1).fit(train.rows.limit(1))
    blocks = Blocks.of(train, [col(WEIGHT)])
    fit = BlockFit.of(blocks, train.n_rows, tree_params, settings.eta, seed)
    nodes, rates = zip(*(fit.add_round() for _ in range(settings.n_rounds)))
    fit.release()
    trees = replace_trees(
        train.rows.sparkSession, template_model, [*map(fit.described, nodes)], rates
    )
    return DefaultModel(train.bins, asdict(settings), seed, trees)


def fit_calibrated_model(
    loans: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    seed: int = SEED,
) -> DefaultModel:
    """Fit a model with `fit_default_model` and calibrate it on the same labelled loans."""
    train = TrainingSet.of(loans, features)
    return fit_default_model(train, settings, seed).calibrated(train)


def feature_importance(
    spark: SparkSession, model_path: str, features: Sequence[str]
) -> DataFrame:
    """Rank the features of a saved `DefaultModel` by descending mean split gain.

    A split's gain is the reduction in squared error on its tree's targets. Per-split gains are only
    available in the saved node table.
    """
    gains_df = (
        read_node_table(spark, f"{model_path}/trees")
        .filter("leftChild >= 0")
        .groupBy(name_at(features, "split.featureIndex").alias("feature_name"))
        .agg(
            expr("count(*) AS n_splits"),
            expr("avg(gain * impurityStats[0]) AS mean_gain"),
        )
    )
    sorted_df = gains_df.selectExpr(
        "sort_array(collect_list(struct(-mean_gain, *))) AS features"
    )
    return sorted_df.select(
        posexplode("features").alias("place", "feature")
    ).selectExpr(
        "place + 1 AS importance_rank",
        "feature.feature_name",
        "feature.n_splits",
        "feature.mean_gain",
    )
