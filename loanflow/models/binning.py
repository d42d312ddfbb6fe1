"""Bin features once so that every fit on a training set uses the same candidate splits."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from loanflow.features.stage import SavedStage
from loanflow.functions.columns import column
from loanflow.schemas import LOAN_ID

FEATURES_COL = "_features"
N_BINS = 64

# Bin edges use about this many loans, sampled by id hash, to bound what the driver collects.
_BINNING_SAMPLE_SIZE = 50_000


@dataclass(eq=False)
class FeatureBins(Transformer, SavedStage):
    """Assembles ``features`` into a vector column, bucketizing those that have ``edges``.

    Bins include their lower edge. Features with at most `N_BINS` distinct values are not binned.
    """

    features: list[str]
    edges: dict[str, list[float]]

    @classmethod
    def of(
        cls, loans: DataFrame, features: Sequence[str], n_loans: int
    ) -> "FeatureBins":
        """Fit roughly equal-frequency bins to the ``n_loans`` loans, independent of row order."""
        is_sampled = pmod(
            F.hash(LOAN_ID), lit(1 << 31)
        ) < _BINNING_SAMPLE_SIZE / n_loans * (1 << 31)
        sample = loans.filter(is_sampled).select(
            *(column(name).cast("double") for name in features)
        )
        values = dict(
            zip(features, (col.to_numpy() for col in sample.toArrow().columns))
        )
        high_cardinality = (
            name for name in features if len(np.unique(values[name])) > N_BINS
        )
        return cls(
            list(features),
            {name: _compute_bin_edges(values[name]) for name in high_cardinality},
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_cols = {name: f"_bin_{i}" for i, name in enumerate(self.edges)}
        if bin_cols:
            splits = [[-np.inf, *edges, np.inf] for edges in self.edges.values()]
            dataset = Bucketizer(
                splitsArray=splits,
                inputCols=list(bin_cols),
                outputCols=list(bin_cols.values()),
            ).transform(dataset)
        input_cols = [bin_cols.get(name, name) for name in self.features]
        assembled = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL
        ).transform(dataset)
        return assembled.drop(*bin_cols.values())


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Compute quantile bin edges. A value that spans several quantiles gets its own bin."""
    quantiles = np.quantile(values, np.arange(1, N_BINS) / N_BINS, method="lower")
    frequent_values = quantiles[1:][quantiles[1:] == quantiles[:-1]]
    return np.union1d(quantiles, np.nextafter(frequent_values, np.inf)).tolist()
