"""Prepare labelled loans as input for MLlib's tree learners."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, xxhash64

from loanflow.frames import materialize
from loanflow.models.binning import FEATURES_COL, FeatureBins
from loanflow.operators.splits import FOLD, SEED, stratified_folds
from loanflow.schemas import DEFAULTED, LOAN_ID, NON_FEATURE_COLUMNS
from loanflow.session import Result

# Number of loans a row represents, in total and per fold.
WEIGHT, FOLD_WEIGHTS = "_weight", "_fold_weights"

# Loans with the same label and bins are aggregated into up to this many rows rather than one.
# Subsampling selects whole rows, so this keeps large groups proportionally sampled. It also
# avoids hot keys.
_N_HASH_BUCKETS = 256

# Partition size grows with the square root of the row count, between these bounds.
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Binned, weighted feature vectors with their label, shared by all folds, trials and fits.

    ``n_rows`` counts the loans. ``digest`` changes with any loan, label, feature value or fold.
    """

    rows: DataFrame
    bins: FeatureBins
    label: str
    n_rows: int
    mean_label: float
    n_partitions: int
    n_folds: int
    digest: int
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        loans: DataFrame,
        features: Sequence[str],
        label: str = DEFAULTED,
        n_folds: int = 0,
        seed: int = SEED,
        bins: FeatureBins | None = None,
    ) -> "TrainingSet":
        """Build a training set from labelled loans, with stratified folds if ``n_folds`` is set.

        Loans with the same label and bins are aggregated into weighted rows. To continue training
        an existing model, pass its ``bins``.

        MLlib samples and pairs rows by position, so they are sorted and checkpointed in a layout
        that depends only on the data. This makes fits reproducible across clusters and session
        settings, even when partitions are reread after an executor is lost.
        """
        leaked_cols = sorted({*features} & {label, *NON_FEATURE_COLUMNS})
        if leaked_cols:
            raise ValueError(
                f"identifiers and labels cannot be features: {leaked_cols}"
            )
        labelled_df = loans.filter(col(label).isNotNull()).select(
            LOAN_ID, label, *features
        )
        n_rows, mean_label, digest = labelled_df.selectExpr(
            "count(*)", f"avg({label})", f"bit_xor(xxhash64({n_folds}, {seed}, *))"
        ).first()
        if not n_rows or not features:
            raise ValueError(
                f"cannot fit on {n_rows} labelled loans and {len(features)} features"
            )

        bins = bins or FeatureBins.of(labelled_df, features, n_rows)
        if n_folds:
            labelled_df = stratified_folds(labelled_df, n_folds, seed, label)
        n_partitions = _choose_partition_count(n_rows)
        weighted_df = materialize(
            _aggregate_duplicate_rows(
                bins.transform(labelled_df), label, n_folds, n_partitions
            )
        )
        return cls(
            weighted_df, bins, label, n_rows, mean_label, n_partitions, n_folds, digest
        )

    @property
    def features(self) -> list[str]:
        """Feature names in vector order."""
        return self.bins.features

    @property
    def is_large(self) -> bool:
        """Whether there are multiple partitions, which justifies block boosting's setup cost."""
        return self.n_partitions > 1

    def once(self, compute: Callable[["TrainingSet"], Result]) -> Result:
        """Return ``compute(self)``, cached on first use and shared by all trials."""
        with self._lock:
            if compute not in self._derived:
                self._derived[compute] = compute(self)
            return self._derived[compute]


def _aggregate_duplicate_rows(
    binned_df: DataFrame, label: str, n_folds: int, n_partitions: int
) -> DataFrame:
    keys = ["_lot", FEATURES_COL, label]
    bucket = pmod(xxhash64(LOAN_ID), lit(_N_HASH_BUCKETS))
    fold_counts = array(*(count_if(col(FOLD) == fold_no) for fold_no in range(n_folds)))
    return (
        binned_df.withColumns(
            {"_lot": bucket, FEATURES_COL: vector_to_array(col(FEATURES_COL))}
        )
        .repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(
            count("*").alias(WEIGHT),
            fold_counts.cast("array<bigint>").alias(FOLD_WEIGHTS),
        )
        .sortWithinPartitions(*keys)
        .select(
            array_to_vector(col(FEATURES_COL)).alias(FEATURES_COL),
            label,
            WEIGHT,
            FOLD_WEIGHTS,
        )
    )


def _choose_partition_count(n_rows: int) -> int:
    """Choose the number of partitions for ``n_rows`` rows.

    Each tree level runs a Spark job, so small datasets get few tasks and large ones get big tasks.
    """
    return math.ceil(
        max(math.sqrt(n_rows / _MIN_PARTITION_ROWS), n_rows / _MAX_PARTITION_ROWS)
    )
