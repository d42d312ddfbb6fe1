"""Ordinal and target encoders for categorical columns. Each fits all its columns in one scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, struct

from loanflow.features.dictionary import LevelDictionary, compute_level_sizes
from loanflow.features.stage import SavedStage
from loanflow.frames import materialize
from loanflow.operators.levels import LEVEL_KEY, level_counts, stack_levels
from loanflow.operators.ranking import top_n_per_key, with_group_rank
from loanflow.schemas import CATEGORICAL_FEATURES, DEFAULTED, TIME_ORDER

ORDINAL, TARGET = "ord_enc", "enc"


@dataclass(eq=False)
class OrdinalEncoder(Estimator, SavedStage):
    """Encodes each level as its zero-based frequency rank in ``<column>_ord_enc``.

    Ties are broken by code point order. Null and unseen values map to the column's level count.
    """

    columns: Sequence[str] = CATEGORICAL_FEATURES
    rare_first: bool = False

    def _fit(self, dataset: DataFrame) -> LevelDictionary:
        return self.number_levels(level_counts(dataset, self.columns))

    def number_levels(
        self, counts: DataFrame, **other_fallbacks: dict
    ) -> LevelDictionary:
        """Fit on precomputed level counts (``n_loans``), preserving their other encodings."""
        counts = materialize(counts)
        n_levels, n_bytes = compute_level_sizes(counts, self.columns)
        order_by = [
            col("n_loans") if self.rare_first else -col("n_loans"),
            "level_value",
        ]
        ranked = with_group_rank(
            counts, order_by, ["column_name"], ORDINAL, sum(n_levels.values())
        )
        levels = materialize(
            ranked.selectExpr(
                *LEVEL_KEY, f"int({ORDINAL} - 1) AS {ORDINAL}", *other_fallbacks
            )
        )
        return LevelDictionary(levels, {ORDINAL: n_levels, **other_fallbacks}, n_bytes)


@dataclass(eq=False)
class TargetEncoder(Estimator, SavedStage):
    """Encodes each level as its mean label, smoothed towards a prior, in ``<column>_enc``.

    The prior defaults to the global label mean and has a weight of ``smoothing`` rows. Null and
    unseen values map to the prior. If ``early_stop`` is set, only each level's first ``early_stop``
    rows by ``order`` are used. ``drop_last`` excludes the last row used, which prevents target
    leakage from single-loan levels. ``with_ordinal`` also fits `OrdinalEncoder` in the same scan.
    """

    columns: Sequence[str] = CATEGORICAL_FEATURES
    label: str = DEFAULTED
    order: Sequence[str] = TIME_ORDER
    smoothing: float = 1.0
    prior: float | None = None
    early_stop: int | None = None
    drop_last: bool = True
    with_ordinal: bool = False

    def _fit(self, dataset: DataFrame) -> LevelDictionary:
        prior = self._prior(dataset)
        rates = self._rates(dataset, prior)
        fallbacks = {TARGET: dict.fromkeys(self.columns, prior)}
        if self.with_ordinal:
            counts = rates.select(*LEVEL_KEY, "n_loans", TARGET)
            return OrdinalEncoder(self.columns).number_levels(counts, **fallbacks)
        levels = materialize(rates.select(*LEVEL_KEY, TARGET))
        _, n_bytes = compute_level_sizes(levels, self.columns)
        return LevelDictionary(levels, fallbacks, n_bytes)

    def level_rates(self, dataset: DataFrame) -> DataFrame:
        """Return each level's counts, prior, ``enc`` and ``enc_all`` (encoded from all its rows)."""
        return self._rates(dataset, self._prior(dataset))

    def _prior(self, dataset: DataFrame) -> float | None:
        return (
            dataset.agg(avg(self.label)).first()[0]
            if self.prior is None
            else self.prior
        )

    def _rates(self, dataset: DataFrame, prior: float | None) -> DataFrame:
        extra_cols = [
            col(self.label).alias("label"),
            struct(*self.order).alias("position"),
        ]
        unpivoted = stack_levels(dataset, self.columns, extra_cols).filter(
            "label IS NOT NULL"
        )
        total_aggs = [expr("count(*) AS n_loans"), expr("sum(label) AS sum_all")]
        n_excluded, excluded_label = (
            (1, "max_by(label, position)") if self.drop_last else (0, 0)
        )
        encoding_aggs = [
            expr(f"count(*) - {n_excluded} AS n_used"),
            expr(f"sum(label) - {excluded_label} AS sum_used"),
        ]
        if self.early_stop:
            earliest = top_n_per_key(
                unpivoted, LEVEL_KEY, ["position"], self.early_stop
            )
            stats = unpivoted.groupBy(*LEVEL_KEY).agg(*total_aggs)
            stats = stats.join(
                earliest.groupBy(*LEVEL_KEY).agg(*encoding_aggs), list(LEVEL_KEY)
            )
        else:
            stats = unpivoted.groupBy(*LEVEL_KEY).agg(*total_aggs, *encoding_aggs)

        def smoothed_mean_sql(total: str, n: str) -> str:
            weight = f"double({self.smoothing})"
            return f"if({n} = 0, prior_rate, ({total} + {weight} * prior_rate) / ({n} + {weight}))"

        return stats.withColumn("prior_rate", lit(prior).cast("double")).selectExpr(
            *LEVEL_KEY,
            "n_loans",
            "n_used",
            "prior_rate",
            f"{smoothed_mean_sql('sum_used', 'n_used')} AS {TARGET}",
            f"{smoothed_mean_sql('sum_all', 'n_loans')} AS enc_all",
        )
