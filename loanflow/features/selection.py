"""Feature selection: drop columns that are mostly null, constant or correlated with earlier ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from loanflow.features.stage import SavedStage
from loanflow.frames import create_small_df
from loanflow.functions.columns import name_at
from loanflow.operators.correlation import pair_statistics

MAX_CORRELATION = 0.7

_VERDICT_SCHEMA = (
    "column_no int, column_name string, null_ratio double, std_value double, max_corr double,"
    " high_null boolean, zero_variance boolean, correlated boolean, dropped boolean"
)


@dataclass(eq=False)
class FeatureFilterModel(Model, SavedStage):
    """Drops columns that failed a check. ``verdicts`` holds per-column statistics, in order."""

    verdicts: list[dict]

    @property
    def dropped(self) -> list[str]:
        """The names of the columns that failed a check."""
        return [result["column_name"] for result in self.verdicts if result["dropped"]]

    @property
    def kept_bounds(self) -> dict[str, list[float | None]]:
        """The minimum and maximum of each selected column."""
        selected = (result for result in self.verdicts if not result["dropped"])
        return {
            result["column_name"]: [result["low"], result["high"]]
            for result in selected
        }

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the check results as a DataFrame with a one-based ``column_no``."""
        return create_small_df(spark, self.verdicts, _VERDICT_SCHEMA)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.dropped)


@dataclass(eq=False)
class FeatureFilter(Estimator, SavedStage):
    """Selects numeric columns using statistics of their finite values, computed in one scan.

    A column is dropped if its missing ratio is at least ``max_null_ratio``, its standard deviation
    is below ``min_std``, or its absolute correlation with any earlier column, even a dropped one,
    exceeds ``max_correlation``. Undefined statistics never fail a check. Set ``max_correlation``
    to None to disable the correlation check.
    """

    columns: Sequence[str]
    max_null_ratio: float = 0.7
    min_std: float = 1e-13
    max_correlation: float | None = MAX_CORRELATION

    def _fit(self, dataset: DataFrame) -> FeatureFilterModel:
        diagonal_filter = "FILTER (WHERE x_no = y_no)"
        column_stats = (
            pair_statistics(dataset, self.columns)
            .groupBy("y_no")
            .agg(
                expr(
                    f"max(try_divide(n_rows - n_pairs, n_rows)) {diagonal_filter} AS null_ratio"
                ),
                expr(f"max(std_x) {diagonal_filter} AS std_value"),
                expr(f"max(low_x) {diagonal_filter} AS low"),
                expr(f"max(high_x) {diagonal_filter} AS high"),
                expr("max(abs(correlation)) FILTER (WHERE x_no < y_no) AS max_corr"),
            )
        )
        checks = {
            "high_null": col("null_ratio") >= self.max_null_ratio,
            "zero_variance": col("std_value") < self.min_std,
            "correlated": col("max_corr") > lit(self.max_correlation),
        }
        id_cols = {
            "column_no": col("y_no") + 1,
            "column_name": name_at(self.columns, "y_no"),
        }
        results = (
            column_stats.withColumns(id_cols | checks)
            .fillna(False, list(checks))
            .withColumn("dropped", expr(" OR ".join(checks)))
            .drop("y_no")
        )
        sorted_results = sorted(results.collect(), key=lambda row: row.column_no)
        return FeatureFilterModel([row.asDict() for row in sorted_results])
