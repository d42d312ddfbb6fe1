"""Min-max scaling of scalar columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get

from loanflow.features.stage import SavedStage
from loanflow.functions.columns import nested_literal, name_at, quoted
from loanflow.operators.reshape import stack
from loanflow.operators.summary import moments


@dataclass(eq=False)
class MinMaxModel(Model, SavedStage):
    """Scales each column to ``(value - min) / (max - min)`` without clipping, preserving nulls.

    Columns that were constant or empty at fit time cannot be scaled and are dropped.
    """

    bounds: dict[str, list[float | None]]

    @property
    def scaled(self) -> list[str]:
        """The names of the columns with a non-zero range, in order."""
        return [name for name, (low, high) in self.bounds.items() if low != high]

    def to_rows(
        self, unscaled: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Unpivot to one row per input row and scaled column, with unscaled and scaled values."""
        ranges = nested_literal(
            [self.bounds[name] for name in self.scaled], "array<array<double>>"
        )
        low, high = (get(ranges, "column_no")[index] for index in (0, 1))
        return stack(unscaled, self.scaled, "double", passthrough_cols).select(
            *passthrough_cols,
            name_at(self.scaled, "column_no").alias("feature_name"),
            col("value").alias("unscaled_value"),
            ((col("value") - low) / (high - low)).alias("scaled_value"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def scale(name: str) -> Column:
            low, high = self.bounds[name]
            # Skip the arithmetic for the many 0/1 flags so generated code is small enough to compile.
            if (low, high) == (0, 1):
                return expr(f"double({quoted(name)})")
            return expr(f"({quoted(name)} - {low!r}D) / {high - low!r}D")

        scaled_cols = {name: scale(name) for name in self.scaled}
        return dataset.withColumns(scaled_cols).drop(
            *(self.bounds.keys() - scaled_cols.keys())
        )


@dataclass(eq=False)
class MinMaxScaler(Estimator, SavedStage):
    """Computes each column's finite minimum and maximum in one scan."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> MinMaxModel:
        stats = moments(dataset, self.columns)
        return MinMaxModel(
            {stat.column_name: [stat.min_value, stat.max_value] for stat in stats}
        )
