"""One-hot encoding with named indicators, fixed at fit time so all batches share one layout."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    lower,
    struct,
    upper,
    when,
)

from loanflow.features.dictionary import LevelDictionary, compute_level_sizes
from loanflow.features.stage import SavedStage
from loanflow.frames import materialize, create_small_df
from loanflow.functions.columns import column, nested_literal, quoted
from loanflow.operators.levels import LEVEL_KEY, stack_levels
from loanflow.operators.ranking import with_group_rank
from loanflow.schemas import CATEGORICAL_FEATURES

NUMBER, NAME = "indicator_no", "indicator_name"
POSITION = "position"
TABLE_COLUMN = "table_column"


@dataclass(eq=False)
class OneHotModel(Model, SavedStage):
    """Adds ``<column>_indicator_no`` and ``<column>_indicator_name`` for the active indicator.

    Both are null if no indicator is active, e.g. for an unseen level. This output and `to_sparse`
    have a fixed column count at any cardinality; `to_columns` adds one column per indicator.
    """

    dictionary: LevelDictionary
    n_levels: dict[str, int]
    separator: str
    null_indicator: bool

    def n_indicators(self, name: str) -> int:
        """Return the number of indicators for a column."""
        return self.n_levels[name] + self.null_indicator

    def indicators(self) -> DataFrame:
        """Return each indicator's ``column_name``, ``indicator_no`` and exact ``indicator_name``.

        ``position`` is the zero-based index across all columns' indicators. ``table_column`` is a
        unique column name, with ``#<position>`` appended where it would be ambiguous: Spark treats
        ``c__B`` and ``c__b`` as the same name, and a 'nan' level collides with the null indicator.
        """
        levels = self.dictionary.levels
        null_indicators = [
            {"column_name": name, NUMBER: null_index, NAME: self._null_name(name)}
            for name, null_index in self.n_levels.items()
            if self.null_indicator
        ]
        schema = f"column_name string, {NUMBER} int, {NAME} string"
        layout = create_small_df(
            levels.sparkSession, null_indicators, schema
        ).unionByName(levels.drop("level_value"))
        offset = nested_literal(self._first_positions(), "map<string, bigint>")[
            col("column_name")
        ]
        name_count = count("*").over(Window.partitionBy(lower(upper(NAME))))
        is_ambiguous = (name_count > 1) | col(NAME).rlike("#[0-9]+$")
        unique_name = when(is_ambiguous, concat_ws("#", NAME, POSITION)).otherwise(
            col(NAME)
        )
        return layout.withColumn(POSITION, offset + col(NUMBER)).withColumn(
            TABLE_COLUMN, unique_name
        )

    def to_sparse(self, dataset: DataFrame) -> DataFrame:
        """Replace the encoded columns with a single sparse binary vector.

        ``n_indicators`` is the vector size; ``positions`` lists the active indices, ascending.
        """
        positions = (
            column(f"{name}_{NUMBER}").cast("bigint") + offset
            for name, offset in self._first_positions().items()
        )
        return self.transform(dataset).select(
            *(column(name) for name in dataset.columns if name not in self.n_levels),
            lit(sum(map(self.n_indicators, self.n_levels)))
            .cast("bigint")
            .alias("n_indicators"),
            array_compact(array(*positions)).alias("positions"),
        )

    def to_columns(self, dataset: DataFrame, keep_inputs: bool = False) -> DataFrame:
        """Replace the encoded columns with one binary ``table_column`` per indicator.

        Query planning gets very slow beyond a few thousand columns; `to_sparse` avoids this.
        """
        layout = sorted(self.indicators().collect(), key=lambda row: row[POSITION])
        return self.transform(dataset).selectExpr(
            *(
                quoted(name)
                for name in dataset.columns
                if keep_inputs or name not in self.n_levels
            ),
            *(
                f"int({quoted(f'{row.column_name}_{NUMBER}')} <=> {row[NUMBER]})"
                f" AS {quoted(row[TABLE_COLUMN])}"
                for row in layout
            ),
        )

    def to_rows(self, encoded: DataFrame, key: str) -> DataFrame:
        """Unpivot a transformed DataFrame to one row per ``key`` and encoded column."""
        indicator_structs = [
            struct(
                lit(name).alias("column_name"),
                column(f"{name}_{NAME}").alias(NAME),
                column(f"{name}_{NUMBER}").alias(NUMBER),
                lit(self.n_indicators(name)).alias("n_indicators"),
            )
            for name in self.n_levels
        ]
        return encoded.select(key, inline(array(*indicator_structs)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = self.dictionary.transform(dataset)
        if not self.null_indicator:
            return encoded
        return encoded.withColumns(
            {
                output_col: when(column(name).isNull(), value).otherwise(
                    column(output_col)
                )
                for name, null_index in self.n_levels.items()
                for output_col, value in (
                    (f"{name}_{NUMBER}", null_index),
                    (f"{name}_{NAME}", self._null_name(name)),
                )
            }
        )

    def _first_positions(self) -> dict[str, int]:
        widths = map(self.n_indicators, self.n_levels)
        return dict(zip(self.n_levels, accumulate(widths, initial=0)))

    def _null_name(self, name: str) -> str:
        return f"{name}{self.separator}nan"


@dataclass(eq=False)
class OneHotEncoder(Estimator, SavedStage):
    """Fits a ``<column>__<level>`` indicator per level in code point order, then ``<column>__nan``.

    ``drop_first`` drops each column's first fitted level, regardless of the levels in later batches.
    """

    columns: Sequence[str] = CATEGORICAL_FEATURES
    separator: str = "__"
    null_indicator: bool = True
    drop_first: bool = False

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        distinct_levels = materialize(stack_levels(dataset, self.columns).distinct())
        indexed = with_group_rank(
            distinct_levels, ["level_value"], ["column_name"], NUMBER
        ).select(
            *LEVEL_KEY,
            expr(f"int({NUMBER} - {1 + self.drop_first}) AS {NUMBER}"),
            concat_ws(self.separator, *LEVEL_KEY).alias(NAME),
        )
        levels = materialize(indexed.filter(f"{NUMBER} >= 0"))
        n_levels, n_bytes = compute_level_sizes(levels, self.columns)
        null_defaults = dict.fromkeys(self.columns)
        dictionary = LevelDictionary(
            levels, {NUMBER: null_defaults, NAME: null_defaults}, n_bytes
        )
        return OneHotModel(dictionary, n_levels, self.separator, self.null_indicator)
