"""Fitted categorical encodings, stored as a DataFrame because lender cardinality is unbounded."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.types import StructType

from loanflow.features.stage import SavedStage
from loanflow.functions.columns import nested_literal, quoted
from loanflow.operators.combine import lookup_join, estimate_row_bytes
from loanflow.operators.levels import LEVEL_KEY

# Inline a column's dictionary as a map literal up to this size (a few dozen levels) to skip a join.
MAX_INLINE_BYTES = 4096

_LEVEL_COL = "_level"


def compute_level_sizes(levels: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Return each column's level count and the estimated size of its levels in a join, in bytes."""
    sizes = (
        levels.groupBy("column_name")
        .agg(count("*"), F.sum(estimate_row_bytes(levels)))
        .collect()
    )
    zeros = dict.fromkeys(columns, 0)
    return zeros | {name: n for name, n, _ in sizes}, zeros | {
        name: n for name, _, n in sizes
    }


@dataclass(eq=False)
class LevelDictionary(Model, SavedStage):
    """Adds ``<column>_<encoding>`` for each fitted column and encoding.

    ``levels`` has one row per ``column_name`` and ``level_value``, and one column per encoding.
    Null and unseen values map to ``fallbacks[encoding][column]``. The size of each column's levels,
    ``n_bytes``, determines the lookup strategy: map literal, broadcast join or salted shuffle join.
    """

    levels: DataFrame
    fallbacks: dict[str, dict[str, float | None]]
    n_bytes: dict[str, int]
    _literals: dict[str, Column] | None = field(default=None, init=False, repr=False)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entry_cols = {
            name: f"_entry_{index}" for index, name in enumerate(self.n_bytes)
        }
        literals = self._inline_dictionaries()
        enriched = dataset.withColumns(
            {
                entry_cols[name]: literal[_level(name)]
                for name, literal in literals.items()
            }
        )
        for name in (name for name in self.n_bytes if name not in literals):
            lookup = self.levels.filter(col("column_name") == name).select(
                col("level_value").alias(_LEVEL_COL),
                struct(*self.fallbacks).alias(entry_cols[name]),
            )
            keyed, unjoined = (
                df.withColumn(_LEVEL_COL, _level(name)) for df in (enriched, dataset)
            )
            enriched = lookup_join(
                keyed, lookup, [_LEVEL_COL], "left", self.n_bytes[name], unjoined
            )

        dtypes = dict(self.levels.dtypes)
        encoding_exprs = [
            f"coalesce({entry_cols[name]}.{encoding}, {_numeric_literal_sql(fallback, dtypes[encoding])})"
            f" AS {quoted(f'{name}_{encoding}')}"
            for encoding, column_fallbacks in self.fallbacks.items()
            for name, fallback in column_fallbacks.items()
        ]
        return enriched.selectExpr(*map(quoted, dataset.columns), *encoding_exprs)

    def _inline_dictionaries(self) -> dict[str, Column]:
        if self._literals is None:
            mappings = {
                name: {}
                for name, size in self.n_bytes.items()
                if size <= MAX_INLINE_BYTES
            }
            inline_levels = self.levels.filter(col("column_name").isin(*mappings))
            for name, level, *codes in inline_levels.select(
                *LEVEL_KEY, *self.fallbacks
            ).collect():
                mappings[name][level] = dict(zip(self.fallbacks, codes))
            entry_schema = StructType(
                [self.levels.schema[encoding] for encoding in self.fallbacks]
            )
            map_type = f"map<string, {entry_schema.simpleString()}>"
            self._literals = {
                name: nested_literal(entries, map_type)
                for name, entries in mappings.items()
            }
        return self._literals


def _level(name: str) -> Column:
    return expr(f"string({quoted(name)})")


def _numeric_literal_sql(value: float | None, type_name: str) -> str:
    return "NULL" if value is None else f"CAST('{value}' AS {type_name})"
