"""Helpers for quoting and selecting columns and building literals from small Python values."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, get, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return expr(quoted(name))


def nested_literal(value: Sequence | dict, data_type: str) -> Column:
    """Build an array or map literal of any depth in one call, constant-folded during planning."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Return the element of ``names`` at the zero-based index in ``index_col``."""
    return get(nested_literal(list(names), "array<string>"), index_col)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns that have one of ``types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of integer, decimal and floating-point columns, in schema order."""
    return columns_of_type(df, NumericType)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of columns that can hold NaN and infinities, in schema order."""
    return columns_of_type(df, FloatType, DoubleType)
