"""Helpers for accessing tables stored as ``<folder>/<name>.parquet``."""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanflow import schemas
from loanflow.sources.loan_files import LoanFiles

_SCHEMAS = {
    "origination": schemas.ORIGINATION_SCHEMA,
    "performance": schemas.PERFORMANCE_SCHEMA,
    "performance_updates": schemas.PERFORMANCE_UPDATES_SCHEMA,
    "origination_lines": schemas.LINES_SCHEMA,
    "performance_lines": schemas.LINES_SCHEMA,
    "appraisal_lines": schemas.NUMBERED_LINES_SCHEMA,
    "new_loans": schemas.NEW_LOANS_SCHEMA,
    "scored_loans": schemas.SCORED_LOANS_SCHEMA,
}


def get_table_path(folder: str, name: str) -> str:
    """Return the absolute path or URI of a table."""
    return f"{folder if ':/' in folder else os.path.abspath(folder)}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(get_table_path(folder, name))


def get_typed_loan_files(folder: str) -> LoanFiles:
    """Return the `LoanFiles` for the typed origination and performance tables."""
    return LoanFiles(
        get_table_path(folder, "origination"), get_table_path(folder, "performance")
    )


def get_raw_loan_files(folder: str) -> LoanFiles:
    """Return the `LoanFiles` for the archived raw origination and performance lines."""
    paths = get_table_path(folder, "origination_lines"), get_table_path(
        folder, "performance_lines"
    )
    return LoanFiles(*paths, text=True)


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in a SQL template and join the results."""
    return separator.join(template.format(c=name) for name in names)
