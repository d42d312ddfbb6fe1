"""Helpers to inspect query plans and compare rows, ignoring order and floating-point error."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loanflow.sources.storage import DataRoot

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}

# Guards stdout redirection, since stdout is shared by all threads.
_STDOUT_LOCK = Lock()


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the Parquet tables in ``folder`` and return the dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def stored(df: DataFrame) -> DataFrame:
    """Round-trip ``df`` through Parquet, which does not support every schema."""
    return DataRoot.scratch(df.sparkSession, "result").write("rows", df)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        matches = got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
        assert matches, f"got {got}, expected {wanted}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    dtypes, rows = run_sql(folder, sql)
    assert df.dtypes == dtypes, f"got {df.dtypes}, expected {dtypes}"
    assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    sizes = df.checkpoint().groupBy(spark_partition_id()).count().toPandas()["count"]
    return sizes.max() / sizes.sum()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-14)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.7g}" for value in floats],
        [repr(value) for value in floats],
    )
