"""Running statistics over a stream of monthly reports, by reporting year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from loanflow.functions.columns import nested_literal, numeric_columns
from loanflow.functions.loans import year_of
from loanflow.functions.numbers import finite
from loanflow.operators.reshape import stack
from loanflow.operators.summary import moment_aggregates
from loanflow.schemas import REPORTING_MONTH
from loanflow.sources.keyed_table import KeyedTable
from loanflow.sources.storage import DataRoot
from loanflow.streaming.runner import start

LIVE_PROFILE = "live_profile"

_SCHEMA = (
    "reporting_year int, column_name string, n_rows bigint, null_ratio double, n_values bigint,"
    " mean_value double, std_value double, min_value double, max_value double"
)


def compute_yearly_profile(reports: DataFrame) -> DataFrame:
    """Compute the null/NaN ratio and statistics of finite values per year and numeric column."""
    columns = numeric_columns(reports)
    return _totals_to_profile(_aggregate_yearly_totals(reports, columns), columns)


def start_profiling(
    reports: DataFrame, root: DataRoot, interval: str | None = None
) -> StreamingQuery:
    """After each batch, write the `compute_yearly_profile` result for all data received so far.

    The state is one fixed-size row per year and column, so a few shuffle partitions are enough
    regardless of input volume.
    """
    table = _open_table(root)
    columns = numeric_columns(reports)

    def write_profile(totals: DataFrame, batch_id: int) -> None:
        table.replace(_totals_to_profile(totals, columns), batch_id + 1)

    writer = _aggregate_yearly_totals(reports, columns).writeStream.outputMode(
        "complete"
    )
    return start(writer.foreachBatch(write_profile), root, LIVE_PROFILE, interval)


def read_current_profile(root: DataRoot) -> DataFrame:
    """Read the profile as of the last committed batch."""
    return _open_table(root).read()


def _aggregate_yearly_totals(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Aggregate by year and column, skipping null and NaN. An extra constant column counts rows."""
    with_row_marker = reports.withColumn("_every_row", lit(0))
    year = year_of(REPORTING_MONTH).alias("reporting_year")
    return (
        stack(with_row_marker, [*columns, "_every_row"], "double", [year])
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .withColumn("finite", finite("value"))
        .groupBy("reporting_year", "column_no")
        .agg(count("*").alias("n_present"), *moment_aggregates("finite"))
    )


def _totals_to_profile(totals: DataFrame, columns: list[str]) -> DataFrame:
    """Build one profile row per year and column, including columns with no values that year."""
    totals_by_column = expr(
        "map_from_entries(collect_list(struct(column_no, struct(*)))) AS found"
    )
    names = posexplode(nested_literal(columns, "array<string>")).alias(
        "column_no", "column_name"
    )
    return (
        totals.groupBy("reporting_year")
        .agg(totals_by_column)
        .select("*", names, expr(f"found[{len(columns)}].n_present AS n_rows"))
        .withColumn("own", expr("found[column_no]"))
        .selectExpr(
            "reporting_year",
            "column_name",
            "n_rows",
            "(n_rows - zeroifnull(own.n_present)) / n_rows AS null_ratio",
            "zeroifnull(own.n_values) AS n_values",
            *(f"own.{stat}_value" for stat in ("mean", "std", "min", "max")),
        )
    )


def _open_table(root: DataRoot) -> KeyedTable:
    return KeyedTable(
        root.child(LIVE_PROFILE), _SCHEMA, ["reporting_year", "column_name"]
    )
