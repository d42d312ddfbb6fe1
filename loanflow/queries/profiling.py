"""Statistics, distributions and correlations of the loan tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from loanflow.features.selection import FeatureFilter
from loanflow.operators import correlation
from loanflow.operators.distributions import (
    density_curves,
    histograms,
    yearly_histograms,
)
from loanflow.operators.summary import describe, moments, summarize
from loanflow.plans import profile
from loanflow.queries.cleaning import FINITE_LOSSES_SQL, MEAN_IMPUTE_SQL
from loanflow.queries.features import pearson_sql
from loanflow.queries.tables import each, get_table_path, table
from loanflow.schemas import (
    LOSS_COLUMNS,
    MONTH_COLUMNS,
    ORIGINATION_SCHEMA,
    PERFORMANCE_SCHEMA,
)
from loanflow.sources.storage import DataRoot


def _numeric_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


REPORT_NUMERIC_COLUMNS = _numeric_column_names(PERFORMANCE_SCHEMA)
_REPORT_AMOUNT_COLUMNS = [
    name for name in REPORT_NUMERIC_COLUMNS if name not in MONTH_COLUMNS
]


def unpivot_sql(source: str, columns: Sequence[str], passthrough_sql: str = "") -> str:
    """Build SQL that unpivots ``columns`` into ``raw`` (any value) and ``v`` (finite or null)."""
    return f"""
    SELECT *, if(isfinite(raw), raw, NULL) AS v FROM (
        SELECT unnest([{each("'{c}'", columns)}]) AS column_name,
            unnest(range({len(columns)})) AS column_no,
            unnest([{each("{c}::DOUBLE", columns)}]) AS raw, {passthrough_sql}
        FROM {source}
    )"""


def _pairwise_correlations_sql(columns: Sequence[str]) -> str:
    numbered_rows_sql = "(SELECT *, row_number() OVER () AS row_id FROM performance)"
    return f"""
    WITH cells AS MATERIALIZED (
        SELECT * FROM ({unpivot_sql(numbered_rows_sql, columns, "row_id")}) WHERE v IS NOT NULL
    )
    SELECT a.column_name AS column_1, b.column_name AS column_2,
        a.column_no < b.column_no AS is_earlier, count(*) AS n, {pearson_sql("a.v", "b.v")} AS r
    FROM cells a JOIN cells b USING (row_id) GROUP BY 1, 2, 3"""


MOMENTS_SQL = """count(v) AS n_values, avg(v) AS mean_value,
    if(count(v) > 1 AND min(v) = max(v), 0, stddev_samp(v)) AS std_value, min(v) AS min_value"""

STATISTICS_SQL = f"""{MOMENTS_SQL}, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
    quantile_cont(v, 0.75) AS q75, max(v) AS max_value"""


def preview_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five monthly reports as a preview of the table."""
    return profile.preview_reports(table(spark, folder, "performance"))


PREVIEW_PERFORMANCE_SQL = "SELECT * FROM performance ORDER BY ALL NULLS FIRST LIMIT 5"


def describe_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for each numeric performance column."""
    return describe(table(spark, folder, "performance"))


DESCRIBE_PERFORMANCE_SQL = f"""
SELECT column_name, {STATISTICS_SQL}
FROM ({unpivot_sql("performance", REPORT_NUMERIC_COLUMNS)}) GROUP BY column_name"""


def quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the numeric performance columns with at most 0.1% rank error."""
    summary = describe(table(spark, folder, "performance"), rank_error=0.001)
    return summary.select("column_name", "n_values", "q25", "q50", "q75")


def histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Compute auto-binned histograms of the numeric performance columns, excluding dates."""
    reports = table(spark, folder, "performance")
    return histograms(reports, summarize(reports, _REPORT_AMOUNT_COLUMNS))


def _histograms_sql(source: str, columns: Sequence[str]) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({unpivot_sql(source, columns)}) WHERE v IS NOT NULL),
    layouts AS (
        SELECT column_name, if(max_value = min_value, min_value - 0.5, min_value) AS low,
            if(max_value = min_value, 1, max_value - min_value) AS span,
            if(max_value = min_value, 1, greatest(ceil(log2(n_values) + 1),
                ceil(span * pow(n_values, 1 / 3) / nullif(2 * (q75 - q25), 0))))::BIGINT AS n_bins
        FROM (SELECT column_name, {STATISTICS_SQL} FROM cells GROUP BY column_name)
    )
    SELECT column_name, bin_no, n_bins, low + bin_no * (span / n_bins) AS bin_low,
        span / n_bins AS bin_width, count(*) AS n_rows
    FROM (
        SELECT *, least(n_bins - 1, floor((v - low) * n_bins / span))::BIGINT AS bin_no
        FROM cells JOIN layouts USING (column_name)
    ) GROUP BY ALL"""


HISTOGRAM_AUTO_SQL = _histograms_sql("performance", _REPORT_AMOUNT_COLUMNS)

HISTOGRAM_LOANS_SQL = """(
    SELECT * REPLACE (nullif(credit_score, 9999) AS credit_score,
        if(first_payment_date < 201150, first_payment_date, NULL) AS first_payment_date)
    FROM origination)"""

_HISTOGRAM_COLUMNS = [
    name
    for name in _numeric_column_names(ORIGINATION_SCHEMA)
    if name != "maturity_date"
]


def histogram_origination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute auto-binned histograms of numeric origination columns."""
    loans = profile.select_histogram_inputs(table(spark, folder, "origination"))
    return histograms(loans, summarize(loans, loans.columns))


HISTOGRAM_ORIGINATION_SQL = _histograms_sql(HISTOGRAM_LOANS_SQL, _HISTOGRAM_COLUMNS)


def histogram_years(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly reports per year for each YYYYMM column."""
    return yearly_histograms(table(spark, folder, "performance"), MONTH_COLUMNS)


HISTOGRAM_YEARS_SQL = f"""
SELECT column_name, bin_low,
    lead(bin_low, 1, bin_low + 100) OVER (PARTITION BY column_name ORDER BY bin_low) AS bin_high,
    n_rows
FROM (
    SELECT column_name, (floor(v / 100) * 100)::INT AS bin_low, count(*) AS n_rows
    FROM ({unpivot_sql("performance", MONTH_COLUMNS)}) WHERE v IS NOT NULL GROUP BY 1, 2
)"""


def histogram_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans per first-payment period, excluding late outliers."""
    return profile.first_payment_counts(table(spark, folder, "origination"))


HISTOGRAM_FIRST_PAYMENT_SQL = """
SELECT bin_low, bin_high, count(first_payment_date) AS n_loans
FROM (VALUES (200900, 201000), (201000, 201100), (201100, 201150)) bins(bin_low, bin_high)
LEFT JOIN origination ON first_payment_date >= bin_low AND first_payment_date < bin_high
GROUP BY 1, 2"""


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact kernel density curves for numeric origination columns."""
    loans = profile.select_histogram_inputs(table(spark, folder, "origination"))
    return density_curves(loans, moments(loans, loans.columns))


def _density_sql(source: str, columns: Sequence[str]) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({unpivot_sql(source, columns)}) WHERE v IS NOT NULL),
    points AS (
        SELECT column_name, min(v) AS low, max(v) AS high, unnest(range(200))::INT AS point_no,
            stddev_samp(v) * pow(count(*), -1 / 5) AS bandwidth
        FROM cells GROUP BY column_name HAVING low < high
    )
    SELECT * REPLACE (if(density < 1e-30, 0, density) AS density) FROM (
        SELECT column_name, point_no, x, bandwidth,
            avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
        FROM (SELECT *, low + point_no * (high - low) / 199 AS x FROM points)
        JOIN cells USING (column_name) GROUP BY 1, 2, 3, 4
    )"""


KERNEL_DENSITY_SQL = _density_sql(HISTOGRAM_LOANS_SQL, _HISTOGRAM_COLUMNS)


def kernel_density_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each numeric performance column's density, with error within 1% of its peak."""
    reports = table(spark, folder, "performance")
    return density_curves(
        reports, moments(reports, REPORT_NUMERIC_COLUMNS), exact=False
    )


EXACT_REPORT_DENSITY_SQL = _density_sql("performance", REPORT_NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the loss columns using pairwise-complete rows."""
    return correlation.correlation_matrix(
        table(spark, folder, "performance"), LOSS_COLUMNS
    )


CORRELATION_MATRIX_SQL = f"""
SELECT column_1, column_2, coalesce(n, 0) AS n_pairs, if(abs(r) < 1e-9, 0, r) AS correlation
FROM (
    SELECT column_1, unnest([{each("'{c}'", LOSS_COLUMNS)}]) AS column_2
    FROM (SELECT unnest([{each("'{c}'", LOSS_COLUMNS)}]) AS column_1)
) LEFT JOIN ({_pairwise_correlations_sql(LOSS_COLUMNS)}) USING (column_1, column_2)"""


def imputation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how mean imputation shifts each loss column's correlation with net sales proceeds."""
    reports = table(spark, folder, "performance")
    return correlation.imputation_shift(reports, LOSS_COLUMNS, "net_sales_proceeds")


def _proceeds_correlation_sql(losses_query: str) -> str:
    return f"""
    SELECT column_name, count(*) AS n, {pearson_sql("v", "net_sales_proceeds")} AS r
    FROM ({unpivot_sql(f"({losses_query})", LOSS_COLUMNS, "net_sales_proceeds")})
    WHERE v IS NOT NULL AND net_sales_proceeds IS NOT NULL GROUP BY column_name"""


IMPUTATION_SHIFT_SQL = f"""
SELECT column_name, coalesce(gaps.n, 0) AS n_pairs,
    if(abs(gaps.r) < 1e-9, 0, gaps.r) AS corr_before,
    if(abs(filled.r) < 1e-9, 0, filled.r) AS corr_after,
    if(abs(filled.r - gaps.r) < 1e-9, 0, filled.r - gaps.r) AS corr_shift
FROM (SELECT unnest([{each("'{c}'", LOSS_COLUMNS)}]) AS column_name)
LEFT JOIN ({_proceeds_correlation_sql(FINITE_LOSSES_SQL)}) gaps USING (column_name)
LEFT JOIN ({_proceeds_correlation_sql(MEAN_IMPUTE_SQL)}) filled USING (column_name)"""


def feature_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric performance columns that are mostly null, constant or highly correlated."""
    model = FeatureFilter(REPORT_NUMERIC_COLUMNS).fit(
        table(spark, folder, "performance")
    )
    DataRoot.scratch(spark, "screening").save("selection", model)
    return model.report(spark).drop("column_no")


FEATURE_FILTER_SQL = f"""
SELECT column_name, null_ratio, std_value, max_corr, null_ratio >= 0.7 AS high_null,
    coalesce(std_value < 1e-13, false) AS zero_variance,
    coalesce(max_corr > 0.7, false) AS correlated,
    high_null OR zero_variance OR correlated AS dropped
FROM (
    SELECT column_name, (count(*) - count(v)) / count(*) AS null_ratio, {MOMENTS_SQL}
    FROM ({unpivot_sql("performance", REPORT_NUMERIC_COLUMNS)}) GROUP BY column_name
) LEFT JOIN (
    SELECT column_2 AS column_name, max(abs(r)) AS max_corr
    FROM ({_pairwise_correlations_sql(REPORT_NUMERIC_COLUMNS)}) WHERE is_earlier GROUP BY 1
) USING (column_name)"""


def profile_origination(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the full origination table, write its distributions and return the summary."""
    root = DataRoot.scratch(spark, "profile")
    return profile.profile_origination(root, get_table_path(folder, "origination"))


_NULL_RATIO_SQL = """
    SELECT '{c}' AS column_name, count(*) AS n_rows,
        avg(({c} IS NULL OR typeof({c}) = 'DOUBLE' AND {c}::VARCHAR = 'nan')::INT) AS null_ratio
    FROM origination"""

PROFILE_ORIGINATION_SQL = f"""
SELECT * FROM ({each(_NULL_RATIO_SQL, ORIGINATION_SCHEMA.names, " UNION ALL ")})
LEFT JOIN (
    SELECT column_name, {STATISTICS_SQL}
    FROM ({unpivot_sql("origination", _numeric_column_names(ORIGINATION_SCHEMA))}) GROUP BY column_name
) USING (column_name)"""


def profile_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the performance table, write the sample-based analyses and return the summary."""
    root = DataRoot.scratch(spark, "profile")
    return profile.profile_performance(root, get_table_path(folder, "performance"))
