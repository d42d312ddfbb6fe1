"""Numeric expressions that return null instead of an error or NaN for undefined results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, signum, sqrt, try_divide, when

from loanflow.functions.columns import quoted

# The 95th percentile of the chi-square distribution with one degree of freedom.
CHI2_CRITICAL_VALUE = 3.841458820694124

_BINS_PER_LOG_UNIT = 1024

# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746


def is_finite(col_name: str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs(double({quoted(col_name)})) < double('inf')")


def finite(col_name: str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(col_name), expr(quoted(col_name)))


def zero_if_tiny(value: Column, tolerance: float = 1e-9) -> Column:
    """Round near-zero values to exactly 0, removing noise that depends on summation order."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def log_scale_bin(col_name: str) -> Column:
    """Assign a finite number to a fixed logarithmic bin, each 0.1% wide.

    Bins preserve order and are independent of the data. Three million bins cover all doubles, so
    grouping any column by bin produces a result of bounded size.
    """
    value = quoted(col_name)
    scaled_log = (
        f"signum({value}) * (ln(abs({value})) + {_LOG_OFFSET}) * {_BINS_PER_LOG_UNIT}"
    )
    return expr(f"if({value} = 0, 0, floor({scaled_log}))")


def sample_std(n: str, sum_sq: str, min_value: str, max_value: str) -> Column:
    """Compute sample standard deviation from the count, sum of squared deviations, min and max.

    Returns null for fewer than two values, and exactly 0 for a constant column regardless of
    floating-point error.
    """
    return expr(
        f"CASE WHEN {n} < 2 THEN NULL WHEN {min_value} = {max_value} THEN 0D"
        f" ELSE sqrt({sum_sq} / ({n} - 1)) END"
    )


def pearson(
    sum_products: Column, sum_sq_x: Column, sum_sq_y: Column, has_variance: Column
) -> Column:
    """Compute Pearson correlation from sums of deviation products; null unless ``has_variance``."""
    corr = try_divide(sum_products, sqrt(sum_sq_x) * sqrt(sum_sq_y))
    return when(has_variance, when(F.abs(corr) > 1, signum(corr)).otherwise(corr))


def yates_chi2(a: str, b: str, c: str, d: str) -> Column:
    """Compute Yates-corrected chi-square for the contingency table ``[[a, b], [c, d]]``.

    Returns 0 if a marginal total is 0. Uses doubles, since products of counts overflow 64 bits on
    large tables.
    """
    a, b, c, d = (f"double({quoted(col_name)})" for col_name in (a, b, c, d))
    n = f"({a} + {b} + {c} + {d})"
    corrected_diff = f"greatest(0D, abs({a} * {d} - {b} * {c}) - {n} / 2)"
    margin_product = f"({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d})"
    return expr(
        f"coalesce(try_divide({n} * pow({corrected_diff}, 2), {margin_product}), 0D)"
    )
