"""Feature drift between the loans to be scored and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    ln,
    when,
    zeroifnull,
)

from loanflow.frames import materialize
from loanflow.operators.cleaning import codes_to_null
from loanflow.operators.ranking import with_running_totals
from loanflow.operators.reshape import join_column_names, stack
from loanflow.schemas import CATEGORICAL_FEATURES, FIRST_PAYMENT, NUMERIC_FEATURES

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty in one dataset.
MIN_SHARE = 0.0001


def population_stability(
    train: DataFrame,
    new: DataFrame,
    numeric: Sequence[str] = (*NUMERIC_FEATURES, FIRST_PAYMENT),
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute the population stability index (``psi``) of each feature.

    The PSI is 0 if there is no drift and null if either input is empty. Numeric features are
    binned at the exact deciles of ``train``, and categorical features get one bin per level. Nulls
    and missing-value codes share an extra bin. Both inputs have one row per loan and are
    pre-aggregated to counts per value, so a dominant value does not become a hot key.
    """
    loans = codes_to_null(
        train.withColumn("is_train", lit(True)).unionByName(
            new, allowMissingColumns=True
        )
    )
    count_aggs = [
        count("is_train").alias("n_train"),
        count_if(isnull("is_train")).alias("n_new"),
    ]

    def count_values(columns: Sequence[str], type_name: str) -> DataFrame:
        values = stack(loans, columns, type_name, ["is_train"])
        return values.groupBy("column_no", "value").agg(*count_aggs)

    numeric_counts = materialize(
        count_values(numeric, "double").withColumn("missing", isnull("value"))
    )
    decile_sql = (
        "least(9, 10 * (n_train_running - n_train) div greatest(n_train_total, 1))"
    )
    decile_counts = (
        with_running_totals(
            numeric_counts, ["n_train"], ["value"], ["column_no", "missing"]
        )
        .groupBy("column_no", "missing", expr(decile_sql))
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_new").alias("n_new"))
        .select("column_no", "n_train", "n_new")
    )
    level_counts = count_values(categorical, "string").selectExpr(
        f"column_no + {len(numeric)} AS column_no", "n_train", "n_new"
    )

    totals = loans.agg(*count_aggs).first().asDict()
    p, q = (
        greatest(col(name) / max(n, 1), lit(MIN_SHARE)) for name, n in totals.items()
    )
    psi_by_feature = (
        decile_counts.unionByName(level_counts)
        .groupBy("column_no")
        .agg(count("*").alias("n_bins"), F.sum((q - p) * ln(q / p)).alias("psi"))
    )
    return join_column_names(psi_by_feature, [*numeric, *categorical]).select(
        col("column_name").alias("feature_name"),
        *(lit(n).cast("bigint").alias(name) for name, n in totals.items()),
        zeroifnull("n_bins").alias("n_bins"),
        when(lit(all(totals.values())), col("psi")).alias("psi"),
    )
