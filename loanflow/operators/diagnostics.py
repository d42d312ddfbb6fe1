"""Model diagnostics: score calibration, threshold selection and model comparison.

As in `loanflow.operators.metrics`, only rows with a finite score and a label of 0 or 1 are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from loanflow.frames import materialize
from loanflow.functions.numbers import zero_if_tiny
from loanflow.operators.combine import lookup_join
from loanflow.operators.metrics import class_counts_by_threshold, filter_valid_scores
from loanflow.schemas import DEFAULTED, SPLIT_FLAG, LOAN_ID, SCORE

MODEL_NAME, VERDICT = "model_name", "verdict"

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96


def calibration_by_decile(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare predicted and observed default rates per group and score ``decile``.

    Decile 1 has the lowest risk. A row's decile is based on the number of strictly lower scores,
    so ties share a decile and deciles can be uneven or absent.
    """
    n_lower = "(bad_total + good_total - bad_running - good_running)"
    decile = expr(f"int(10 * {n_lower} div (bad_total + good_total) + 1) AS decile")
    deciles_df = (
        class_counts_by_threshold(scores_df, by)
        .groupBy(*by, decile)
        .agg(
            expr("sum(bad + good) AS n_rows"),
            expr("sum(bad) AS n_defaults"),
            expr("min(threshold) AS min_score"),
            expr("max(threshold) AS max_score"),
            expr("sum(threshold * (bad + good)) / sum(bad + good) AS mean_score"),
            expr("sum(bad) / sum(bad + good) AS default_rate"),
        )
    )
    return deciles_df.withColumn(
        "rate_gap", zero_if_tiny(expr("mean_score - default_rate"))
    )


def find_best_thresholds(scores_df: DataFrame) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each model, choosing the highest on ties.

    Models with no defaulted loans are omitted.
    """
    f1 = "2 * bad_running / (bad_running + good_running + bad_total)"
    counts_df = class_counts_by_threshold(scores_df, [MODEL_NAME]).filter(
        "bad_total > 0"
    )
    return counts_df.groupBy(MODEL_NAME).agg(
        expr(f"max(struct({f1} AS f1, threshold)).threshold AS threshold")
    )


def with_predictions(scores_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add each model's ``threshold`` and a predicted label ``verdict``, 1 if score >= threshold."""
    joined_df = lookup_join(
        filter_valid_scores(scores_df), thresholds_df, [MODEL_NAME], "inner"
    )
    return joined_df.withColumn(VERDICT, expr(f"int({SCORE} >= threshold)"))


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 for each group."""
    cells = {"n_tp": (1, 1), "n_fp": (1, 0), "n_fn": (0, 1), "n_tn": (0, 0)}
    counts_df = predictions_df.groupBy(*by).agg(
        *(
            expr(
                f"count_if({VERDICT} = {prediction} AND {DEFAULTED} = {label}) AS {name}"
            )
            for name, (prediction, label) in cells.items()
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_tp, n_tp + n_fp) AS precision_value",
        "try_divide(n_tp, n_tp + n_fn) AS recall_value",
        "try_divide(2 * n_tp, 2 * n_tp + n_fp + n_fn) AS f1_value",
    )


def compare_aucs(scores_df: DataFrame) -> DataFrame:
    """Run DeLong's test (1988) for each split and model pair, on the loans both models scored.

    A loan's *placement value* is the fraction of the opposite class it is correctly ranked against.
    Placement values average to the AUC, and the variance of their differences gives ``std_error``.
    They are computed from cumulative counts by score, which avoids comparing loans pairwise.
    Duplicate rows for a model and loan count once, with their maximum score and label.
    """
    pair_keys = [SPLIT_FLAG, "model_a", "model_b"]
    paired_df = materialize(_paired_scores(scores_df))
    long_df = paired_df.unpivot([*pair_keys, DEFAULTED], ["a", "b"], "side", SCORE)
    counts_df = class_counts_by_threshold(long_df, [*pair_keys, "side"])
    placements_df = materialize(
        counts_df.selectExpr(
            *pair_keys,
            "side",
            "threshold",
            "array(try_divide(bad_running - bad / 2, bad_total),"
            " try_divide(good_total - good_running + good / 2, good_total)) AS by_outcome",
        )
    )
    joined_df = paired_df
    for side in ("a", "b"):
        side_df = placements_df.filter(col("side") == side).selectExpr(
            *pair_keys, f"threshold AS {side}", f"by_outcome AS by_outcome_{side}"
        )
        joined_df = lookup_join(
            joined_df, side_df, [*pair_keys, side], "inner", same_keys=paired_df
        )

    a, b = (expr(f"by_outcome_{side}[{DEFAULTED}]") for side in ("a", "b"))
    is_bad = col(DEFAULTED) == 1
    bad_variance, good_variance = (
        try_divide(var_samp(when(in_class, a - b)), count_if(in_class))
        for in_class in (is_bad, ~is_bad)
    )
    results_df = joined_df.groupBy(*pair_keys).agg(
        count("*").alias("n_loans"),
        count_if(is_bad).alias("n_defaults"),
        avg(when(is_bad, a)).alias("auc_a"),
        avg(when(is_bad, b)).alias("auc_b"),
        zero_if_tiny(sqrt(bad_variance + good_variance)).alias("std_error"),
    )
    is_significant = expr(f"abs(auc_a - auc_b) > {CRITICAL_Z}D * nullif(std_error, 0)")
    return results_df.withColumn("significant", is_significant)


def _paired_scores(scores_df: DataFrame) -> DataFrame:
    """Return each loan's scores ``a`` and ``b`` for every model pair with matching labels."""
    deduped_df = (
        filter_valid_scores(scores_df)
        .groupBy(SPLIT_FLAG, LOAN_ID, MODEL_NAME)
        .agg(F.max(SCORE).alias(SCORE), F.max(DEFAULTED).alias(DEFAULTED))
    )
    left, right = (
        deduped_df.withColumnsRenamed({MODEL_NAME: f"model_{side}", SCORE: side})
        for side in ("a", "b")
    )
    return (
        left.join(right, [SPLIT_FLAG, LOAN_ID, DEFAULTED])
        .filter("model_a < model_b")
        .drop(LOAN_ID)
    )
