"""Ranking metrics for default scores: ROC and precision-recall curves and the areas under them.

Only rows with a finite score and a label of 0 or 1 are evaluated. Tied scores share one threshold,
and a metric is null if a class it requires is absent. Unlike MLlib's evaluators, these functions
evaluate many groups at once, don't downsample the curve, and compute step-wise average precision.
The optional ``weight`` column holds frequency weights: how many identical rows each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct

from loanflow.frames import materialize
from loanflow.functions.columns import column
from loanflow.functions.numbers import is_finite, log_scale_bin
from loanflow.operators.combine import lookup_join
from loanflow.operators.ranking import with_bounded_running_totals, with_running_totals
from loanflow.schemas import DEFAULTED, SCORE
from loanflow.session import get_narrow_rows_per_task

_CLASSES = ["bad", "good"]

# Precision with all rows at a threshold or bin flagged, and its bounds when only some are flagged.
_PRECISION_SQL = "bad_running / (bad_running + good_running)"
_BEST_CASE_PRECISION_SQL = "try_divide(bad_running, bad_running + good_running - good)"
_WORST_CASE_PRECISION_SQL = (
    "(bad_running - bad + 1) / (bad_running - bad + 1 + good_running)"
)


def roc_curve(
    scores: DataFrame, by: Sequence[str], score: str = SCORE, label: str = DEFAULTED
) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score, per group."""
    return class_counts_by_threshold(scores, by, score, label).selectExpr(
        *by,
        "threshold",
        "bad_running AS true_positives",
        "good_running AS false_positives",
        "try_divide(bad_running, bad_total) AS tpr",
        "try_divide(good_running, good_total) AS fpr",
    )


def precision_recall_curve(
    scores: DataFrame, by: Sequence[str], score: str = SCORE, label: str = DEFAULTED
) -> DataFrame:
    """Compute the flagged row count, precision and recall at each distinct score, per group."""
    return class_counts_by_threshold(scores, by, score, label).selectExpr(
        *by,
        "threshold",
        "bad_running + good_running AS n_flagged",
        f"{_PRECISION_SQL} AS precision_value",
        "try_divide(bad_running, bad_total) AS recall_value",
    )


def ranking_metrics(
    scores: DataFrame,
    by: Sequence[str],
    score: str = SCORE,
    label: str = DEFAULTED,
    weight: str | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_defaults``, exact ``auc`` and exact ``average_precision`` per group.

    For ``max_group_rows``, see `class_counts_by_threshold`.
    """
    threshold_counts = class_counts_by_threshold(
        scores, by, score, label, weight, max_group_rows
    )
    return threshold_counts.groupBy(*by).agg(*_ranking_aggregates(_PRECISION_SQL))


def approximate_ranking_metrics(
    scores: DataFrame,
    by: Sequence[str],
    score: str = SCORE,
    label: str = DEFAULTED,
    auc_error: float = 0.002,
    precision_error: float = 0.01,
    weight: str | None = None,
) -> DataFrame:
    """Approximate `ranking_metrics` within the given absolute error tolerances.

    Normally needs one scan and no sort of the scores. Scores are counted in narrow bins, and the
    best-case and worst-case orderings within each bin bound the error. The rare group whose scores
    are too concentrated to meet the tolerances falls back to the exact computation.
    """
    bin_counts = (
        _select_metric_inputs(scores, by, score, label, weight)
        .groupBy(*by, log_scale_bin("threshold").alias("cell"))
        .agg(*_class_counts(), expr("min(threshold) < max(threshold) AS mixed"))
    )
    running_totals = with_bounded_running_totals(
        bin_counts, _CLASSES, [desc("cell")], by
    )
    midpoint_sql = f"if(mixed, ({_BEST_CASE_PRECISION_SQL} + {_WORST_CASE_PRECISION_SQL}) / 2, {_PRECISION_SQL})"
    pair_error_sql = "sum(if(mixed, double(bad) * good / 2, 0))"
    precision_error_sql = f"sum(if(mixed, bad * ({_BEST_CASE_PRECISION_SQL} - {_WORST_CASE_PRECISION_SQL}) / 2, 0))"
    exceeds_tolerance_sql = (
        f"{pair_error_sql} > {auc_error}D * sum(bad) * sum(good)"
        f" OR zeroifnull({precision_error_sql}) > {precision_error}D * sum(bad)"
    )
    estimates = materialize(
        running_totals.groupBy(*by).agg(
            *_ranking_aggregates(midpoint_sql),
            expr(exceeds_tolerance_sql).alias("too_rough"),
        )
    )
    accepted = estimates.filter("NOT too_rough")
    rejected = estimates.filter("too_rough")
    if rejected.isEmpty():
        return accepted.drop("too_rough")
    group_key = struct(*by).alias("_group")
    fallback_scores = lookup_join(
        scores.select("*", group_key),
        rejected.select(group_key),
        ["_group"],
        "left_semi",
    )
    return accepted.drop("too_rough").unionByName(
        ranking_metrics(fallback_scores, by, score, label, weight)
    )


def log_loss(
    scores: DataFrame,
    by: Sequence[str],
    score: str = SCORE,
    label: str = DEFAULTED,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_defaults`` and mean ``log_loss`` per group from probabilities."""
    likelihood_sql = "greatest(if(is_bad, threshold, 1 - threshold), 1e-15)"
    return (
        _select_metric_inputs(scores, by, score, label, weight)
        .groupBy(*by)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(is_bad, n, 0)) AS n_defaults"),
            expr(f"-sum(n * ln({likelihood_sql})) / sum(n) AS log_loss"),
        )
    )


def filter_valid_scores(
    scores: DataFrame, score: str = SCORE, label: str = DEFAULTED
) -> DataFrame:
    """Keep rows with a finite score and a label of 0 or 1."""
    return scores.filter(is_finite(score) & column(label).isin(0, 1))


def class_counts_by_threshold(
    scores: DataFrame,
    by: Sequence[str],
    score: str = SCORE,
    label: str = DEFAULTED,
    weight: str | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Count default (``bad``) and non-default (``good``) rows per distinct score (``threshold``).

    Each count also gets a per-group ``_total`` and a ``_running`` total in descending score order.
    ``max_group_rows``, the size of the largest group, is an optional hint that never affects the
    result. If every group fits in one task, any number of groups is ranked in a single pass.
    """
    outcomes = _select_metric_inputs(scores, by, score, label, weight)
    counts = outcomes.groupBy(*by, "threshold").agg(*_class_counts())
    order = [-col("threshold")]
    if max_group_rows is not None and max_group_rows <= get_narrow_rows_per_task(
        scores.sparkSession
    ):
        return with_bounded_running_totals(counts, _CLASSES, order, by)
    return with_running_totals(materialize(counts), _CLASSES, order, by)


def _select_metric_inputs(
    scores: DataFrame, by: Sequence[str], score: str, label: str, weight: str | None
) -> DataFrame:
    return filter_valid_scores(scores, score, label).select(
        *by,
        column(score).cast("double").alias("threshold"),
        (column(label) == 1).alias("is_bad"),
        (lit(1) if weight is None else column(weight)).cast("bigint").alias("n"),
    )


def _class_counts() -> list[Column]:
    return [expr("sum(if(is_bad, n, 0)) AS bad"), expr("sum(if(is_bad, 0, n)) AS good")]


def _ranking_aggregates(precision_sql: str) -> list[Column]:
    concordant_pairs_sql = "sum(good * (bad_running - bad / 2))"
    return [
        expr("sum(bad + good) AS n_rows"),
        expr("sum(bad) AS n_defaults"),
        expr(
            f"try_divide({concordant_pairs_sql}, double(sum(bad)) * sum(good)) AS auc"
        ),
        expr(
            f"try_divide(sum(bad * ({precision_sql})), sum(bad)) AS average_precision"
        ),
    ]
