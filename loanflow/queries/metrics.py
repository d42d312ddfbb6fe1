"""Queries that compute evaluation metrics from archived scores, per model and split."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators import diagnostics, metrics
from loanflow.plans.score import tune_thresholds
from loanflow.queries.tables import get_table_path, table
from loanflow.schemas import SPLIT_FLAG, LOAN_ID
from loanflow.sources.storage import DataRoot

_GROUP_COLUMNS = (diagnostics.MODEL_NAME, SPLIT_FLAG)

VALID_SCORES_SQL = (
    "SELECT * FROM scored_loans WHERE isfinite(score) AND defaulted IN (0, 1)"
)


def _threshold_counts_sql(source_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, score, defaulted,
        count(*) OVER whole AS n_rows, count(*) FILTER (defaulted = 1) OVER whole AS n_defaults,
        count(*) OVER above AS n_flagged, count(*) FILTER (defaulted = 1) OVER above AS n_caught,
        count(*) FILTER (defaulted = 0) OVER (PARTITION BY {group_by}, score) AS n_tied
    FROM {source_sql} WHERE isfinite(score) AND defaulted IN (0, 1)
    WINDOW whole AS (PARTITION BY {group_by}), above AS (PARTITION BY {group_by} ORDER BY score DESC)"""


def ranking_sql(source_sql: str, group_by: str) -> str:
    """Build SQL for each group's AUC and average precision, as means over its defaulted rows."""
    return f"""
    SELECT {group_by}, n_rows, n_defaults,
        avg((n_rows - n_defaults - (n_flagged - n_caught) + n_tied / 2)
            / nullif(n_rows - n_defaults, 0)) FILTER (defaulted = 1) AS auc,
        avg(n_caught / n_flagged) FILTER (defaulted = 1) AS average_precision
    FROM ({_threshold_counts_sql(source_sql, group_by)}) GROUP BY ALL"""


RANKING_METRICS_SQL = ranking_sql("scored_loans", "model_name, flag")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the false and true positive rates at every distinct score."""
    return metrics.roc_curve(table(spark, folder, "scored_loans"), _GROUP_COLUMNS)


ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, flag, score AS threshold, n_caught AS true_positives,
    n_flagged - n_caught AS false_positives, true_positives / nullif(n_defaults, 0) AS tpr,
    false_positives / nullif(n_rows - n_defaults, 0) AS fpr
FROM ({_threshold_counts_sql("scored_loans", "model_name, flag")})"""


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision and recall at every distinct score, for threshold selection."""
    return metrics.precision_recall_curve(
        table(spark, folder, "scored_loans"), _GROUP_COLUMNS
    )


PRECISION_RECALL_CURVE_SQL = f"""
SELECT DISTINCT model_name, flag, score AS threshold, n_flagged,
    n_caught / n_flagged AS precision_value, n_caught / nullif(n_defaults, 0) AS recall_value
FROM ({_threshold_counts_sql("scored_loans", "model_name, flag")})"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact ROC AUC per model and split."""
    metrics_df = metrics.ranking_metrics(
        table(spark, folder, "scored_loans"), _GROUP_COLUMNS
    )
    return metrics_df.drop("average_precision")


ROC_AUC_SQL = f"SELECT * EXCLUDE (average_precision) FROM ({RANKING_METRICS_SQL})"


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact, non-interpolated average precision per model and split."""
    return metrics.ranking_metrics(
        table(spark, folder, "scored_loans"), _GROUP_COLUMNS
    ).drop("auc")


AVERAGE_PRECISION_SQL = f"SELECT * EXCLUDE (auc) FROM ({RANKING_METRICS_SQL})"


def ranking_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate AUC within 0.002 and average precision within 0.01 without sorting scores."""
    return metrics.approximate_ranking_metrics(
        table(spark, folder, "scored_loans"), _GROUP_COLUMNS
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed default rates by score decile."""
    return diagnostics.calibration_by_decile(
        table(spark, folder, "scored_loans"), _GROUP_COLUMNS
    )


SCORE_CALIBRATION_SQL = f"""
SELECT model_name, flag, decile, count(*) AS n_rows, sum(defaulted)::BIGINT AS n_defaults,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    avg(defaulted) AS default_rate,
    if(abs(mean_score - default_rate) < 1e-9, 0, mean_score - default_rate) AS rate_gap
FROM (
    SELECT *, (10 * (rank() OVER (PARTITION BY model_name, flag ORDER BY score) - 1)
        // count(*) OVER (PARTITION BY model_name, flag) + 1)::INT AS decile
    FROM ({VALID_SCORES_SQL})
) GROUP BY 1, 2, 3"""


def choose_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's confusion matrix per split at the threshold with best validation F1."""
    return tune_thresholds(
        DataRoot.scratch(spark, "cutoffs"), get_table_path(folder, "scored_loans")
    )


CHOOSE_CUTOFF_SQL = f"""
WITH cutoffs AS (
    SELECT model_name, score AS threshold
    FROM ({_threshold_counts_sql("(SELECT * FROM scored_loans WHERE flag = 'val')", "model_name")})
    WHERE n_defaults > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY n_caught / (n_flagged + n_defaults) DESC, score DESC) = 1
)
SELECT model_name, flag, threshold,
    count(*) FILTER (score >= threshold AND defaulted = 1) AS n_tp,
    count(*) FILTER (score >= threshold AND defaulted = 0) AS n_fp,
    count(*) FILTER (score < threshold AND defaulted = 1) AS n_fn,
    count(*) FILTER (score < threshold AND defaulted = 0) AS n_tn,
    n_tp / nullif(n_tp + n_fp, 0) AS precision_value, n_tp / nullif(n_tp + n_fn, 0) AS recall_value,
    2 * n_tp / nullif(2 * n_tp + n_fp + n_fn, 0) AS f1_value
FROM ({VALID_SCORES_SQL}) JOIN cutoffs USING (model_name) GROUP BY 1, 2, 3"""


def auc_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each pair of models differs significantly in AUC on the same loans."""
    return diagnostics.compare_aucs(table(spark, folder, "scored_loans"))


def _placement_sql(score_column: str) -> str:
    """Build SQL for a loan's DeLong placement value from its overall and within-class midranks."""
    midrank_exprs = (
        f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {score_column})"
        f" + count(*) OVER (PARTITION BY {partition_by}, {score_column}) / 2)"
        for partition_by in (
            "flag, model_a, model_b",
            "flag, model_a, model_b, defaulted",
        )
    )
    return f"abs(1 - defaulted - ({' - '.join(midrank_exprs)}) / nullif(n_others, 0))"


AUC_SIGNIFICANCE_SQL = f"""
WITH once AS (
    SELECT model_name, flag, {LOAN_ID}, max(score) AS score, max(defaulted) AS defaulted
    FROM ({VALID_SCORES_SQL}) GROUP BY 1, 2, 3
), paired AS (
    SELECT flag, x.model_name AS model_a, y.model_name AS model_b, defaulted, x.score AS score_a,
        y.score AS score_b, count(*) OVER (PARTITION BY flag, x.model_name, y.model_name)
            - count(*) OVER (PARTITION BY flag, x.model_name, y.model_name, defaulted) AS n_others
    FROM once x JOIN once y USING (flag, {LOAN_ID}, defaulted) WHERE x.model_name < y.model_name
), placed AS (
    SELECT *, {_placement_sql("score_a")} AS a, {_placement_sql("score_b")} AS b FROM paired
), tested AS (
    SELECT flag, model_a, model_b, count(*) AS n_loans, sum(defaulted)::BIGINT AS n_defaults,
        avg(a) FILTER (defaulted = 1) AS auc_a, avg(b) FILTER (defaulted = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (defaulted = 1) / n_defaults
            + var_samp(a - b) FILTER (defaulted = 0) / (n_loans - n_defaults)) AS spread
    FROM placed GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (spread), if(spread < 1e-9, 0, spread) AS std_error,
    abs(auc_a - auc_b) > 1.96 * nullif(std_error, 0) AS significant
FROM tested"""
