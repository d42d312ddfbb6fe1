"""Loan portfolio reports that do not require a fitted model."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.frames import materialize
from loanflow.operators import histories, portfolio, survival
from loanflow.operators.drift import population_stability
from loanflow.operators.splits import filter_split
from loanflow.plans.lookup import loan_histories
from loanflow.plans.score import deduplicate_loans
from loanflow.queries.cleaning import cleaned_sql
from loanflow.queries.encoding import levels_sql
from loanflow.queries.labels import FIRST_ROWS_PER_LOAN_SQL, IS_DEFAULT_SQL
from loanflow.queries.metrics import ranking_sql
from loanflow.queries.splits import BUILD_DATASET_SQL, dataset
from loanflow.queries.tables import table
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    FIRST_PAYMENT,
    LOAN_ID,
    MISSING_CODES,
    REPORTING_MONTH,
    NUMERIC_FEATURES,
    DELINQUENCY_STATUS,
    TEST,
    TRAIN,
)
from loanflow.sources.buckets import write_bucketed
from loanflow.sources.storage import DataRoot

CLEANED_DATASET_SQL = cleaned_sql(f"({BUILD_DATASET_SQL})")


def default_rate_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan count, date range, default rate and mean progress of each split."""
    return portfolio.default_rate_by_split(dataset(spark, folder))


DEFAULT_RATE_BY_SPLIT_SQL = f"""
SELECT flag, count(*) AS n_loans, sum(defaulted)::BIGINT AS n_defaults,
    avg(defaulted) AS default_rate, avg(undefaulted_progress) AS mean_progress,
    min(first_payment_date) AS first_month, max(first_payment_date) AS last_month
FROM ({BUILD_DATASET_SQL}) GROUP BY flag"""


def default_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate per split for each level of each categorical feature."""
    return portfolio.default_rate_by_level(dataset(spark, folder))


DEFAULT_RATE_BY_LEVEL_SQL = f"""
WITH loans AS (
    SELECT *, avg(defaulted) OVER (PARTITION BY flag) AS split_rate FROM ({CLEANED_DATASET_SQL})
)
SELECT column_name, level_value, flag, count(*) AS n_loans, sum(defaulted)::BIGINT AS n_defaults,
    avg(defaulted) AS default_rate, default_rate / nullif(max(split_rate), 0) AS lift
FROM ({levels_sql("loans")}) GROUP BY 1, 2, 3"""


def credit_score_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranking metrics per split, using the raw credit score alone to predict default."""
    return portfolio.credit_score_ranking(dataset(spark, folder))


CREDIT_SCORE_RANKING_SQL = f"""
WITH scores AS (SELECT *, -credit_score::DOUBLE AS score FROM ({CLEANED_DATASET_SQL}))
SELECT flag, n_rows AS n_loans, n_defaults, auc, average_precision
FROM ({ranking_sql("scores", "flag")})"""


def default_months_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate defaults by first-payment month and reporting year."""
    return portfolio.defaults_by_cohort(
        table(spark, folder, "origination"), table(spark, folder, "performance")
    )


DEFAULT_MONTHS_BY_COHORT_SQL = f"""
SELECT first_payment_date, floor({REPORTING_MONTH} / 100)::INT AS reporting_year, count(*) AS n_rows,
    count(*) FILTER ({IS_DEFAULT_SQL}) AS n_default_rows, count(DISTINCT {LOAN_ID}) AS n_loans,
    count(DISTINCT {LOAN_ID}) FILTER ({IS_DEFAULT_SQL}) AS n_default_loans,
    n_default_loans / n_loans AS default_loan_share
FROM performance JOIN origination USING ({LOAN_ID}) GROUP BY 1, 2"""


def maturity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans with a non-null credit score by maturity year."""
    return portfolio.maturities_by_year(table(spark, folder, "origination"))


MATURITY_BY_YEAR_SQL = """
SELECT left(maturity_date::VARCHAR, 4) || '00' AS maturity_year, count(credit_score) AS n_loans
FROM origination WHERE maturity_date IS NOT NULL GROUP BY 1"""


def audit_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Count each loan's missing, duplicate and conflicting months and post-termination reports."""
    return histories.audit_histories(table(spark, folder, "performance"))


_FIRST_DAY_SQL = f"make_date({REPORTING_MONTH} // 100, {REPORTING_MONTH} % 100, 1)"

AUDIT_HISTORIES_SQL = f"""
WITH reports AS (
    SELECT {LOAN_ID}, {REPORTING_MONTH} AS month, {_FIRST_DAY_SQL} AS first_day,
        count(*) OVER same_month > 1 AS repeated,
        min({IS_DEFAULT_SQL}) OVER same_month <> max({IS_DEFAULT_SQL}) OVER same_month AS mixed,
        min({REPORTING_MONTH}) FILTER (zero_balance_code IS NOT NULL) OVER (PARTITION BY {LOAN_ID}) AS ended
    FROM performance WINDOW same_month AS (PARTITION BY {LOAN_ID}, {REPORTING_MONTH})
), horizons AS (
    SELECT {LOAN_ID}, count(DISTINCT {REPORTING_MONTH}) AS n FROM ({FIRST_ROWS_PER_LOAN_SQL}) GROUP BY 1
)
SELECT {LOAN_ID}, count(*) AS n_rows, count(DISTINCT month) AS n_months, min(month) AS first_month,
    max(month) AS last_month,
    date_diff('month', min(first_day), max(first_day)) + 1 - n_months AS n_missing_months,
    count(DISTINCT month) FILTER (repeated) AS n_repeated_months,
    count(DISTINCT month) FILTER (mixed) AS n_conflicting_months,
    count(*) FILTER (month > ended) AS n_rows_after_end, max(n) AS n_horizon_months
FROM reports JOIN horizons USING ({LOAN_ID}) GROUP BY 1"""


def delinquency_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-to-month delinquency state transition rates by reporting year."""
    return histories.state_transitions(table(spark, folder, "performance"))


DELINQUENCY_TRANSITIONS_SQL = f"""
WITH months AS (
    SELECT {LOAN_ID}, {_FIRST_DAY_SQL} AS first_day,
        CASE WHEN bool_or({IS_DEFAULT_SQL}) THEN 'default'
            WHEN count(zero_balance_code) > 0 THEN 'ended'
            WHEN bool_or({DELINQUENCY_STATUS} = '2') THEN 'late_2' WHEN bool_or({DELINQUENCY_STATUS} = '1') THEN 'late_1'
            WHEN bool_or({DELINQUENCY_STATUS} = '0') THEN 'current' ELSE 'other' END AS state
    FROM performance GROUP BY 1, 2
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY reporting_year, from_state) AS move_share
FROM (
    SELECT year(a.first_day)::INT AS reporting_year, a.state AS from_state,
        coalesce(b.state, 'unreported') AS to_state, count(*) AS n_moves
    FROM months a LEFT JOIN months b
        ON a.{LOAN_ID} = b.{LOAN_ID} AND b.first_day = a.first_day + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's population stability index (PSI), new loans vs. the train split."""
    new_loans = materialize(deduplicate_loans(table(spark, folder, "new_loans")))
    return population_stability(filter_split(dataset(spark, folder), TRAIN), new_loans)


def _bins_sql(name: str) -> str:
    """Build SQL that bins a feature by level if categorical, or by train decile if numeric."""
    value_expr = (
        f"nullif({name}, {MISSING_CODES[name]!r})" if name in MISSING_CODES else name
    )
    if name in CATEGORICAL_FEATURES:
        return (
            f"SELECT '{name}' AS feature_name, {value_expr} AS bin, is_train FROM loans"
        )
    return f"""
    SELECT '{name}' AS feature_name, is_train, CASE WHEN {value_expr} IS NOT NULL
        THEN len(list_filter(cuts, lambda cut: cut < {name}))::VARCHAR END AS bin
    FROM loans, (
        SELECT list_transform(range(1, 10), lambda k: known[(k * len(known) + 9) // 10]) AS cuts
        FROM (SELECT list_sort(list({name})) AS known FROM loans WHERE is_train AND {value_expr} NOTNULL)
    )"""


_DRIFT_FEATURES = (*NUMERIC_FEATURES, FIRST_PAYMENT, *CATEGORICAL_FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH loans AS MATERIALIZED (
    SELECT *, true AS is_train FROM ({BUILD_DATASET_SQL}) WHERE flag = 'train'
    UNION ALL BY NAME SELECT DISTINCT *, false AS is_train FROM new_loans
), bins AS (
    SELECT feature_name, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b
    FROM ({" UNION ALL BY NAME ".join(map(_bins_sql, _DRIFT_FEATURES))}) GROUP BY feature_name, bin
), shares AS (
    SELECT *, greatest(a / sum(a) OVER feature, 0.0001) AS p,
        greatest(b / sum(b) OVER feature, 0.0001) AS q
    FROM bins WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_new, count(*) AS n_bins,
    CASE WHEN n_train > 0 AND n_new > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM shares GROUP BY 1"""


def vintage_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative incidence of default and other terminations by vintage and loan age."""
    loans = table(spark, folder, "origination")
    reports = table(spark, folder, "performance")
    return survival.vintage_curves(loans, reports)


VINTAGE_CURVES_SQL = f"""
WITH months AS (
    SELECT {LOAN_ID}, {REPORTING_MONTH} AS month, bool_or({IS_DEFAULT_SQL}) AS is_default,
        bool_or({IS_DEFAULT_SQL} OR zero_balance_code IS NOT NULL) AS is_exit
    FROM performance GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY {LOAN_ID} ORDER BY is_exit DESC, if(is_exit, month, -month)) = 1
), exits AS (
    SELECT first_payment_date // 100 AS vintage_year,
        12 * (month // 100 - first_payment_date // 100) + month % 100 - first_payment_date % 100
            AS age_months,
        count(*) AS n_exits, count(*) FILTER (is_default) AS n_defaults,
        count(*) FILTER (is_exit AND NOT is_default) AS n_ended,
        count(*) FILTER (NOT is_exit) AS n_censored
    FROM months JOIN origination USING ({LOAN_ID}) GROUP BY 1, 2
), at_risk AS (
    SELECT vintage_year, age_months,
        (sum(n_exits) OVER (PARTITION BY vintage_year ORDER BY age_months DESC))::BIGINT n_at_risk,
        n_defaults, n_ended, n_censored
    FROM exits
), steps AS (
    SELECT *, (n_at_risk - n_defaults - n_ended) / n_at_risk AS staying,
        coalesce(product(staying) OVER (PARTITION BY vintage_year ORDER BY age_months
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS survived
    FROM at_risk
)
SELECT * EXCLUDE (staying, survived), staying * survived AS survival,
    sum(n_defaults / n_at_risk * survived) OVER so_far AS cum_default,
    sum(n_ended / n_at_risk * survived) OVER so_far AS cum_ended
FROM steps WINDOW so_far AS (PARTITION BY vintage_year ORDER BY age_months)"""


def fetch_loan_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly reports as a bucketed table and look up those of defaulted test loans."""
    root = DataRoot.scratch(spark, "lookup")
    write_bucketed(root, "performance", table(spark, folder, "performance"))
    return loan_histories(
        root, filter_split(dataset(spark, folder), TEST).filter("defaulted = 1")
    )


FETCH_LOAN_HISTORIES_SQL = f"""
SELECT * FROM performance
WHERE {LOAN_ID} IN (SELECT {LOAN_ID} FROM ({BUILD_DATASET_SQL}) WHERE flag = 'test' AND defaulted = 1)"""
