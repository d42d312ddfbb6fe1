"""Queries that transform the modelling table into model-ready features."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.features.preparation import (
    CANDIDATE_FEATURES,
    FeatureModel,
    FeaturePreparation,
    encode_loans,
    fit_dictionary,
)
from loanflow.features.selection import MAX_CORRELATION
from loanflow.operators.correlation import correlation_matrix, correlation_with
from loanflow.operators.splits import filter_split
from loanflow.plans.prepare import FEATURE_STATE, UNSCALED, PreparationJob
from loanflow.plans.score import deduplicate_loans
from loanflow.queries.cleaning import cleaned_sql
from loanflow.queries.encoding import (
    LEVEL_HISTORIES_SQL,
    ORDINAL_CODES_SQL,
    TARGET_CODES_SQL,
)
from loanflow.queries.labels import BUILD_LABELS_SQL
from loanflow.queries.splits import BUILD_DATASET_SQL, dataset
from loanflow.queries.tables import each, get_typed_loan_files, table
from loanflow.schemas import DEFAULTED, SPLIT_FLAG, LOAN_ID, NON_FEATURE_COLUMNS, TRAIN
from loanflow.sources.storage import DataRoot


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs; null if either input is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


def _encoded_sql(source_sql: str) -> str:
    return f"SELECT *, {ORDINAL_CODES_SQL}, {TARGET_CODES_SQL} FROM {source_sql} l"


def _unpivot_features_sql(source_sql: str, id_columns: str) -> str:
    return f"""
    SELECT {id_columns}, unnest([{each("'{c}'", CANDIDATE_FEATURES)}]) AS feature_name,
        unnest(range(1, {len(CANDIDATE_FEATURES) + 1}))::INT AS feature_no,
        unnest([{each("{c}::DOUBLE", CANDIDATE_FEATURES)}]) AS value
    FROM {source_sql}"""


FEATURE_STAGES_SQL = f"""
WITH cleaned AS MATERIALIZED ({cleaned_sql(f"({BUILD_DATASET_SQL})")}),
fitted AS MATERIALIZED (SELECT * FROM cleaned WHERE flag = 'train'),
codes AS MATERIALIZED (
    SELECT column_name, level_value,
        (row_number() OVER (
            PARTITION BY column_name ORDER BY n_loans DESC, level_value) - 1)::INT AS ord_enc,
        (sum(if(place < n_loans, defaulted, 0)) + prior_rate) / n_loans AS enc
    FROM ({LEVEL_HISTORIES_SQL}) GROUP BY column_name, level_value, n_loans, prior_rate
),
encoded AS MATERIALIZED ({_encoded_sql("cleaned")}),
cells AS MATERIALIZED ({_unpivot_features_sql("encoded", f"{LOAN_ID}, flag, defaulted")}),
pairs AS (
    SELECT a.feature_name AS feature_1, b.feature_name AS feature_2,
        {pearson_sql("a.value", "b.value")} AS r
    FROM cells a JOIN cells b USING ({LOAN_ID}, flag)
    WHERE flag = 'train' AND a.feature_no < b.feature_no GROUP BY 1, 2
),
judged AS (
    SELECT *, CASE WHEN std_value < 1e-13 THEN 'zero_variance'
        WHEN max_corr > 0.7 THEN 'correlated' END AS reason
    FROM (
        SELECT feature_name, feature_no, min(value) AS low, max(value) AS high,
            if(low = high AND count(*) > 1, 0, stddev_samp(value)) AS std_value
        FROM cells WHERE flag = 'train' GROUP BY 1, 2
    ) LEFT JOIN (
        SELECT feature_2 AS feature_name, max(abs(r)) AS max_corr FROM pairs GROUP BY 1
    ) USING (feature_name)
),
bounds AS (SELECT feature_name, low, high FROM judged WHERE reason IS NULL AND low < high)"""


def _build_encoded_dataset(spark: SparkSession, folder: str) -> DataFrame:
    loans = dataset(spark, folder)
    return encode_loans(loans, fit_dictionary(filter_split(loans, TRAIN)))


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the modelling table as 46 numeric candidate features, fitting encoders on train."""
    loans = dataset(spark, folder)
    dictionary = fit_dictionary(filter_split(loans, TRAIN))
    DataRoot.scratch(spark, "encoding").save("dictionary", dictionary)
    return encode_loans(loans, dictionary).selectExpr(
        *NON_FEATURE_COLUMNS, *CANDIDATE_FEATURES
    )


ENCODE_FEATURES_SQL = f"""{FEATURE_STAGES_SQL}
SELECT {each("{c}", NON_FEATURE_COLUMNS + CANDIDATE_FEATURES)} FROM encoded"""


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate all candidate feature pairs on train and flag those above the drop threshold."""
    train_df = filter_split(_build_encoded_dataset(spark, folder), TRAIN)
    return correlation_matrix(train_df, CANDIDATE_FEATURES, upper_only=True).selectExpr(
        "column_1 AS feature_1",
        "column_2 AS feature_2",
        "correlation",
        f"coalesce(abs(correlation) > {MAX_CORRELATION}, false) AS too_high",
    )


FEATURE_CORRELATIONS_SQL = f"""{FEATURE_STAGES_SQL}
SELECT feature_1, feature_2, if(abs(r) < 1e-9, 0, r) AS correlation,
    coalesce(abs(r) > 0.7, false) AS too_high
FROM pairs"""


def feature_label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate feature's correlation with the default label, per split.

    A weaker correlation outside the training split indicates overfitting.
    """
    corr_df = correlation_with(
        _build_encoded_dataset(spark, folder),
        CANDIDATE_FEATURES,
        DEFAULTED,
        [SPLIT_FLAG],
    )
    return corr_df.selectExpr(
        "column_name AS feature_name", SPLIT_FLAG, "n_rows AS n_loans", "correlation"
    )


FEATURE_LABEL_CORRELATIONS_SQL = f"""{FEATURE_STAGES_SQL}
SELECT feature_name, flag, n_loans, if(abs(r) < 1e-9, 0, r) AS correlation
FROM (
    SELECT feature_name, flag, count(*) AS n_loans, {pearson_sql("value", "defaulted")} AS r
    FROM cells GROUP BY 1, 2
)"""


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save the selected features and report each candidate's status and drop reason."""
    loans = dataset(spark, folder)
    root = DataRoot.scratch(spark, "selection")
    model = FeaturePreparation().fit(filter_split(loans, TRAIN))
    root.save("selection", model.selection)
    root.write(UNSCALED, model.unscaled(loans))
    return model.selection.report(spark).selectExpr(
        "column_name AS feature_name",
        "column_no AS feature_no",
        "std_value",
        "max_corr",
        "CASE WHEN zero_variance THEN 'zero_variance' WHEN correlated THEN 'correlated' END reason",
        "NOT dropped AS kept",
    )


SELECT_FEATURES_SQL = f"""{FEATURE_STAGES_SQL}
SELECT feature_name, feature_no, std_value, max_corr, reason, reason IS NULL AS kept FROM judged"""


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job and return each loan's selected features, unscaled and scaled."""
    prepared = PreparationJob(
        DataRoot.scratch(spark, "preparation"), get_typed_loan_files(folder)
    ).run()
    unpivoted_df = prepared.model.scaling.to_rows(
        prepared.unscaled, [LOAN_ID, SPLIT_FLAG, DEFAULTED]
    )
    return unpivoted_df.select(
        LOAN_ID, "feature_name", SPLIT_FLAG, DEFAULTED, "unscaled_value", "scaled_value"
    )


PREPARE_FEATURES_SQL = f"""{FEATURE_STAGES_SQL}
SELECT {LOAN_ID}, feature_name, flag, defaulted, value AS unscaled_value,
    (value - low) / (high - low) AS scaled_value
FROM cells JOIN bounds USING (feature_name)"""


def resume_from_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job through the label stage, resume it and return the stage report."""
    root = DataRoot.scratch(spark, "preparation")
    loan_files = get_typed_loan_files(folder)
    PreparationJob(root, loan_files).labels()
    resumed_job = PreparationJob(root, loan_files, resume=True)
    resumed_job.run()
    return resumed_job.stage_report()


RESUME_FROM_STAGES_SQL = f"""{FEATURE_STAGES_SQL}, labels AS ({BUILD_LABELS_SQL})
SELECT 'default_labels' AS stage_name, count(*) AS n_rows,
    count(*) FILTER (defaulted = 1) AS n_defaults, 0 AS n_features, true AS reused
FROM labels
UNION ALL SELECT 'progress_labels', count(*), NULL, 0, true FROM labels WHERE has_progress
UNION ALL SELECT 'unscaled', count(*), count(*) FILTER (defaulted = 1),
    (SELECT count(*)::INT FROM judged WHERE reason IS NULL), false
FROM cleaned
UNION ALL SELECT 'scaled', count(*), count(*) FILTER (defaulted = 1),
    (SELECT count(*)::INT FROM bounds), false
FROM cleaned"""


def apply_saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the feature model, then apply it to the new loans."""
    fitted_model = FeaturePreparation().fit(filter_split(dataset(spark, folder), TRAIN))
    model = FeatureModel.load(
        DataRoot.scratch(spark, "features").save(FEATURE_STATE, fitted_model)
    )
    unscaled_df = model.unscaled(deduplicate_loans(table(spark, folder, "new_loans")))
    return model.scaling.to_rows(unscaled_df, [LOAN_ID])


_ENCODED_NEW_LOANS_SQL = _encoded_sql(
    f"({cleaned_sql('(SELECT DISTINCT * FROM new_loans)')})"
)

APPLY_SAVED_FEATURES_SQL = f"""{FEATURE_STAGES_SQL}
SELECT {LOAN_ID}, feature_name, value AS unscaled_value, (value - low) / (high - low) AS scaled_value
FROM ({_unpivot_features_sql(f"({_ENCODED_NEW_LOANS_SQL})", LOAN_ID)}) JOIN bounds USING (feature_name)"""
