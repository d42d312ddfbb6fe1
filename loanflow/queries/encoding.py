"""Individual feature transformers, fitted on closed loans and applied to a batch of new loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from loanflow.features import synthesis
from loanflow.features.encoders import OrdinalEncoder, TargetEncoder
from loanflow.features.one_hot import OneHotEncoder
from loanflow.features.scaling import MinMaxScaler
from loanflow.frames import materialize
from loanflow.operators import levels
from loanflow.operators.cleaning import codes_to_null
from loanflow.operators.labels import attach_labels, label_loans
from loanflow.operators.missingness import drop_null_columns
from loanflow.queries.cleaning import CODES_TO_NULL_SQL
from loanflow.queries.labels import BUILD_LABELS_SQL
from loanflow.queries.tables import each, table
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    FIRST_PAYMENT,
    LOAN_ID,
    MODEL_COLUMNS,
    NEW_LOANS_SCHEMA,
    NUMERIC_FEATURES,
    PROGRESS,
    TIME_ORDER,
)
from loanflow.sources.storage import DataRoot

_SCALED_COLUMNS = [
    name for name in MODEL_COLUMNS if name in (FIRST_PAYMENT, *NUMERIC_FEATURES)
]


def levels_sql(loans: str) -> str:
    """Build SQL that unpivots a table or subquery to one row per loan and non-null category."""
    features = each("{c}", CATEGORICAL_FEATURES)
    return (
        f"SELECT * FROM {loans} UNPIVOT (level_value FOR column_name IN ({features}))"
    )


def codes_sql(code_column: str, fallback: str) -> str:
    """Build a select list that looks up encodings for loans ``l`` in the ``codes`` table."""
    lookup_sql = f"SELECT {code_column} FROM codes WHERE column_name = '{{c}}' AND level_value = l.{{c}}"
    return each(
        f"coalesce(({lookup_sql}), {fallback}) AS {{c}}_{code_column}",
        CATEGORICAL_FEATURES,
    )


ORDINAL_CODES_SQL = codes_sql(
    "ord_enc", "(SELECT count(*)::INT FROM codes WHERE column_name = '{c}')"
)


def _load_new_loan_levels(spark: SparkSession, folder: str) -> DataFrame:
    return (
        table(spark, folder, "new_loans")
        .selectExpr(LOAN_ID, *CATEGORICAL_FEATURES)
        .distinct()
    )


def _load_labelled_levels(spark: SparkSession, folder: str) -> DataFrame:
    loans = table(spark, folder, "origination").selectExpr(
        *TIME_ORDER, *CATEGORICAL_FEATURES
    )
    labels = label_loans(table(spark, folder, "performance"))
    return materialize(
        attach_labels(loans, labels, require_progress=False).drop(PROGRESS)
    )


def _save_and_apply(model, spark: SparkSession, folder: str) -> DataFrame:
    DataRoot.scratch(spark, "encoder").save("dictionary", model)
    return model.transform(_load_new_loan_levels(spark, folder)).drop(
        *CATEGORICAL_FEATURES
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans per level of each categorical feature."""
    return levels.value_counts(
        table(spark, folder, "origination"), CATEGORICAL_FEATURES
    )


VALUE_COUNTS_SQL = f"""
SELECT column_name, level_value, count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS level_share
FROM ({levels_sql("origination")}) GROUP BY 1, 2"""


def unseen_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return levels found in new loans but not in closed loans; these would get fallback codes."""
    known_levels = levels.level_counts(
        table(spark, folder, "origination"), CATEGORICAL_FEATURES
    )
    batch = materialize(_load_new_loan_levels(spark, folder))
    return levels.unseen_levels(batch, known_levels, CATEGORICAL_FEATURES)


UNSEEN_LEVELS_SQL = f"""
SELECT column_name, level_value, count(DISTINCT {LOAN_ID}) AS n_loans,
    count(DISTINCT {LOAN_ID}) / (SELECT count(DISTINCT {LOAN_ID}) FROM new_loans) AS batch_share
FROM ({levels_sql("new_loans")}) ANTI JOIN ({VALUE_COUNTS_SQL}) USING (column_name, level_value)
GROUP BY 1, 2"""


def _ordinal_sql(direction: str) -> str:
    return f"""
    WITH codes AS (
        SELECT *, (row_number() OVER (
            PARTITION BY column_name ORDER BY n_loans {direction}, level_value) - 1)::INT AS ord_enc
        FROM ({VALUE_COUNTS_SQL})
    )
    SELECT {LOAN_ID}, {ORDINAL_CODES_SQL} FROM (SELECT DISTINCT * FROM new_loans) l"""


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode new loans by level frequency among closed loans, most frequent first."""
    return _save_and_apply(
        OrdinalEncoder().fit(table(spark, folder, "origination")), spark, folder
    )


ORDINAL_ENCODE_SQL = _ordinal_sql("DESC")


def ordinal_encode_rare_first(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode new loans by level frequency among closed loans, least frequent first."""
    model = OrdinalEncoder(rare_first=True).fit(table(spark, folder, "origination"))
    return _save_and_apply(model, spark, folder)


ORDINAL_ENCODE_RARE_FIRST_SQL = _ordinal_sql("ASC")


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode new loans with each level's smoothed default rate among closed loans."""
    return _save_and_apply(
        TargetEncoder().fit(_load_labelled_levels(spark, folder)), spark, folder
    )


LEVEL_HISTORIES_SQL = f"""
SELECT column_name, level_value, defaulted, prior_rate,
    count(*) OVER (PARTITION BY column_name, level_value) AS n_loans,
    row_number() OVER (
        PARTITION BY column_name, level_value ORDER BY first_payment_date, {LOAN_ID}) AS place
FROM ({levels_sql("(SELECT *, avg(defaulted) OVER () AS prior_rate FROM fitted)")})"""

TARGET_CODES_SQL = codes_sql("enc", "(SELECT avg(defaulted) FROM fitted)")

TARGET_ENCODE_SQL = f"""
WITH fitted AS (SELECT * FROM origination JOIN ({BUILD_LABELS_SQL}) USING ({LOAN_ID})),
codes AS (
    SELECT column_name, level_value,
        (sum(if(place < n_loans, defaulted, 0)) + prior_rate) / n_loans AS enc
    FROM ({LEVEL_HISTORIES_SQL}) GROUP BY column_name, level_value, n_loans, prior_rate
)
SELECT {LOAN_ID}, {TARGET_CODES_SQL} FROM (SELECT DISTINCT * FROM new_loans) l"""


def target_encode_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each level's smoothed default rate over its earliest loans and over all its loans."""
    rates = TargetEncoder(early_stop=100).level_rates(
        _load_labelled_levels(spark, folder)
    )
    return rates.withColumnRenamed("enc", "enc_prefix")


TARGET_ENCODE_PREFIX_SQL = f"""
WITH fitted AS (SELECT * FROM origination JOIN ({BUILD_LABELS_SQL}) USING ({LOAN_ID}))
SELECT column_name, level_value, n_loans, n_used, prior_rate,
    (sum(if(place <= n_used, defaulted, 0)) + prior_rate) / (n_used + 1) AS enc_prefix,
    (sum(defaulted) + prior_rate) / (n_loans + 1) AS enc_all
FROM (SELECT *, least(n_loans - 1, 99) AS n_used FROM ({LEVEL_HISTORIES_SQL}))
GROUP BY column_name, level_value, n_loans, n_used, prior_rate"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active one-hot indicator for each new loan and categorical feature."""
    root = DataRoot.scratch(spark, "one-hot")
    model = OneHotEncoder().fit(table(spark, folder, "origination"))
    root.save("indicators", model)
    encoded = model.transform(_load_new_loan_levels(spark, folder)).drop(
        *CATEGORICAL_FEATURES
    )
    return model.to_rows(root.write("encoded", encoded), LOAN_ID)


ONE_HOT_ENCODE_SQL = f"""
WITH codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level_value) - 1 AS place
    FROM ({VALUE_COUNTS_SQL})
), cells AS (
    SELECT DISTINCT {LOAN_ID}, column_name, level_value FROM new_loans
    UNPIVOT INCLUDE NULLS (level_value FOR column_name IN ({each("{c}", CATEGORICAL_FEATURES)}))
)
SELECT {LOAN_ID}, column_name,
    column_name || '__' || if(level_value IS NULL, 'nan', codes.level_value) AS indicator_name,
    if(level_value IS NULL, coalesce(k, 0), place)::INT AS indicator_no,
    (coalesce(k, 0) + 1)::INT AS n_indicators
FROM cells LEFT JOIN codes USING (column_name, level_value)
LEFT JOIN (SELECT column_name, count(*) AS k FROM codes GROUP BY 1) USING (column_name)"""


def one_hot_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each new loan's ten categorical features as a single sparse vector.

    Also writes the table of indicator names.
    """
    root = DataRoot.scratch(spark, "one-hot")
    model = OneHotEncoder().fit(table(spark, folder, "origination"))
    root.store("indicator_names", model.indicators())
    return root.write("encoded", model.to_sparse(_load_new_loan_levels(spark, folder)))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale new loans' numeric features using closed-loan bounds, without clipping."""
    root = DataRoot.scratch(spark, "scaling")
    model = MinMaxScaler(_SCALED_COLUMNS).fit(
        codes_to_null(table(spark, folder, "origination"))
    )
    root.save("bounds", model)
    batch = codes_to_null(table(spark, folder, "new_loans")).selectExpr(
        LOAN_ID, *_SCALED_COLUMNS
    )
    scaled = root.write("scaled", drop_null_columns(model.transform(batch)).distinct())
    scaled_fields = [StructField(name, DoubleType()) for name in _SCALED_COLUMNS]
    return scaled.to(StructType([NEW_LOANS_SCHEMA[LOAN_ID], *scaled_fields]))


_MINMAX_SCALE_TEMPLATE = """
    ({c} - (SELECT min({c}) FROM fitted)) / (SELECT nullif(max({c}) - min({c}), 0) FROM fitted)
    AS {c}"""

MINMAX_SCALE_SQL = f"""
WITH fitted AS (SELECT {CODES_TO_NULL_SQL} FROM origination)
SELECT {LOAN_ID}, {each(_MINMAX_SCALE_TEMPLATE, _SCALED_COLUMNS)}
FROM (SELECT DISTINCT {CODES_TO_NULL_SQL} FROM new_loans)"""


def synthesize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive date and note-length features for new loans and write them joined to source rows."""
    new_loans = table(spark, folder, "new_loans")
    prefixes = {"received_at": "received", "underwriter_note": "note"}
    derived = synthesis.derived_features(new_loans, ["underwriter_note"], prefixes)
    features = materialize(synthesis.feature_table(new_loans, derived).distinct())
    joined = synthesis.join_to_source(features, materialize(new_loans.distinct()))
    DataRoot.scratch(spark, "synthesis").write("synthesized", joined)
    return features.selectExpr(LOAN_ID, *derived)


SYNTHESIZE_FEATURES_SQL = f"""
SELECT DISTINCT {LOAN_ID}, year(received_at)::INT AS received_year,
    month(received_at)::INT AS received_month, day(received_at)::INT AS received_day,
    (isodow(received_at) - 1)::INT AS received_weekday,
    length(underwriter_note)::INT AS note_characters,
    len(regexp_extract_all(underwriter_note, '[^ \\t\\r\\n]+'))::INT AS note_words
FROM new_loans"""
