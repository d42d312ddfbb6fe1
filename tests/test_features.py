import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit
from loanflow.features.dictionary import LevelDictionary
from loanflow.features.encoders import OrdinalEncoder, TargetEncoder
from loanflow.features.one_hot import OneHotEncoder, OneHotModel
from loanflow.features.preparation import (
    CANDIDATE_FEATURES,
    encode_loans,
    fit_dictionary,
)
from loanflow.features.scaling import MinMaxModel, MinMaxScaler
from loanflow.features.selection import FeatureFilter
from loanflow.operators.cleaning import clean_loans
from loanflow.queries.encoding import one_hot_columns
from loanflow.queries.tables import get_table_path
from loanflow.queries.tables import table as stored_table
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    LOAN_ID,
    MODEL_COLUMNS,
    NON_FEATURE_COLUMNS,
)
from tests.comparing import assert_same_rows, get_physical_plan

BATCH_LEVELS = ["R", "B", "C", "unseen", None]


@pytest.fixture
def train(table):
    rows = [("R", 1), ("R", 1), ("B", 0), ("R", 0), ("B", 1), ("C", 0)]
    return table(
        [(i, *row) for i, row in enumerate(rows)][::-1], "at int, c string, y int"
    )


@pytest.fixture
def batch(table):
    return table(list(enumerate(BATCH_LEVELS)), "at int, c string")


def collect_column(df, column):
    return [row[column] for row in sorted(df.collect())]


@pytest.mark.parametrize(
    ("rare_first", "codes"), [(False, [0, 1, 2]), (True, [2, 1, 0])]
)
def test_ordinal_encoding(train, batch, rare_first, codes):
    encoded = OrdinalEncoder(["c"], rare_first).fit(train).transform(batch)
    assert collect_column(encoded, "c_ord_enc") == [*codes, 3, 3]
    assert "Join" not in get_physical_plan(encoded)


@pytest.mark.parametrize(
    ("options", "codes"),
    [
        ({}, [5 / 6, 0.25, 0.5, 0.5, 0.5]),
        ({"drop_last": False}, [0.625, 0.5, 0.25, 0.5, 0.5]),
        ({"early_stop": 2}, [0.75, 0.25, 0.5, 0.5, 0.5]),
        ({"smoothing": 3, "prior": 0.2}, [0.52, 0.15, 0.2, 0.2, 0.2]),
        ({"smoothing": 0}, [1.0, 0.0, 0.5, 0.5, 0.5]),
    ],
    ids=str,
)
def test_target_encoding(train, batch, options, codes):
    encoded = TargetEncoder(["c"], "y", ["at"], **options).fit(train).transform(batch)
    assert collect_column(encoded, "c_enc") == pytest.approx(codes)


def test_large_dictionary_uses_sort_merge_join(spark, as_if_large):
    loans = spark.range(0, 900, 1, 4).selectExpr(
        "lpad(if(id < 300, 0, id), 3, '0') AS c"
    )
    encoded = OrdinalEncoder(["c"]).fit(loans).transform(loans)
    assert "SortMergeJoin" in get_physical_plan(encoded)
    assert_same_rows(
        encoded, [("000", 0)] * 300 + [(str(n), n - 299) for n in range(300, 900)]
    )


def test_one_hot_columns_are_fixed_at_fit_time(train, batch, root):
    model = OneHotModel.load(root.save("one_hot", OneHotEncoder(["c"]).fit(train)))
    wide = model.to_columns(batch)
    assert wide.columns == ["at", "c__B", "c__C", "c__R", "c__nan"]
    assert_same_rows(
        wide,
        [
            (0, 0, 0, 1, 0),
            (1, 1, 0, 0, 0),
            (2, 0, 1, 0, 0),
            (3, 0, 0, 0, 0),
            (4, 0, 0, 0, 1),
        ],
    )


def test_drop_first_uses_fitted_levels_regardless_of_batch(train, batch):
    model = OneHotEncoder(
        ["c"], separator=".", null_indicator=False, drop_first=True
    ).fit(train)
    wide = model.to_columns(batch.where("c = 'C' OR c IS NULL"), keep_inputs=True)
    assert wide.columns == ["at", "c", "c.C", "c.R"]
    assert_same_rows(wide, [(2, "C", 1, 0), (4, None, 0, 0)])


def test_sparse_one_hot_encoding_matches_pandas_reference(spark, odd_book):
    sparse = one_hot_columns(spark, odd_book).toPandas().sort_values(LOAN_ID)
    train_loans = pd.read_parquet(get_table_path(odd_book, "origination"))
    new_loans = (
        pd.read_parquet(get_table_path(odd_book, "new_loans"))
        .drop_duplicates()
        .sort_values(LOAN_ID)
    )
    expected = []
    for name in CATEGORICAL_FEATURES:
        expected += [
            new_loans[name] == level
            for level in sorted(train_loans[name].dropna().unique())
        ]
        expected.append(new_loans[name].isna())
    assert set(sparse.n_indicators) == {len(expected)}
    expected_positions = [
        [i for i, is_set in enumerate(indicators) if is_set]
        for indicators in zip(*expected)
    ]
    assert [list(positions) for positions in sparse.positions] == expected_positions


def test_colliding_one_hot_column_names_survive_round_trip(table, root):
    levels = ["B", "B ", "b", "b#2", "nan", None]
    loans = table(enumerate(levels), "at int, c string")
    model = OneHotEncoder(["c"]).fit(loans)
    stored = root.write("wide", model.to_columns(loans))
    indicators = model.indicators().orderBy("position").collect()
    assert [row.indicator_name for row in indicators] == [
        f"c__{level or 'nan'}" for level in levels
    ]
    assert stored.columns[1:] == [
        "c__B#0",
        "c__B ",
        "c__b#2",
        "c__b#2#3",
        "c__nan#4",
        "c__nan#5",
    ]
    selected = stored.select("at", *(row.table_column for row in indicators))
    assert_same_rows(
        selected, [(i, *(int(i == j) for j in range(6))) for i in range(6)]
    )


def test_sparse_one_hot_encoding_supports_high_cardinality(spark):
    loans = spark.range(20_000).selectExpr("id", "lpad(id, 5, '0') AS c")
    sparse = OneHotEncoder(["c"]).fit(loans).to_sparse(loans)
    assert (
        sparse.where("n_indicators = 20001 AND positions = array(id)").count() == 20_000
    )


def test_feature_filter_drops_column_correlated_with_dropped_column(table):
    df = table(
        [
            (1, 2, 1, 5, 1),
            (-1, 0, 1, 5, None),
            (1, 0, -1, 5, None),
            (-1, -2, -1, 5, None),
        ],
        "x int, y int, w int, k int, n int",
    )
    assert FeatureFilter(df.columns).fit(df).transform(df).columns == ["x"]
    assert FeatureFilter(df.columns, max_correlation=None).fit(df).dropped == ["k", "n"]


def test_scaler_does_not_clip_and_drops_constant_and_all_null_columns(table):
    schema = "x int, flat int, never int"
    train_df = table([(-10, 7, None), (None, 7, None), (10, 7, None)], schema)
    scaled = (
        MinMaxScaler(train_df.columns)
        .fit(train_df)
        .transform(table([(-20, 8, 1), (0, 8, 1), (20, 8, 1), (None, 8, 1)], schema))
    )
    assert_same_rows(scaled, [(-0.5,), (0.5,), (1.5,), (None,)])


def test_stages_support_pipeline_save_and_load(train, batch, root):
    stages = [
        TargetEncoder(["c"], "y", ["at"], with_ordinal=True),
        MinMaxScaler(["c_enc"]),
    ]
    fitted = Pipeline.load(root.save("recipe", Pipeline(stages=stages))).fit(train)
    loaded = PipelineModel.load(root.save("fitted", fitted))
    assert collect_column(loaded.transform(batch), "c_enc") == pytest.approx(
        [1, 0, *[3 / 7] * 3]
    )
    assert_same_rows(loaded.transform(batch), fitted.transform(batch))


def test_saved_stage_cannot_be_overwritten_or_loaded_as_wrong_type(root):
    path = root.save("bounds", MinMaxModel({"x": [0.0, 1.0]}))
    with pytest.raises(FileExistsError):
        MinMaxModel({}).save(path)
    with pytest.raises(TypeError, match="MinMaxModel"):
        LevelDictionary.load(path)


def test_clean_loans_casts_features_to_expected_types(spark, odd_book):
    loans = stored_table(spark, odd_book, "origination").select(*MODEL_COLUMNS)
    retyped = loans.withColumn("credit_score", col("credit_score").cast("double"))
    assert clean_loans(retyped).dtypes == clean_loans(loans).dtypes
    assert_same_rows(clean_loans(retyped), clean_loans(loans))


def test_target_encoding_is_null_for_empty_training_set(spark, odd_book):
    loans = stored_table(spark, odd_book, "origination").withColumn("defaulted", lit(1))
    encoded = encode_loans(loans, fit_dictionary(loans.limit(0)))
    assert_same_rows(
        encoded.select("channel_ord_enc", "channel_enc").distinct(), [(0, None)]
    )


def test_candidate_features_exclude_labels():
    assert len(set(CANDIDATE_FEATURES)) == 46
    assert not set(CANDIDATE_FEATURES) & set(NON_FEATURE_COLUMNS)
