"""End-to-end preparation of model-ready features from origination columns, as one fitted stage."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from loanflow.features.dictionary import LevelDictionary
from loanflow.features.encoders import ORDINAL, TARGET, TargetEncoder
from loanflow.features.scaling import MinMaxModel
from loanflow.features.selection import (
    MAX_CORRELATION,
    FeatureFilter,
    FeatureFilterModel,
)
from loanflow.features.stage import SavedStage
from loanflow.frames import add_codegen_barrier
from loanflow.operators.cleaning import SELLER_SERVICER_MATCH, clean_loans, missing_flag
from loanflow.schemas import (
    CATEGORICAL_FEATURES,
    CREDIT_SCORE,
    FIRST_PAYMENT,
    NUMERIC_FEATURES,
)

# Listed in priority order: when two features are correlated, the later one is dropped.
CANDIDATE_FEATURES = (
    CREDIT_SCORE,
    FIRST_PAYMENT,
    *(name for name in NUMERIC_FEATURES if name != CREDIT_SCORE),
    SELLER_SERVICER_MATCH,
    *map(missing_flag, CATEGORICAL_FEATURES),
    *(f"{name}_{ORDINAL}" for name in CATEGORICAL_FEATURES),
    *(f"{name}_{TARGET}" for name in CATEGORICAL_FEATURES),
    *map(missing_flag, NUMERIC_FEATURES),
)


def fit_dictionary(train_df: DataFrame) -> LevelDictionary:
    """Clean the labelled loans and fit ordinal and target encodings."""
    return TargetEncoder(with_ordinal=True).fit(clean_loans(train_df))


def encode_loans(loans: DataFrame, dictionary: LevelDictionary) -> DataFrame:
    """Replace the raw features with all candidate features; other columns pass through."""
    replaced_cols = {*CANDIDATE_FEATURES, *CATEGORICAL_FEATURES}
    passthrough_cols = [name for name in loans.columns if name not in replaced_cols]
    cleaned = add_codegen_barrier(clean_loans(loans))
    return dictionary.transform(cleaned).selectExpr(
        *passthrough_cols, *CANDIDATE_FEATURES
    )


@dataclass(eq=False)
class FeatureModel(Model, SavedStage):
    """Cleans, encodes, selects and scales features. Each loan is transformed independently."""

    dictionary: LevelDictionary
    selection: FeatureFilterModel
    scaling: MinMaxModel

    @property
    def features(self) -> list[str]:
        """The names of the model-ready columns, in order."""
        return self.scaling.scaled

    def unscaled(self, loans: DataFrame) -> DataFrame:
        """Return the selected features before scaling."""
        return self.selection.transform(encode_loans(loans, self.dictionary))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaling.transform(self.unscaled(dataset))


@dataclass(eq=False)
class FeaturePreparation(Estimator, SavedStage):
    """Fits a `FeatureModel`. Pass only the training split.

    One scan fits all encoders; a second computes both the feature selection and the scaling bounds.
    """

    max_correlation: float | None = MAX_CORRELATION

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        dictionary = fit_dictionary(dataset)
        selector = FeatureFilter(
            CANDIDATE_FEATURES, max_correlation=self.max_correlation
        )
        selection = selector.fit(encode_loans(dataset, dictionary))
        return FeatureModel(dictionary, selection, MinMaxModel(selection.kept_bounds))
