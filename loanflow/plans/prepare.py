"""Build and write the model-ready table from loans and monthly reports, in resumable stages."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from loanflow.features.preparation import FeatureModel, FeaturePreparation
from loanflow.operators.combine import union_all
from loanflow.operators.labels import LABEL_INPUTS, label_loans
from loanflow.operators.splits import DatasetSplit, build_modelling_table, filter_split
from loanflow.plans.labels import DEFAULT_LABELS, PROGRESS_LABELS, LabelTables
from loanflow.schemas import DEFAULTED, TRAIN
from loanflow.sources.files import listing_digest
from loanflow.sources.loan_files import LoanFiles
from loanflow.sources.storage import DataRoot

log = logging.getLogger(__name__)

UNSCALED = "unscaled"
SCALED = "scaled"
FEATURE_STATE = "feature_state"
STAGE_TABLES = (DEFAULT_LABELS, PROGRESS_LABELS, UNSCALED, SCALED)

_PROGRESS_FILE = "preparation.json"


@dataclass(frozen=True)
class PreparedData:
    """The fitted feature model and the stored tables covering all splits, one row per loan."""

    model: FeatureModel
    unscaled: DataFrame
    scaled: DataFrame


class PreparationJob:
    """A single run of the preparation job.

    With ``resume``, stages completed by a previous run are read instead of rebuilt. A stage is
    reused only if that run had identical input files and split configuration, checkpointed the
    stage, and committed its tables. Rebuilding a stage invalidates all downstream stages.
    """

    def __init__(
        self,
        root: DataRoot,
        inputs: LoanFiles,
        split: DatasetSplit = DatasetSplit(),
        resume: bool = False,
    ):
        root.protect(
            [inputs.origination, inputs.performance], [*STAGE_TABLES, FEATURE_STATE]
        )
        self.root = root
        self.inputs = inputs
        self.split = split
        self.reused: list[str] = []
        input_digest = listing_digest(
            root.spark, [inputs.origination, inputs.performance]
        )
        self._settings = {
            "inputs": asdict(inputs),
            "files": input_digest,
            "split": asdict(split),
        }
        self._finished: list[str] = []
        self._reusable = self._finished_earlier() if resume else []
        self._model: FeatureModel | None = None

    def labels(self) -> DataFrame:
        """Return the stored labels, building them if needed. No other stage scans the reports."""
        tables = LabelTables(self.root)
        self._stage(
            [DEFAULT_LABELS, PROGRESS_LABELS],
            lambda: tables.write(
                label_loans(self.inputs.reports(self.root.spark, LABEL_INPUTS))
            ),
        )
        return tables.read()

    def dataset(self) -> DataFrame:
        """Build the modelling table using the stored labels."""
        return build_modelling_table(
            self.inputs.loans(self.root.spark), self.labels(), self.split
        )

    def run(self) -> PreparedData:
        """Run all remaining stages and return the prepared data."""
        self.labels()
        self._stage([UNSCALED], self._fit_and_encode)
        model = self._fitted()
        unscaled_df = self.root.read(UNSCALED)
        scaled_df = model.scaling.transform(unscaled_df)
        self._stage([SCALED], lambda: self.root.write(SCALED, scaled_df))
        return PreparedData(
            model, unscaled_df, self.root.read(SCALED, scaled_df.schema)
        )

    def stage_report(self) -> DataFrame:
        """Return one row per completed table, with its size and whether this run ``reused`` it."""

        def summarize_table(table_name: str) -> DataFrame:
            df = self.root.read(table_name)
            has_label = DEFAULTED in df.columns
            n_defaults = count_if(col(DEFAULTED) == 1) if has_label else lit(None)
            return df.agg(
                lit(table_name).alias("stage_name"),
                count("*").alias("n_rows"),
                n_defaults.cast("bigint").alias("n_defaults"),
                lit(len(self._features_in(table_name))).alias("n_features"),
                lit(table_name in self.reused).alias("reused"),
            )

        return union_all(*map(summarize_table, self._finished))

    def _features_in(self, table_name: str) -> list[str]:
        if table_name == UNSCALED:
            return list(self._fitted().scaling.bounds)
        return self._fitted().features if table_name == SCALED else []

    def _fitted(self) -> FeatureModel:
        self._model = self._model or FeatureModel.load(self.root.path(FEATURE_STATE))
        return self._model

    def _fit_and_encode(self) -> None:
        dataset = self.dataset()
        self._model = FeaturePreparation().fit(filter_split(dataset, TRAIN))
        self.root.save(FEATURE_STATE, self._model)
        self.root.write(UNSCALED, self._model.unscaled(dataset))

    def _stage(self, tables: list[str], build: Callable[[], object]) -> None:
        if tables[0] in self._finished:
            return
        if all(
            name in self._reusable and self.root.is_committed(name) for name in tables
        ):
            log.info("reusing %s", ", ".join(tables))
            self.reused += tables
            self._finished += tables
            return
        log.info("building %s", ", ".join(tables))
        # Invalidate downstream stages before overwriting the tables they depend on.
        self._reusable = []
        self._record()
        build()
        self._finished += tables
        self._record()

    def _record(self) -> None:
        self.root.write_json(
            _PROGRESS_FILE, {**self._settings, "finished": self._finished}
        )

    def _finished_earlier(self) -> list[str]:
        checkpoint = self.root.read_json(_PROGRESS_FILE, default={})
        finished_tables = checkpoint.pop("finished", [])
        return finished_tables if checkpoint == self._settings else []
