"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The feature lexicon is learned from the labelled data, so it covers the same languages. To avoid
target leakage, which would make training texts look more toxic than unseen ones, the labelled
texts are split into folds and each is featurized with a lexicon built from the other folds. The
trees are fitted on all folds but one, which is held out for calibration.

The lexicon grows with the vocabulary, so tasks read it from a table in shared storage.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from loanflow.frames import materialize, create_small_df
from loanflow.llm.batches import apply_row_udf, to_utf8_bytes, with_computed_column
from loanflow.llm.side_tables import TaskReader, make_task_reader
from loanflow.llm.toxicity_features import extract_features, extract_terms
from loanflow.sources.storage import DataRoot

N_FOLDS = 5
_CALIBRATION_FOLD, _CALIBRATION_DIGITS = 0, 4

# A fitted lexicon also has one column per fold, holding each term's out-of-fold evidence.
_LEXICON = "toxicity_lexicon"
_LEXICON_COLUMNS = "term string, evidence double"
_OUT_OF_FOLD_COLS = [f"without_{fold}" for fold in range(N_FOLDS)]

# A term's evidence is the Wilson lower bound, at this z-score, on the toxic rate of its texts.
_WILSON_Z = 2.5
_MIN_TOXIC_TEXTS = 2
_MAX_BUFFERED_TERMS = 500_000
_ROWS_PER_TASK = 25_000

# Weight of the raw score in the final score, to preserve ranking within a calibration step.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Up to ``max_labelled`` documents are sampled by a hash of their ids.

    The limit bounds the size of the label broadcast. The lexicon includes every term in the sample
    that exceeds the evidence threshold.
    """

    max_labelled: int = 200_000
    n_trees: int = 20
    max_depth: int = 4
    learning_rate: float = 0.2
    seed: int = 0


@dataclass
class _LazyLexicon:
    """A term-to-evidence mapping for one lexicon column, loaded lazily by each task."""

    read: TaskReader
    column: str = "evidence"

    @cached_property
    def terms(self) -> dict[str, float]:
        entries = self.read().select(["term", self.column]).drop_null()
        return dict(zip(*entries.to_pydict().values()))


@dataclass(frozen=True)
class ToxicityModel:
    """A GBT classifier and its calibrator, with a lexicon stored under ``home``.

    ``stages`` is None if the training labels did not include both classes.
    """

    home: DataRoot
    stages: PipelineModel | None
    base_rate: float

    @property
    def lexicon(self) -> DataFrame:
        """Each learned ``term`` with its ``evidence`` score, from 0 to 1."""
        return self.home.read(_LEXICON, _LEXICON_COLUMNS).filter("evidence IS NOT NULL")

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on ``docs`` joined to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

        Invalid and unmatched labels are ignored. An id with conflicting labels is treated as toxic.
        Examples are deduplicated before fitting the trees. If the training folds lack either class,
        the model always predicts the toxic base rate, or 0 if there are no labels.
        """
        root = DataRoot.scratch(docs.sparkSession, "toxicity")
        texts = root.write("labelled", _sample_labelled_texts(docs, labels, settings))
        n_texts = np.zeros((N_FOLDS, 2))
        for fold, label, count in texts.groupBy("fold", "label").count().collect():
            n_texts[fold, label] = count
        base_rate = float(n_texts[:, 1].sum() / max(n_texts.sum(), 1))
        if not np.delete(n_texts, _CALIBRATION_FOLD, axis=0).sum(axis=0).all():
            root.store(_LEXICON, create_small_df(root.spark, [], _LEXICON_COLUMNS))
            return cls(root, None, base_rate)

        lexicons = root.write(
            _LEXICON, _build_lexicons(texts, base_rate).hint("rebalance")
        )
        reader = make_task_reader(root, _LEXICON, lexicons.schema.toDDL())
        oof_lexicons = [_LazyLexicon(reader, name) for name in _OUT_OF_FOLD_COLS]
        features = apply_row_udf(
            partial(_out_of_fold_features, oof_lexicons),
            "array<double>",
            col("text"),
            col("fold"),
        )
        examples = materialize(
            texts.select("digest", "fold", "label", features.alias("features"))
            .distinct()
            .repartition(int(n_texts.sum()) // _ROWS_PER_TASK + 1, "digest")
            .sortWithinPartitions("digest", "label")
            .withColumn("features", array_to_vector("features"))
        )
        classifier = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=3,
            maxBins=64,
            seed=settings.seed,
        ).fit(examples.filter(col("fold") != _CALIBRATION_FOLD))

        holdout = _predict_raw_scores(
            classifier, examples.filter(col("fold") == _CALIBRATION_FOLD)
        )
        return cls(
            root, PipelineModel([classifier, _fit_calibration(holdout)]), base_rate
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text would be labelled toxic.

        Scoring is row-wise, uses only ``text`` and needs no shuffle. Null is treated as empty text.
        """
        if self.stages is None:
            return docs.withColumn("score", lit(self.base_rate))
        classifier, calibrator = self.stages.stages
        lexicon = _LazyLexicon(make_task_reader(self.home, _LEXICON, _LEXICON_COLUMNS))
        features = apply_row_udf(
            partial(_features, lexicon), "array<double>", col("text")
        )
        df, temp_col = with_computed_column(
            docs.select(struct("*").alias("row"), "text"), features
        )
        df = df.select("row", array_to_vector(temp_col).alias("features"))
        scored = calibrator.transform(_predict_raw_scores(classifier, df))
        score = col("calibrated") + _TIE_BREAK * (col("raw") - col("calibrated"))
        unpacked = scored.select("row.*", score.alias(temp_col))
        return unpacked.drop("score").withColumnRenamed(temp_col, "score")

    def save(self, root: DataRoot) -> None:
        """Save the model under ``root``."""
        if self.stages is not None:
            root.save("toxicity_stages", self.stages)
        root.store(_LEXICON, self.lexicon)
        metadata = {"base_rate": self.base_rate, "fitted": self.stages is not None}
        root.write_json("toxicity.json", metadata)

    @classmethod
    def load(cls, root: DataRoot) -> "ToxicityModel":
        """Load a saved model. The lexicon is copied so that a later `save` cannot overwrite it."""
        if (metadata := root.read_json("toxicity.json")) is None:
            raise FileNotFoundError(
                f"no toxicity model is stored under {root.location}"
            )
        stages = (
            PipelineModel.load(root.path("toxicity_stages"))
            if metadata["fitted"]
            else None
        )
        scratch_root = DataRoot.scratch(root.spark, "toxicity")
        scratch_root.store(_LEXICON, root.read(_LEXICON, _LEXICON_COLUMNS))
        return cls(scratch_root, stages, metadata["base_rate"])


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts and assign folds by text hash, so duplicates share a fold."""
    valid_labels = materialize(
        labels.select("doc_id", col("toxic").try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size to bound the input of the task that takes the limit.
    sample_key = pmod(
        xxhash64("doc_id", lit(settings.seed)), lit(max(valid_labels.count(), 1))
    )
    candidates = valid_labels.filter(sample_key < 2 * settings.max_labelled)
    sample = candidates.orderBy(sample_key, "doc_id").limit(settings.max_labelled)
    return (
        docs.select("doc_id", to_utf8_bytes(col("text")).alias("text"))
        .join(broadcast(sample), "doc_id")
        .select("text", "label", xxhash64("text", lit(settings.seed)).alias("digest"))
        .withColumn("fold", pmod("digest", lit(N_FOLDS)))
    )


def _build_lexicons(texts: DataFrame, base_rate: float) -> DataFrame:
    """Compute overall and out-of-fold evidence per term; null unless it exceeds the threshold."""
    counts = texts.select("text", "fold", "label").mapInArrow(
        _count_terms, "term string, fold bigint, label bigint, n bigint"
    )
    threshold = base_rate + (1 - base_rate) / 8
    cols = [*_OUT_OF_FOLD_COLS, "evidence"]
    evidence = (
        _wilson_lower_bound(col("fold") != fold).alias(name)
        for fold, name in enumerate(cols)
    )
    thresholded = {name: when(col(name) > threshold, col(name)) for name in cols}
    return (
        counts.groupBy("term")
        .agg(*evidence)
        .withColumns(thresholded)
        .dropna("all", subset=cols)
    )


def _wilson_lower_bound(condition: Column) -> Column:
    """Compute the Wilson lower bound on a term's toxic rate over rows matching ``condition``."""
    n_texts = F.sum(when(condition, col("n")))
    n_toxic = F.sum(when(condition, col("n") * col("label")))
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * sqrt(n_toxic * (1 - n_toxic / n_texts) + z_squared / 4)
    bound = (n_toxic + z_squared / 2 - margin) / (n_texts + z_squared)
    return when(n_toxic >= _MIN_TOXIC_TEXTS, bound).otherwise(0.0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by term, fold and label, flushing to bound memory use."""
    counts = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            (fold, label), terms = counts.popitem()
            if terms:
                key_cols = {
                    "fold": np.full(len(terms), fold),
                    "label": np.full(len(terms), label),
                }
                yield pa.record_batch(
                    {"term": list(terms), **key_cols, "n": list(terms.values())}
                )

    for batch in batches:
        keys = zip(batch["fold"].to_pylist(), batch["label"].to_pylist())
        for text, key in zip(batch["text"], keys):
            counts[key].update(extract_terms(text.as_py().decode(errors="replace")))
            if sum(map(len, counts.values())) > _MAX_BUFFERED_TERMS:
                yield from flush()
    yield from flush()


def _features(lexicon: _LazyLexicon, text: bytes) -> list[float]:
    return extract_features(text.decode(errors="replace"), lexicon.terms)


def _out_of_fold_features(
    without_fold: list[_LazyLexicon], text: bytes, fold: int
) -> list[float]:
    return _features(without_fold[fold], text)


def _predict_raw_scores(classifier: GBTClassificationModel, df: DataFrame) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw")
    return classifier.transform(df).select(*df.columns, raw_score)


def _fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit isotonic regression on rounded scores weighted by count, since most texts share a score.

    Anchor points at (0, 0) and (1, 1) keep the calibration increasing even if a class is missing.
    """
    points = scored.select(F.round("raw", _CALIBRATION_DIGITS).alias("raw"), "label")
    anchors = create_small_df(
        scored.sparkSession, [{"raw": y, "label": y} for y in (0, 1)], points.schema
    )
    by_score = points.union(anchors).groupBy("raw")
    rates = by_score.agg(avg("label").alias("label"), F.count("*").alias("n"))
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="n", predictionCol="calibrated"
    )
    return isotonic.fit(rates.coalesce(1))
