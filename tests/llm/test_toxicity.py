"""Tests for toxicity scoring. The insults are synthetic test data, mostly nonsense words."""

import random
import zlib
from collections import Counter
from itertools import islice, permutations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors

from loanflow.llm.queries import toxicity_scores
from loanflow.llm.toxicity import N_FOLDS, ToxicityModel, ToxicitySettings
from loanflow.llm.toxicity_features import FEATURES, extract_features, extract_terms
from loanflow.session import BROADCAST_BYTES_KEY
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    to_document_rows,
    generate_prose,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zorkface", "zorkbrain", "plubber", "vixmuck"]


def example(number: int) -> tuple[int, str]:
    """Generate a ``(doc_id, text)`` row. Every fourth document contains two insults."""
    insults = random.Random(number).choices(INSULTS, k=2) if number % 4 == 0 else []
    return number, " ".join(
        [
            generate_prose(number, 30),
            *insults,
            generate_prose(-number, 20 + number % 50),
        ]
    )


def get_features_by_name(text: str, lexicon: dict) -> dict:
    return dict(zip(FEATURES, extract_features(text, lexicon), strict=True))


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(
        [*map(example, range(300)), example(4), (301, None)], TEXTS_SCHEMA
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(320)]
    labels += [(None, 1), (1, None), (2, 7), (4, 0)]
    config = ToxicitySettings(n_trees=4)
    return ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA), config)


@pytest.fixture(scope="module")
def noisy_model(spark):
    """Fit a model with every seventh label flipped so that scores do not saturate at 0 or 1."""
    docs = spark.createDataFrame(list(map(example, range(500))), TEXTS_SCHEMA)
    labels = [
        (doc_id, int((doc_id % 4 == 0) != (doc_id % 7 == 0))) for doc_id in range(500)
    ]
    config = ToxicitySettings(n_trees=3)
    return ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA), config)


def build_reference_lexicon(labelled: list, base_rate: float) -> dict:
    """Map each qualifying term to the Wilson lower bound (z = 2.5) of its toxicity rate."""
    n_texts = Counter()
    n_toxic = Counter()
    lexicon = {}
    for row in labelled:
        terms = extract_terms(row.text.decode())
        n_texts.update(terms)
        n_toxic.update(terms if row.label else ())
    for term, count in n_toxic.items():
        toxic_rate = count / n_texts[term]
        z2_over_n = 2.5**2 / n_texts[term]
        lower_bound = np.roots(
            [1 + z2_over_n, -2 * toxic_rate - z2_over_n, toxic_rate**2]
        ).min()
        if count >= 2 and lower_bound > base_rate + (1 - base_rate) / 8:
            lexicon[term] = lower_bound
    return lexicon


def test_features_match_hand_computed_values():
    features = get_features_by_name(
        "YOU are a z0rkface, and an idiot!!", {"zorkface": 0.9, "idio-": 0.6}
    )
    assert features == pytest.approx(
        {
            "log_words": np.log(8),
            "top_word_evidence": 0.9,
            "top_stem_evidence": 0.6,
            "total_evidence": 1.5,
            "weak_density": 2 / 7,
            "likely_density": 2 / 7,
            "strong_density": 1 / 7,
            "abuse_density": 1 / 7,
            "second_person_density": 1 / 7,
            "second_person_closeness": 1 / 3,
            "addressed_density": 1 / 7,
            "capital_rate": 3 / 25,
            "exclamation_rate": 2 / 7,
            "punctuation_rate": 3 / 34,
            "obfuscated_rate": 1 / 7,
            "stretched_rate": 0,
        }
    )
    assert not any(get_features_by_name("", {}).values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("YOU du Idiot zorkface zorky plub meh so".split()), min_size=1
    )
)
def test_features_match_brute_force(raw_words):
    lexicon = {"zorkface": 0.9, "zork-": 0.6, "plub": 0.5, "meh": 0.2, "plub-": 1.0}
    words = [word.lower() for word in raw_words]
    text = "! ".join(raw_words)
    word_evidence = [lexicon.get(word, 0) for word in words]
    stem_evidence = [
        lexicon.get(f"{word[:4]}-", 0) if len(word) > 4 else 0 for word in words
    ]
    evidence = np.maximum(word_evidence, stem_evidence)
    pronoun_indices = [i for i, word in enumerate(words) if word in ("you", "du")]
    toxic_indices = [
        i for i, word in enumerate(words) if evidence[i] or word == "idiot"
    ]
    distances = [
        min((abs(i - j) for j in pronoun_indices), default=np.inf)
        for i in toxic_indices
    ]
    assert get_features_by_name(text, lexicon) == pytest.approx(
        {
            "log_words": np.log(len(words) + 1),
            "top_word_evidence": max(word_evidence),
            "top_stem_evidence": max(stem_evidence),
            "total_evidence": sum(dict(zip(words, evidence)).values()),
            "weak_density": np.mean(evidence > 0),
            "likely_density": np.mean(evidence > 0.5),
            "strong_density": np.mean(evidence > 0.75),
            "abuse_density": words.count("idiot") / len(words),
            "second_person_density": len(pronoun_indices) / len(words),
            "second_person_closeness": 1 / min(distances, default=np.inf),
            "addressed_density": sum(distance <= 5 for distance in distances)
            / len(words),
            "capital_rate": sum(map(str.isupper, text)) / sum(map(str.isalpha, text)),
            "exclamation_rate": text.count("!") / len(words),
            "punctuation_rate": text.count("!") / len(text),
            "obfuscated_rate": 0,
            "stretched_rate": 0,
        }
    )


def test_full_and_out_of_fold_lexicons_match_reference(noisy_model):
    labelled = noisy_model.home.read("labelled").collect()
    base_rate = noisy_model.base_rate
    assert base_rate == pytest.approx(np.mean([row.label for row in labelled]))
    assert dict(noisy_model.lexicon.collect()) == pytest.approx(
        build_reference_lexicon(labelled, base_rate)
    )
    for fold in range(N_FOLDS):
        stored = noisy_model.home.read("toxicity_lexicon").select(
            "term", f"without_{fold}"
        )
        expected = build_reference_lexicon(
            [row for row in labelled if row.fold != fold], base_rate
        )
        assert expected and dict(stored.dropna().collect()) == pytest.approx(expected)


def test_calibration_matches_isotonic_regression_on_held_out_fold(noisy_model):
    classifier, calibrator = noisy_model.stages.stages
    stored = noisy_model.home.read("toxicity_lexicon").select("term", "without_0")
    lexicon = dict(stored.dropna().collect())
    points = [(0.0, 0), (1.0, 1)]
    for row in noisy_model.home.read("labelled").filter("fold = 0").collect():
        vector = Vectors.dense(extract_features(row.text.decode(), lexicon))
        points.append(
            (round(float(classifier.predictProbability(vector)[1]), 4), row.label)
        )
    scores = sorted({score for score, _ in points})
    assert len(scores) > 5

    def toxic_rate(low: float, high: float) -> float:
        return np.mean([label for score, label in points if low <= score <= high])

    for i, score in enumerate(scores):
        expected = max(
            min(toxic_rate(low, high) for high in scores[i:]) for low in scores[: i + 1]
        )
        assert calibrator.predict(score) == pytest.approx(expected)


def test_labelled_sample_is_capped_and_order_independent(table):
    docs = list(map(example, range(300)))
    config = ToxicitySettings(max_labelled=80, n_trees=1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(900)]
    first, second = (
        ToxicityModel.fit(
            table(docs[::step], TEXTS_SCHEMA),
            table(labels[::step], LABELS_SCHEMA),
            config,
        )
        for step in (1, -1)
    )
    assert first.home.read("labelled").count() == 80
    assert_same_rows(first.home.read("labelled"), second.home.read("labelled"))
    assert (
        first.score(table(docs, TEXTS_SCHEMA)).filter("score BETWEEN 0 AND 1").count()
        == 300
    )


def test_held_out_labels_do_not_leak_into_scores(spark, root, table):
    def compute_scores(flipped: bool) -> list:
        folder = root.child(str(flipped))
        doc_ids = range(200)
        is_flipped = [
            flipped and zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in doc_ids
        ]
        labels = [
            (doc_id, int((doc_id % 4 == 0) != is_flipped[doc_id])) for doc_id in doc_ids
        ]
        folder.store("labels.parquet", table(labels, LABELS_SCHEMA))
        folder.store(
            "documents.parquet",
            table(to_document_rows(map(example, doc_ids)), DOCUMENTS_SCHEMA),
        )
        return sorted(toxicity_scores(spark, folder.location).collect())

    baseline = compute_scores(flipped=False)
    assert {row.predicted for row in baseline if row.held_out} == {0, 1}
    assert compute_scores(flipped=True) == baseline


def test_lexicon_is_broadcast_only_when_small_and_unreadable_by_tasks(
    spark, model, table, configure, monkeypatch
):
    docs = table(map(example, range(1000, 1020)), TEXTS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.delattr(type(spark.sparkContext), "broadcast")
        expected = model.score(docs).collect()
    unsupported_fs = Mock(from_uri=Mock(side_effect=OSError))
    monkeypatch.setattr("loanflow.llm.side_tables.FileSystem", unsupported_fs)
    assert_same_rows(model.score(docs), expected)
    configure({BROADCAST_BYTES_KEY: "10"})
    with pytest.raises(ValueError, match=BROADCAST_BYTES_KEY):
        model.score(docs)


@pytest.mark.parametrize(
    "spelling", ["id1ot", "i.d.i.o.t", "idiooooot", "“IDIOT”", "id!0t"]
)
def test_normalizes_obfuscated_spellings(spelling):
    assert "idiot" in extract_terms(f"what an {spelling} here")


def test_model_learns_lexicon_and_gives_calibrated_scores_to_unseen_texts(model, table):
    lexicon = dict(model.lexicon.collect())
    assert all(lexicon[term] > 0.5 for term in [*INSULTS, "zork-"])
    scored = model.score(table(map(example, range(1000, 1200)), TEXTS_SCHEMA))
    assert "Exchange" not in get_physical_plan(scored)
    errors = [row.score - (row.doc_id % 4 == 0) for row in scored.collect()]
    assert np.abs(errors).mean() < 0.03


def test_lexicon_keeps_all_terms_with_sufficient_evidence(table):
    insults = [
        "".join(letters)
        for letters in islice(permutations("bcdfghjklmnpqrs", 4), 21_000)
    ]
    toxic_rows = [
        (doc_id, " ".join([*insults, generate_prose(doc_id, 5)]))
        for doc_id in range(12)
    ]
    docs = table(
        [
            *toxic_rows,
            *((doc_id, generate_prose(doc_id, 30)) for doc_id in range(12, 60)),
        ],
        TEXTS_SCHEMA,
    )
    labels = table([(doc_id, int(doc_id < 12)) for doc_id in range(60)], LABELS_SCHEMA)
    lexicon = ToxicityModel.fit(docs, labels, ToxicitySettings(n_trees=1)).lexicon
    assert len(dict(lexicon.collect()).keys() & insults) == len(insults)


def test_reloaded_model_scores_edge_case_texts_identically(
    model, odd_docs, no_docs, root
):
    scored = model.score(odd_docs)
    assert scored.filter("score BETWEEN 0 AND 0.5").count() == len(EDGE_CASE_ROWS)
    assert_same_rows(scored.drop("score"), odd_docs.drop("score"))
    model.save(root)
    ToxicityModel.load(root).save(root)
    assert_same_rows(ToxicityModel.load(root).score(odd_docs), scored)
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1), (8, 1)], 1.0)])
def test_score_falls_back_to_base_rate_with_fewer_than_two_classes(
    odd_docs, table, labels, score
):
    scored = ToxicityModel.fit(odd_docs, table(labels, LABELS_SCHEMA)).score(odd_docs)
    assert scored.select("score").distinct().collect() == [(score,)]


def test_held_out_sample_meets_auc_and_accuracy_thresholds(
    spark, sample_book, sample_rows
):
    rows = toxicity_scores(spark, sample_book).collect()
    assert len(rows) == len(sample_rows("documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic_scores, clean_scores = (
        [row.score for row in test_rows if labels[row.doc_id] == y] for y in (1, 0)
    )
    assert np.mean(np.greater.outer(toxic_scores, clean_scores)) > 0.85
    assert np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) > 0.93
