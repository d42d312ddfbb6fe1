import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loanflow.llm.language import LanguageProfiles, letter_vectors
from loanflow.llm.queries import language_predictions
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, generate_prose

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_prose(seed, 150, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [(None, "xx"), ("12 34", "yy"), (generate_prose(0, 50), None), *rows[:3]]
    return LanguageProfiles.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))


def compute_reference_profile(text: str, target_norm: int | None = None) -> np.ndarray:
    """Build a text's hypervector by binding and bundling one trigram at a time.

    If ``target_norm`` is given, scale the weights to that L2 norm, rounding up.
    """
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = re.sub(" +", " ", f" {letters} ")
    profile = np.zeros(2048)
    counts = Counter(zip(padded, padded[1:], padded[2:]))
    weights = [round(math.sqrt(count)) for count in counts.values()]
    if target_norm:
        norm = math.sqrt(sum(weight**2 for weight in weights))
        weights = [math.ceil(target_norm * weight / norm) for weight in weights]
    for trigram, weight in zip(counts, weights):
        a, b, c = letter_vectors([ord(char) for char in trigram], 2048, seed=0).astype(
            int
        )
        profile += weight * np.roll(a, 2) * np.roll(b, 1) * c
    return profile


def test_edge_case_scores_match_reference_cosine_similarity(profiles, odd_docs):
    prototypes = profiles.prototypes / np.linalg.norm(
        profiles.prototypes, axis=1, keepdims=True
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        profile = compute_reference_profile(text or "")
        similarities = prototypes @ profile / max(np.linalg.norm(profile), 1)
        language = profiles.languages[similarities.argmax()] if profile.any() else "und"
        expected.append((doc_id, language, max(float(similarities.max()), 0.0)))
    assert profiles.languages == ["de", "en", "ru"]
    assert_same_rows(
        profiles.identify(odd_docs).select("doc_id", "lang_pred", "score"), expected
    )


def test_prototype_is_sum_of_normalized_text_profiles(table):
    rows = [
        (generate_prose(seed, 1 + 20 * seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(4)
    ]
    rows += [
        rows[0],
        ("", "en"),
        (None, "de"),
        ("12 34", "xx"),
        (generate_prose(9, 9), None),
    ]
    model = LanguageProfiles.fit(table(rows, LABELLED_SCHEMA).repartition(3))
    assert model.languages == sorted(SYLLABLES)
    for language, prototype in zip(model.languages, model.prototypes):
        expected = sum(
            compute_reference_profile(text or "", 1024)
            for text, lang in rows
            if lang == language
        )
        assert prototype == pytest.approx(expected, abs=1e-6)


def test_identifies_short_unseen_texts_before_and_after_reload(profiles, table, root):
    rows = [
        (generate_prose(100 + seed, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [
        ("3.14 ... 😀", "und"),
        ("? " * 300_000 + generate_prose(1, 9, "ru"), "ru"),
    ]
    docs = table(rows, LABELLED_SCHEMA)
    profiles.save(root)
    predictions = LanguageProfiles.load(root).identify(docs)
    assert predictions.filter("lang != lang_pred").count() <= 2
    assert_same_rows(predictions, profiles.identify(docs.repartition(3)))


def test_empty_training_set_predicts_undetermined(table, odd_docs, no_docs, profiles):
    untrained = LanguageProfiles.fit(table([], LABELLED_SCHEMA))
    assert set(untrained.identify(odd_docs).select("lang_pred", "score").collect()) == {
        ("und", 0)
    }
    assert profiles.identify(no_docs).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_book, sample_rows, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "leak").otherwise(col("lang"))
    docs = spark.read.parquet(f"{sample_book}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = language_predictions(spark, str(tmp_path)).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert "leak" not in {row.lang_pred for row in rows}
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
