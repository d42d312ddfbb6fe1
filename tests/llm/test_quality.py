import base64
import random

import numpy as np
import pytest
import zstandard

from loanflow.llm.quality import (
    CorpusBands,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from loanflow.llm.queries import quality_report
from loanflow.llm.ratio_curves import Observed, fit_ratio_curves
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import compute_word_metrics
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA, generate_prose

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def noise(n_words: int) -> str:
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def generate_log_lines(n_lines: int) -> str:
    """Generate near-identical log lines with no repeated word trigrams."""
    return "\n".join(
        f"connection-to-the-primary-database-was-reset {n}" for n in range(n_lines)
    )


def generate_symbol_spam(seed: int, n_words: int) -> str:
    """Generate spam by appending a repeated symbol to each word of synthetic prose."""
    rng = random.Random(seed)
    return " ".join(
        word + 3 * rng.choice("#$%&*") for word in generate_prose(seed, n_words).split()
    )


def generate_cyrillic_text(n_words: int) -> str:
    """Generate random Cyrillic words (two UTF-8 bytes per letter)."""
    rng = random.Random(0)
    words = (
        rng.choices("абвгдеиклмнопрст", k=rng.randint(2, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def generate_prose_corpus() -> list[str]:
    return [generate_prose(seed, int(100 * 1.01**seed)) for seed in range(320)]


def test_metrics_match_brute_force_for_edge_case_and_duplicate_rows(odd_docs, table):
    docs = odd_docs.unionByName(
        table([(None, "x"), *EDGE_CASE_ROWS[:5]], TEXTS_SCHEMA), True
    )
    rows = [*EDGE_CASE_ROWS, (None, "x"), *EDGE_CASE_ROWS[:5]]
    expected = [(doc_id, *compute_word_metrics(text)) for doc_id, text in rows]
    assert_same_rows(assess_quality(docs).select("doc_id", *METRIC_COLUMNS), expected)


def test_reports_rejection_reasons_and_keeps_prose_of_varying_length(table):
    cases = [
        ("too_short", None),
        ("too_short", generate_prose(0, 49)),
        ("repeated_words", generate_prose(0, 40) * 3),
        ("repetitive", generate_log_lines(200)),
        ("incompressible", noise(200)),
        ("odd_chunks", f"{generate_log_lines(200)} {noise(500)}"),
        *(
            (None, generate_prose(1, n, lang))
            for n in (50, 500, 50_000)
            for lang in ("en", "de")
        ),
    ]
    report = assess_quality(table(cases, "expected string, text string")).collect()
    assert [row.reason for row in report] == [row.expected for row in report]
    assert all(row.kept == (row.reason is None) for row in report)


def test_compression_ratio_matches_zstandard_and_chunks_cover_end_of_text(table):
    text = generate_prose(2, 400)[:2048] + noise(95)
    (row,) = assess_quality(table([(1, text)], TEXTS_SCHEMA)).collect()
    assert row.compression_ratio == len(zstandard.compress(text.encode(), 3)) / len(
        text
    )
    assert (row.n_chunks, row.n_repetitive_chunks, row.n_incompressible_chunks) == (
        2,
        0,
        1,
    )


def test_thresholds_are_interpolated_by_length():
    rules = QualityRules(bands=((100, 0.6, 1.0), (10_000, 0.2, 0.6)))
    lower, upper = rules.band([0, 100, 1000, 10**9])
    assert lower.round(6).tolist() == [0.6, 0.6, 0.4, 0.2]
    assert upper.round(6).tolist() == [1.0, 1.0, 0.8, 0.6]


def test_filter_preserves_input_columns(odd_docs, no_docs):
    valid_ids = [
        row.doc_id for row in assess_quality(odd_docs).filter("kept").collect()
    ]
    assert valid_ids
    assert_same_rows(
        filter_by_quality(odd_docs), odd_docs.filter(odd_docs.doc_id.isin(valid_ids))
    )
    assert filter_by_quality(no_docs).collect() == []


def test_keeps_good_sample_documents_without_shuffle(spark, sample_book, sample_rows):
    report = quality_report(spark, sample_book)
    assert "Exchange" not in get_physical_plan(report)
    expected = [
        (row["doc_id"], *compute_word_metrics(row["text"]))
        for row in sample_rows("documents")
    ]
    assert_same_rows(report.select("doc_id", *METRIC_COLUMNS), expected)
    good_ids = {row["doc_id"] for row in sample_rows("labels") if row["quality"]}
    assert not good_ids & {
        row.doc_id for row in report.filter("NOT base_failed AND NOT kept").collect()
    }


def test_fitted_bands_reject_spam_and_keep_long_prose_and_rare_scripts(table):
    good = [
        *generate_prose_corpus(),
        generate_prose(1, 50),
        generate_prose(2, 200_000),
        generate_cyrillic_text(400),
    ]
    spam = [generate_symbol_spam(n_words, n_words) for n_words in (500, 1000, 30_000)]
    rows = [*((True, text) for text in good), *((False, text) for text in spam)]
    report = assess_quality(table(rows, "good boolean, text string"))
    assert report.filter("base_failed OR kept != good").drop("text").collect() == []


def test_duplicates_and_partitioning_do_not_affect_bands(table):
    rows = list(enumerate([generate_symbol_spam(0, 500), *generate_prose_corpus()]))
    bands = CorpusBands.fit(table(rows, TEXTS_SCHEMA))
    assert bands.texts and bands.chunks
    assert (
        CorpusBands.fit(table(rows + rows[:1] * 500, TEXTS_SCHEMA).repartition(3))
        == bands
    )
    assert (
        filter_by_quality(table(rows[:2], TEXTS_SCHEMA), bands=bands).collect()
        == rows[1:2]
    )


def test_reloaded_bands_apply_corpus_thresholds_to_single_document(table, root):
    rows = list(enumerate([generate_symbol_spam(0, 500), *generate_prose_corpus()]))
    CorpusBands.fit(table(rows, TEXTS_SCHEMA)).save(root, "bands.json")
    loaded = CorpusBands.load(root, "bands.json")
    assert filter_by_quality(table(rows[:1], TEXTS_SCHEMA), bands=loaded).isEmpty()
    with pytest.raises(FileNotFoundError):
        CorpusBands.load(root, "absent.json")


def test_rejects_spam_with_few_samples_per_length(table):
    rows = [
        (False, generate_symbol_spam(0, 500)),
        *((True, text) for text in generate_prose_corpus()[::8]),
    ]
    report = assess_quality(table(rows, "good boolean, text string"))
    assert report.filter("base_failed OR kept != good").drop("text").collect() == []


def test_deviation_decreases_monotonically_with_sample_size():
    def fit_deviation(n_texts):
        return fit_ratio_curves(
            [Observed(10, n_texts, -0.1, 0.03, 0.03)], np.array([10.0]), 0.02
        )[1, 0]

    decreases = -np.diff([fit_deviation(n_texts) for n_texts in range(1, 200)])
    assert (decreases > 0).all() and (np.diff(decreases) < 0).all()
    assert fit_deviation(10**9) == pytest.approx(0.03, abs=0.0001)


def test_ratio_curve_is_robust_to_many_near_duplicates_of_one_length():
    observed = [Observed(i / 2, 100, -0.1, 0.03, 0.03) for i in range(18, 25)]
    observed[3] = Observed(10.5, 10**6, -0.4, 0, 0)
    curve = fit_ratio_curves(observed, np.array([10.5]), 0.02)
    assert curve[:, 0] == pytest.approx([-0.1, 0.03, 0.03], rel=0.01)


def test_fitted_thresholds_derive_from_compression_ratio_quartiles(table):
    texts = [generate_prose(seed, 400)[:1024] for seed in range(400)]
    rules = QualityRules(min_spread=0)
    log_ratios = np.log(
        [len(zstandard.compress(text.encode(), 3)) / 1024 for text in texts]
    )
    q1, median, q3 = np.quantile(log_ratios, [0.25, 0.5, 0.75])
    expected = np.exp(
        median + np.array([3.5 * (q1 - median), 7 * (q3 - median)]) / 0.6745
    )
    bands = CorpusBands.fit(table(list(enumerate(texts)), TEXTS_SCHEMA), rules)
    thresholds = bands.of_texts(rules, np.ones(1), np.array([1024]))
    assert thresholds[:, 0] == pytest.approx(expected, rel=0.01)


def test_rejects_long_low_quality_sample_documents(spark, sample_book, sample_rows):
    low_quality_ids = {
        row["doc_id"] for row in sample_rows("labels") if not row["quality"]
    }
    long_docs = (
        quality_report(spark, sample_book)
        .filter("NOT base_failed AND n_chunks > 2")
        .collect()
    )
    assert {row.kept for row in long_docs if row.doc_id in low_quality_ids} == {False}
