import os
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.frames import materialize
from loanflow.llm.automaton import Automaton
from loanflow.llm.decontamination import (
    ContaminationThresholds,
    find_contamination,
    remove_contamination,
)
from loanflow.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.brute_force import leaks, sha256
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    to_document_rows,
    generate_prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark items.
QUESTION = "which of these rivers flows north through the old town of Åby"
OTHER_QUESTION = "name three even primes and say why you can not do so"

WORDS = st.lists(st.sampled_from("abc"), max_size=14)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(WORDS, max_size=5),
    st.text("abcd", max_size=40).map(list),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_ngrams_and_item_ids(items, words, ngram_size):
    automaton = Automaton.of(enumerate(items), ngram_size)
    matches = [
        (start, end, item_id)
        for start, end, state in automaton.occurrences(words)
        for item_id in automaton.windows[state][1]
    ]
    expected = {
        (start, start + n, item_id)
        for item_id, item in enumerate(items)
        if (n := min(ngram_size, len(item)))
        for offset in range(len(item) - n + 1)
        for start in range(len(words))
        if words[start : start + n] == item[offset : offset + n]
    }
    assert sorted(matches) == sorted(expected)
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "limits", [ContaminationThresholds(), ContaminationThresholds(automaton_bytes=200)]
)
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    odd_docs, table, limits
):
    items = [
        (2, generate_prose(5, 30)),
        (10, generate_prose(5, 40)[60:]),
        (10, "TWO-words!"),
        (3, None),
        (4, "?"),
    ]
    items += [
        (None, "one"),
        (5, generate_prose(6, 70_000)[-150:]),
        (6, "a a"),
        (6, "a a"),
        (7, "ÀÉ ẞ"),
    ]
    actual = find_contamination(
        odd_docs, table(items, ITEMS_SCHEMA).coalesce(1), limits
    )
    expected = [(doc_id, *leaks(text, items)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_report_counts_and_item_digests_match_brute_force(spark, root, table):
    items = [
        (2, generate_prose(5, 30)),
        (10, generate_prose(5, 40)[60:]),
        (9, "two words"),
        (3, None),
        (4, OTHER_QUESTION),
    ]
    root.store(
        "documents.parquet", table(to_document_rows(EDGE_CASE_ROWS), DOCUMENTS_SCHEMA)
    )
    root.store("benchmark.parquet", table(items, ITEMS_SCHEMA))
    leaks_by_doc = {doc_id: leaks(text, items) for doc_id, text in EDGE_CASE_ROWS}
    assert ["10", "2"] in [item_ids for _, _, item_ids in leaks_by_doc.values()]
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in leaks_by_doc.items()
    ]
    assert_same_rows(benchmark_leaks(spark, root.location), expected)


def test_span_offsets_refer_to_original_text(table):
    passage = "WHICH of these\nrivers, flows north through the old town of Åby"
    text = f"Überall 😀: {passage}? Nine words: {QUESTION[:46]}"
    (row,) = find_contamination(
        table([(1, text)], TEXTS_SCHEMA), table([(1, QUESTION)], ITEMS_SCHEMA)
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [passage]
    assert row.remainder == text.replace(passage, "\n")


@pytest.mark.parametrize(
    "limits", [ContaminationThresholds(), ContaminationThresholds(automaton_bytes=40)]
)
def test_removes_matches_and_drops_docs_left_too_short_or_still_contaminated(
    as_if_large, table, with_clashes, limits
):
    prefix = generate_prose(1, 40)
    suffix = generate_prose(2, 40)
    clean_rows = [(1, prefix), (1, prefix), (None, None), (2, "")]
    nested = f"{prefix} {QUESTION[:21]} {OTHER_QUESTION} {QUESTION[22:]} {suffix}"
    rows = [
        *clean_rows,
        (3, f"{prefix} {QUESTION} {suffix}"),
        (4, f"Q: {QUESTION}"),
        (5, nested),
    ]
    docs = with_clashes(table(to_document_rows(rows), DOCUMENTS_SCHEMA))
    expected = table(
        to_document_rows([*clean_rows, (3, f"{prefix} \n {suffix}")]), DOCUMENTS_SCHEMA
    )
    items = table([(1, QUESTION), (2, OTHER_QUESTION)], ITEMS_SCHEMA)
    assert_same_rows(remove_contamination(docs, items, limits), with_clashes(expected))


def test_sharded_automata_materialize_only_matches_and_agree_with_unsharded(
    table, monkeypatch
):
    items = [(item_id, generate_prose(item_id, 60)[:199]) for item_id in range(4)]
    rows = [
        (n, f"{generate_prose(n + 9, 300)} {items[n % 4][1]} {items[n % 3][1]}")
        for n in range(8)
    ]
    docs = table([*rows, *[(9, generate_prose(99, 300))] * 3], TEXTS_SCHEMA)
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    expected = remove_contamination(docs, table(items, ITEMS_SCHEMA))
    monkeypatch.setattr("loanflow.llm.decontamination.materialize", materialize_spy)
    cleaned = remove_contamination(
        docs, table(items, ITEMS_SCHEMA), ContaminationThresholds(automaton_bytes=200)
    )
    assert_same_rows(cleaned, expected)
    assert [leaks(row.text, items)[1] for row in cleaned.collect()] == [0] * 11
    _, *doc_columns = materialized_columns
    assert doc_columns.count(["key", "hits", "names"]) == 8
    assert not any("text" in columns for columns in doc_columns)


def test_automata_are_built_and_loaded_on_executors(spark, table, monkeypatch):
    original_build = Automaton.of.__func__
    driver_pid = os.getpid()

    def build_on_executor_only(cls, items, window):
        if os.getpid() == driver_pid:
            raise RuntimeError("an automaton was built outside a task")
        return original_build(cls, items, window)

    monkeypatch.setattr(Automaton, "of", classmethod(build_on_executor_only))
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    docs = table([(1, f"{QUESTION} {OTHER_QUESTION}")], TEXTS_SCHEMA)
    items = table([(1, QUESTION), (2, OTHER_QUESTION)], ITEMS_SCHEMA)
    assert find_contamination(
        docs, items, ContaminationThresholds(automaton_bytes=40)
    ).first().item_ids == ["1", "2"]


def test_automata_load_from_filesystem_only_spark_can_read(table, monkeypatch):
    unsupported_fs = Mock(from_uri=Mock(side_effect=OSError))
    monkeypatch.setattr("loanflow.llm.side_tables.FileSystem", unsupported_fs)
    items = table([(1, QUESTION), (2, generate_prose(1, 20_000))], ITEMS_SCHEMA)
    assert find_contamination(
        table([(1, QUESTION)], TEXTS_SCHEMA), items
    ).first().item_ids == ["1"]


def test_handles_empty_benchmark_or_corpus(odd_docs, no_docs, table):
    assert_same_rows(remove_contamination(odd_docs, table([], ITEMS_SCHEMA)), odd_docs)
    assert (
        remove_contamination(no_docs, table([(1, QUESTION)], ITEMS_SCHEMA)).collect()
        == []
    )


def test_sample_corpus_matches_sql_without_shuffle(spark, sample_book):
    report = benchmark_leaks(spark, sample_book)
    assert "Exchange" not in get_physical_plan(report)
    assert_matches_sql(report, sample_book, BENCHMARK_LEAKS_SQL)
