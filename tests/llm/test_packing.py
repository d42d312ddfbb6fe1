import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanflow.llm import packing
from loanflow.llm.packing import (
    PackingRules,
    best_fit,
    fill_sequences,
    pack_items,
    pack_documents,
    pack_near_copies_apart,
    pack_tokens,
)
from loanflow.llm.queries import packed_sequences
from loanflow.llm.simhash import find_near_duplicate_groups
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_document_rows,
    generate_prose,
)

ITEMS_SCHEMA = "doc_id bigint, source string, cluster bigint, doc_tokens bigint"

BITS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def validate_and_get_fill_ratio(pieces, lengths, rules) -> float:
    """Assert that all packing rules hold and return the fraction of bin capacity used."""
    expected = [
        (doc_id, start, min(rules.capacity, length - start))
        for doc_id, length in lengths
        for start in range(0, length or 0, rules.capacity)
    ]
    assert Counter((p.doc_id, p.token_start, p.n_tokens) for p in pieces) == Counter(
        expected
    )
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(other.n_tokens for other in bins[piece.bin_id])
        assert piece.bin_offset + piece.n_tokens <= rules.capacity
        bins[piece.bin_id].append(piece)
    for members in bins.values():
        for column, limit in (("source", rules.max_per_source), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in members if piece[column] is not None
            )
            assert limit is None or max(counts.values(), default=0) <= limit
    return sum(piece.n_tokens for piece in pieces) / (rules.capacity * len(bins))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1),
    st.sampled_from([1, 2, None]),
)
def test_best_fit_selects_fullest_bin_without_conflicts(pieces, max_per_source):
    bins = []
    placements = best_fit(*zip(*pieces), PackingRules(10, max_per_source))
    for (size, source, cluster), placement in zip(pieces, placements, strict=True):
        matches = [other == source for length, other, _ in pieces if length < 10]
        odds = (
            None
            if all(matches)
            else Fraction(matches.count(True), matches.count(False))
        )
        limit = (
            None
            if None in (max_per_source, odds)
            else int(max_per_source * max(odds, 1))
        )
        candidates = [
            (-used, bin_id)
            for bin_id, members in enumerate([*bins, []])
            if (used := sum(member[0] for member in members)) + size <= 10
            and not (cluster and any(member[2] == cluster for member in members))
            and not (source and sum(member[1] == source for member in members) == limit)
        ]
        used, bin_id = min(candidates)
        assert placement == (bin_id, -used)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))


def test_packing_skewed_and_duplicate_rows_is_order_independent(table):
    rng = random.Random(0)
    rules = PackingRules(100, max_per_source=1, group_size=300)
    items = [
        (
            n,
            rng.choice(["hot", None, f"s{n % 9}"]),
            rng.choice([0, None, n]),
            rng.randint(1, 250),
        )
        for n in range(1500)
    ]
    items += [(None, None, None, 7)] * 400 + [
        (1, "a", 1, 0),
        (2, "a", 1, None),
        (3, "a", 1, 300),
    ]
    pieces = pack_items(table(items, ITEMS_SCHEMA), rules).collect()
    assert (
        validate_and_get_fill_ratio(
            pieces, [(item[0], item[3]) for item in items], rules
        )
        > 0.9
    )
    assert_same_rows(
        pack_items(table(items[::-1], ITEMS_SCHEMA).repartition(3), rules), pieces
    )


@pytest.mark.parametrize("n_rare, limit", [(0, None), (100, 27)])
def test_fill_ratio_stays_high_with_dominant_source(table, n_rare, limit):
    rng, rules = random.Random(0), PackingRules(200)
    items = [
        (n, "rare" if n < n_rare else "hot", n, rng.randint(5, 40)) for n in range(1000)
    ]
    pieces = pack_items(table(items, ITEMS_SCHEMA), rules).collect()
    lengths = [(item[0], item[3]) for item in items]
    assert validate_and_get_fill_ratio(pieces, lengths, PackingRules(200, limit)) > 0.98
    rare_per_bin = Counter(piece.bin_id for piece in pieces if piece.source == "rare")
    assert max(rare_per_bin.values(), default=0) <= rules.max_per_source


def test_sequences_preserve_all_tokens_of_edge_case_docs(
    table, with_clashes, encoder, tokenizer
):
    docs = with_clashes(table(to_document_rows(EDGE_CASE_ROWS), DOCUMENTS_SCHEMA))
    rules = PackingRules(512)
    placements = pack_documents(docs, encoder, rules)
    tokens = docs.select("doc_id", encoder.ids(docs.text).alias("ids"))
    sequences = {
        row.bin_id: row.ids for row in fill_sequences(placements, tokens).collect()
    }
    pieces = placements.collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        ids_by_doc[piece.doc_id] += sequences[piece.bin_id][piece.bin_offset :][
            : piece.n_tokens
        ]
    texts = {doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS}
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts
    validate_and_get_fill_ratio(
        pieces, [(doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()], rules
    )
    assert (
        max(Counter((piece.bin_id, texts[piece.doc_id]) for piece in pieces).values())
        == 1
    )


def test_near_duplicates_never_share_a_sequence_regardless_of_doc_id(
    spark, table, root
):
    duplicates = [
        (i, generate_prose(1, 150) + " " * n)
        for n, i in enumerate([1, 2, 2, None, None])
    ]
    rows = [
        *duplicates,
        (3, generate_prose(1, 150) + " too"),
        (4, generate_prose(2, 150)),
    ]
    docs = root.write(
        "documents.parquet", table(to_document_rows(rows), DOCUMENTS_SCHEMA).coalesce(1)
    )
    assert find_near_duplicate_groups(docs).filter("component_id = 1").count() == 6
    pieces = packed_sequences(spark, root.location).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert len({piece.bin_id for piece in pieces if piece.doc_id != 4}) == 6
    assert len({piece.bin_id for piece in pieces}) == 6


def test_pack_tokens_groups_pieces_by_bin_with_one_shuffle(
    table, encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_TASK_BYTES", 1_500_000)
    texts = {n: generate_prose(n, 7 * n) for n in range(1, 380)}
    rules = PackingRules(512, group_size=20)
    packed = pack_tokens(
        table(to_document_rows(list(texts.items())), DOCUMENTS_SCHEMA), encoder, rules
    )
    assert get_physical_plan(packed).count("Exchange") == 1
    pieces = packed.collect()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        ids_by_doc[piece.doc_id] += piece.ids
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == texts
    assert (
        validate_and_get_fill_ratio(
            pieces, [(doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()], rules
        )
        > 0.98
    )
    for prev, piece in zip(pieces, pieces[1:]):
        expected_offset = (
            prev.bin_offset + len(prev.ids) if prev.bin_id == piece.bin_id else 0
        )
        assert piece.bin_offset == expected_offset


@pytest.mark.parametrize(
    "packer", [pack_documents, pack_near_copies_apart, pack_tokens]
)
def test_packs_all_edge_case_and_duplicate_rows(
    table, with_clashes, encoder, tokenizer, packer
):
    rows = [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS[:6], (None, None)]
    docs = with_clashes(table([*to_document_rows(rows), (None,) * 5], DOCUMENTS_SCHEMA))
    lengths = [(doc_id, len(tokenizer.encode(text or "")) + 1) for doc_id, text in rows]
    validate_and_get_fill_ratio(
        packer(docs, encoder).collect(), [*lengths, (None, 1)], PackingRules()
    )
    assert packer(table([], DOCUMENTS_SCHEMA), encoder).collect() == []


def test_sample_corpus_packs_with_high_fill_ratio(
    spark, sample_book, sample_rows, tokenizer
):
    docs = sample_rows("documents")
    lengths = [(row["doc_id"], len(tokenizer.encode(row["text"])) + 1) for row in docs]
    pieces = packed_sequences(spark, sample_book).collect()
    assert validate_and_get_fill_ratio(pieces, lengths, PackingRules()) > 0.98
