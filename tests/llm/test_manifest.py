import random

import pytest
from pyspark.sql.functions import col, expr, lit

from loanflow.frames import materialize
from loanflow.llm.bitmap_rank import build_bitmap_index, with_positions
from loanflow.llm.manifest import Manifest, compute_root_from_proof, leaf_digest
from loanflow.llm.queries import manifest_report
from tests.comparing import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, to_document_rows

EDGE_IDS = [-(2**63), -4097, -4096, -65, -64, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]


def assert_matches_brute_force(docs, fanout=16):
    """Compare the manifest report with the reference, corrupting the received text of even ids."""
    rows = [row.asDict() for row in docs.collect()]
    received_docs = docs.withColumn(
        "copy", expr("if(doc_id % 2 = 0, text || '!', text)")
    )

    def get_received_text(row):
        is_corrupted = (
            None not in (row["doc_id"], row["text"]) and row["doc_id"] % 2 == 0
        )
        return row["text"] + "!" if is_corrupted else row["text"]

    expected = brute_force.manifest_report(rows, get_received_text, fanout)
    assert_same_rows(manifest_report(received_docs, "copy", fanout), expected)


def test_ranks_match_sort_order_for_dense_sparse_null_and_duplicate_ids(
    either_size, table
):
    rng = random.Random(0)
    ids = [*EDGE_IDS, *range(100, 300), *(rng.getrandbits(62) for _ in range(50))]
    ids += [None, None, 7, 7, 9] + [150] * 60
    rows = [(rng.choice("ab"), doc_id, rng.randrange(3)) for doc_id in ids]
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        group_rows.sort(key=lambda row: (row[1] is not None, row[1] or 0, row[2]))
        expected += [
            (*row, position, len(group_rows)) for position, row in enumerate(group_rows)
        ]
    df = materialize(table(rows, "tree string, doc_id bigint, tie int").repartition(3))
    assert_same_rows(with_positions(df, "tree", "tie"), expected)


def test_ranks_unique_ids_from_sparse_bitmap_without_sorting(table):
    df = materialize(
        table([("a", n) for n in (1, 3, 200, 5000)], "tree string, doc_id bigint")
    )
    blocks = build_bitmap_index(df, "tree").select(
        "block", "mask", "words", "directory", "before"
    )
    expected = [
        (0, 0b1001, [0b1010, 2**8], [0, 2, 3], 0),
        (1, 2**14, [2**8], [0, 1], 3),
    ]
    assert_same_rows(blocks, expected)
    assert "Sort" not in get_physical_plan(with_positions(df, "tree", "doc_id"))


def test_source_sizes_around_fanout_boundary_match_brute_force(table):
    sizes = {None: 2, "": 1, "Ａ": 16, "\U0001f3e0": 17, "big": 257}
    sizes |= dict.fromkeys("ABCDEFGHIJKL", 1)
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-9000, 9000), len(sources))
    rows = [
        (doc_id, f"Text {doc_id}", "en", source, 9)
        for doc_id, source in zip(ids, sources)
    ]
    assert_matches_brute_force(table(rows, DOCUMENTS_SCHEMA))


def test_edge_case_duplicate_and_null_rows_match_brute_force(
    as_if_large, table, with_clashes
):
    rows = to_document_rows(EDGE_CASE_ROWS)
    rows += [
        *rows[:4],
        (1, "same id", None, "src3", None),
        (None,) * 5,
        (None, "-", "-", None, -1),
    ]
    docs = with_clashes(table(rows, DOCUMENTS_SCHEMA)).withColumns(
        {"tree": lit(1), "digest": lit(2)}
    )
    assert_matches_brute_force(docs, fanout=3)


@pytest.mark.parametrize("n_rows", [0, 1])
def test_root_is_leaf_for_single_row_and_none_for_empty_table(table, n_rows):
    manifest = Manifest.of(table([(5, "é", None, "s", 1)][:n_rows], DOCUMENTS_SCHEMA))
    leaf = brute_force.sha256("1:51:s-1:12:é")
    assert manifest.root == (leaf if n_rows else None)
    assert_same_rows(manifest.proofs(), [(5, "s", leaf, leaf, leaf, [])][:n_rows])


def test_stored_proofs_detect_modified_row_and_subroots_identify_its_source(
    table, root
):
    docs = table(
        [(n, f"text {n}", "en", f"src{n % 3}", 6) for n in range(20)], DOCUMENTS_SCHEMA
    )
    altered = docs.withColumn("lang", expr("if(doc_id = 4, NULL, lang)"))
    manifest = Manifest.of(docs)
    proofs = root.write("proofs", manifest.proofs().select("doc_id", "proof"))
    is_valid = compute_root_from_proof(leaf_digest(), col("proof")) == manifest.root
    assert_same_rows(
        altered.join(proofs, "doc_id").filter(~is_valid).select("doc_id"), [(4,)]
    )
    mismatches = set(collect_rows(manifest.subroots())) - set(
        collect_rows(Manifest.of(altered).subroots())
    )
    assert [source for source, _ in mismatches] == ["src1"]


@pytest.mark.parametrize("doc_id", ["id", "7L"], ids=["one source", "one row"])
def test_ranking_spreads_hot_key_across_partitions(
    spark, as_if_large, uncoalesced, doc_id
):
    ids = spark.range(0, 500_000, 250)
    df = materialize(ids.selectExpr("'hot' AS tree", f"{doc_id} AS doc_id"))
    assert largest_partition_share(with_positions(df, "tree", "tree")) < 0.4
