import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loanflow.llm.batches import flatten_bytes
from loanflow.llm.queries import token_checksums
from loanflow.llm.token_files import TOKENS, TokenFiles, TokenLayout
from loanflow.llm.tokenizing import TextEncoder
from loanflow.llm.word_cache import WordCache
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA, generate_prose

FRAGMENTS = [
    *"a the 's 'll ' 12 . ! é × ÿ я ҂ 漢 😀 “ <|endoftext|>".split(),
    *"    \n\n\t\r\x00\x1c\x7f\x85\u00a0\u1680\u2003\u3000",
]


def expected_rows(tokenizer, rows):
    """Return the expected ``(doc_id, start, length, ids)`` tuples for rows given in file order."""
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


def encoded(encoder, texts):
    return encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = expected_rows(tokenizer, list(enumerate(texts)))
    assert encoded(encoder, texts) == [row[-1] for row in expected]


def test_word_cache_handles_collisions_and_resets():
    rng = random.Random(0)
    cache = WordCache(slot_bits=2, max_ids=300)
    vocabulary = [
        b"a" * n + suffix
        for n in (0, 7, 15, 22, 23, 40)
        for suffix in (b"a", b"b", b"\0")
    ]
    for _ in range(50):
        words = rng.choices(vocabulary, k=rng.randint(0, 12))
        ids, counts = cache.ids_of(
            *flatten_bytes(pa.array(words, pa.binary())), encode=list
        )
        assert (bytes(ids.tolist()), counts.tolist()) == (
            b"".join(words),
            list(map(len, words)),
        )


def test_encoder_supports_full_text_fallback_and_special_tokens_as_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "A  cat's <b> hat"
    custom_encoder = TextEncoder(spark, path, end_id=7)
    expected_ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not custom_encoder.by_word and encoded(custom_encoder, [text]) == [
        [*expected_ids, 7]
    ]
    assert (
        50256
        not in encoded(TextEncoder(spark, specials_as_text=True), ["<|endoftext|>"])[0]
    )


def test_edge_case_and_duplicate_rows_round_trip_in_order(
    odd_docs, table, root, encoder, tokenizer
):
    extra_rows = [(500, "a"), (500, "b"), (500, "b"), (None, "last")]
    docs = table(extra_rows[::-1], TEXTS_SCHEMA).unionByName(
        odd_docs, allowMissingColumns=True
    )
    stored = collect_rows(TokenFiles.write(docs, root, encoder).documents())
    assert_same_rows(stored, expected_rows(tokenizer, [*EDGE_CASE_ROWS, *extra_rows]))

    files = sorted(Path(root.path(TOKENS)).glob("*.parquet"))
    stored_ids = [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ]
    texts = [text or "" for _, text in [*EDGE_CASE_ROWS, *extra_rows]]
    assert [tokenizer.decode(ids[:-1]) for ids in stored_ids] == texts
    with pytest.raises(AnalysisException):
        TokenFiles.write(docs, root, encoder)


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_use_configured_layout_and_support_pruning_and_pushdown(
    table, root, encoder, tokenizer, uncoalesced, encoding, name
):
    rows = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(400)]
    layout = TokenLayout(encoding, row_group_bytes=16_000, page_bytes=8000, page_rows=4)
    files = TokenFiles.write(table(rows, TEXTS_SCHEMA), root, encoder, layout)

    paths = list(Path(root.path(TOKENS)).glob("*.parquet"))
    metadata = pq.read_metadata(max(paths, key=os.path.getsize))
    doc_id_column, *_, ids_column = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert len(paths) > 1 and metadata.num_row_groups > 1
    assert (
        name in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert ids_column.has_offset_index and doc_id_column.has_column_index

    expected = expected_rows(tokenizer, rows)
    lengths = files.documents().filter("doc_id BETWEEN 90 AND 110").drop("ids")
    assert_same_rows(lengths, [row[:3] for row in expected[90:111]])
    assert "ids" not in get_physical_plan(
        lengths
    ) and "GreaterThanOrEqual(doc_id,90)" in get_physical_plan(lengths)
    stream = [token for row in expected for token in row[-1]]
    for start, stop in [
        (700, 701),
        (1234, len(stream) // 2),
        (len(stream), len(stream) + 9),
    ]:
        parts = sorted(collect_rows(files.token_range(start, stop)))
        assert [token for part in parts for token in part[-1]] == stream[start:stop]


def test_empty_input_returns_no_rows(no_docs, root, encoder):
    assert TokenFiles.write(no_docs, root, encoder).documents().collect() == []


def test_sample_corpus_round_trips(spark, sample_book, sample_rows, tokenizer):
    rows = sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    expected = [
        (*index_fields, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *index_fields, ids in expected_rows(tokenizer, rows)
    ]
    assert_same_rows(token_checksums(spark, sample_book), expected)


def test_null_id_rows_are_distributed_across_shards_in_text_order(
    table, root, encoder, tokenizer, uncoalesced
):
    texts = [generate_prose(n, 20) for n in range(200)]
    files = TokenFiles.write(
        table([(None, text) for text in texts], TEXTS_SCHEMA), root, encoder
    )
    assert max(shard.n_docs for shard in root.read("shards").collect()) < 50
    rows = sorted(files.documents().collect(), key=lambda row: row.start)
    assert [tokenizer.decode(row.ids[:-1]) for row in rows] == sorted(texts)
