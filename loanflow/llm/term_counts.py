"""Term and document frequencies by language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loanflow.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_utf8_bytes,
    iter_text_slices,
)

GROUP_COLS = ["lang", "source"]

# Lowercases ASCII letters, maps all other ASCII to a space, and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower() if chr(byte).isalpha() else " ") for byte in range(128)]
    + list(range(128, 256)),
    np.uint8,
)

_SLICE_BYTES = 4 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and documents (``n_docs``) per ``lang``, ``source``, ``term``.

    Terms are runs of ASCII letters and non-ASCII code points, with A to Z lowercased. Nulls are
    treated as empty strings. Each group also has a null-term row holding its total document count.
    """
    keys = (coalesce(col(key).cast("string"), lit("")).alias(key) for key in GROUP_COLS)
    texts = docs.select(*keys, to_utf8_bytes(col("text")).alias("text"))
    schema = "lang string, source string, term string, count bigint, n_docs bigint"
    return (
        texts.mapInArrow(_count_slices, schema)
        .groupBy(*GROUP_COLS, "term")
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
    )


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield from _count_batch_terms(batch[row_slice])


def _count_batch_terms(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lang, source = (
        docs[key].dictionary_encode().indices.to_numpy() for key in GROUP_COLS
    )
    _, first_doc, group_ids, group_sizes = np.unique_all(
        lang.astype(np.int64) * len(docs) + source
    )

    def build_batch(
        groups: np.ndarray, terms: pa.Array, counts: np.ndarray, n_docs: np.ndarray
    ):
        keys = {key: docs[key].take(first_doc[groups]) for key in GROUP_COLS}
        return pa.record_batch(
            keys | {"term": terms, "count": counts, "n_docs": n_docs}
        )

    groups = np.arange(len(first_doc))
    yield build_batch(
        groups, pa.nulls(len(groups), pa.string()), np.zeros_like(groups), group_sizes
    )

    data, offsets = flatten_bytes(docs["text"])
    tokens = pc.ascii_split_whitespace(
        unflatten_bytes(_CASE_FOLD_TABLE[data], offsets).view(pa.large_string())
    )
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    terms = tokens.flatten().filter(is_term).dictionary_encode()
    if not len(terms):
        return
    doc_idx = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    group_term_keys = (
        group_ids[doc_idx] * len(terms.dictionary) + terms.indices.to_numpy()
    )
    postings, counts = np.unique(
        group_term_keys * len(docs) + doc_idx, return_counts=True
    )
    unique_keys, starts, n_docs = np.unique(
        postings // len(docs), return_index=True, return_counts=True
    )
    group_idx, term_idx = np.divmod(unique_keys, len(terms.dictionary))
    term_strings = terms.dictionary.take(term_idx).cast(pa.string())
    yield build_batch(group_idx, term_strings, np.add.reduceat(counts, starts), n_docs)
