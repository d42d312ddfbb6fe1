"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

The ``tokens`` table has one row per document, sorted by ``doc_id`` across files. Small row groups
and pages, with Parquet page indexes on the sorted columns, allow range reads by document or token
position without a full scan. Document lengths can be read without loading any token ids.

Each file is a *shard* with shard-relative token offsets, so write tasks run independently. The
small ``shards`` table is written last and records each shard's global start offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    substring,
)

from loanflow.llm.batches import to_utf8_bytes, iter_text_slices
from loanflow.llm.tokenizing import TextEncoder
from loanflow.operators.combine import lookup_join
from loanflow.operators.ranking import with_running_totals
from loanflow.sources.storage import DataRoot

TOKENS, SHARDS = "tokens", "shards"

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, end_offset bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_end bigint, n_docs bigint"
_RANGE_KEY_BYTES = 64


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, compression and sizing options for token files.

    ``encoding`` applies to the token ids and is ``dictionary`` or ``delta``. Dictionary encoding
    suits text, where consecutive ids vary widely. The sorted columns are always delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"ids are encoded by dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark Parquet writer options. Writer v2 delta-encodes non-dictionary columns."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored under ``root``."""

    root: DataRoot

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        root: DataRoot,
        encoder: TextEncoder,
        layout: TokenLayout = TokenLayout(),
    ) -> "TokenFiles":
        """Tokenize and write ``docs``. Fails if ``root`` already contains token files.

        Every row is written, including duplicates; null or empty text produces only the end token.
        Rows with the same ``doc_id`` are ordered by text, and null ids sort last. Other columns are
        not read. Sorting happens before tokenization because token ids take more space than text.
        """
        id_order = asc_nulls_last("doc_id")
        texts = docs.select(
            col("doc_id").cast("bigint"), to_utf8_bytes(col("text")).alias("text")
        )
        # The text prefix in the partition key lets rows with the same or null id span shards.
        partitioned = texts.repartitionByRange(
            id_order, substring("text", 1, _RANGE_KEY_BYTES)
        )
        sorted_texts = partitioned.sortWithinPartitions(id_order, "text")
        tokens = sorted_texts.mapInArrow(
            partial(_encode_shard, encoder), _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.writer_options()).parquet(root.path(TOKENS))

        shard_sizes = (
            root.read(TOKENS, _TOKENS_SCHEMA)
            .groupBy("shard")
            .agg(F.max("end_offset").alias("size"), count("*").alias("n_docs"))
        )
        shards = with_running_totals(shard_sizes, ["size"], ["shard"]).selectExpr(
            "shard",
            "size_running - size AS shard_start",
            "size_running AS shard_end",
            "n_docs",
        )
        shards.write.parquet(root.path(SHARDS))
        return cls(root)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` skip row groups and pages, and ``ids`` is pruned when unused.
        """
        return self._placed(self.root.read(TOKENS, _TOKENS_SCHEMA))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents` sliced to the global token range ``[start, stop)``."""
        overlapping = self._shards().filter(
            f"shard_end > {start} AND shard_start < {stop}"
        )
        shard_key = struct("shard", "shard_start")
        first, last = overlapping.agg(F.min(shard_key), F.max(shard_key)).first()
        if first is None or start >= stop:
            return self.documents().limit(0)
        tokens = self.root.read(TOKENS, _TOKENS_SCHEMA).filter(
            f"shard BETWEEN {first.shard} AND {last.shard}"
            f" AND (shard > {first.shard} OR end_offset > {start - first.shard_start})"
            f" AND (shard < {last.shard} OR offset < {stop - last.shard_start})"
        )
        slice_start = greatest("start", lit(start))
        length = least(expr("start + n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(tokens).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _shards(self) -> DataFrame:
        return self.root.read(SHARDS, _SHARDS_SCHEMA)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shard_starts = self._shards().select("shard", "shard_start")
        return lookup_join(tokens, shard_starts, ["shard"]).selectExpr(
            "doc_id",
            "shard_start + offset AS start",
            "end_offset - offset AS n_tokens",
            "ids",
        )


def _encode_shard(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids = encoder.encode(batch["text"][row_slice])
            offsets = next_offset + ids.offsets.to_numpy().astype(np.int64)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(ids), shard, np.int32),
                    "offset": offsets[:-1],
                    "end_offset": offsets[1:],
                    "ids": ids,
                }
            )
