"""Exact substring deduplication with distributed suffix arrays (Lee et al. 2022).

A *window* is the first ``min_bytes`` of a suffix. Sorting suffixes to that depth makes identical
windows adjacent, and all but the earliest are duplicates. Identical windows share an anchor (see
`minimizers`), so each anchor's suffixes can be sorted independently:

1. Shuffle the texts once, into shards of a few megabytes that all later steps reuse.
2. Count anchors. Windows whose anchor occurs once cannot be duplicates and are not shuffled again.
3. Deduplicate the remaining runs of windows within each shard by sorting whole runs.
4. Shuffle the distinct runs by anchor, then sort them as whole runs and again by suffix.
5. Shuffle the duplicates back to their shards and remove them from the texts.

To handle skew, runs of a hot (``crowded``) anchor, such as a licence quoted by a third of the
documents, are partitioned by content in step 4, and the distinct ones are repartitioned by window.
Each key therefore sends a task either at most ``max_anchor_runs`` rows or about one row per shard,
and the latter are streamed. Hashes are used only for partitioning; `suffix_sort` always compares
the actual bytes to decide whether two windows are equal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanflow.frames import materialize
from loanflow.llm.batches import (
    lengths_to_offsets,
    chunks,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    to_utf8_bytes,
)
from loanflow.llm.minimizers import Runs, iter_minimizer_runs
from loanflow.llm.suffix_sort import WORD_BYTES, rank_suffixes
from loanflow.operators.combine import lookup_join
from loanflow.session import get_rows_per_task

# A run of windows, located by shard and start offset. Null bytes mark a confirmed duplicate.
_RUN_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "crowded": pa.bool_(),
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "start": pa.int64(),
        "n_windows": pa.int64(),
        "lead": pa.int64(),
        "bytes": pa.binary(),
    }
)
_ANCHORS_SCHEMA = "key bigint, shard int, n_runs bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_CORPUS_SORT_COLS = "doc_id", "shard", "start"

_ROW_OVERHEAD_BYTES = 16
_SUFFIX_BATCH_SIZE = 1 << 17
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Substring deduplication settings. ``min_bytes`` is the shortest duplicate to remove.

    The other settings affect performance only. Longer anchors match less often by chance, which
    helps on a very large corpus, but there are more of them.
    """

    min_bytes: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 8 << 20
    max_anchor_runs: int = 2048

    def __post_init__(self) -> None:
        if not WORD_BYTES <= self.anchor_bytes <= self.min_bytes <= 1 << 20:
            raise ValueError(
                f"need {WORD_BYTES} <= anchor_bytes <= min_bytes <= 2 ** 20"
            )


def remove_repeated_substrings(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by offset. Substrings never cross documents, may
    overlap their first occurrence, and are matched against the original input. For each input row,
    return ``doc_id``, ``n_bytes``, the removed ``spans`` as byte offsets, the ``kept`` bytes, and
    those bytes decoded as ``text``, with U+FFFD where a removal split a character.

    Rows with the same id are ordered by text, so the second of two identical rows is a duplicate.
    Null ids sort last. Other columns are not read.
    """
    sharded_df, n_shards = shard_documents(docs, search.shard_bytes)

    def group_by_shard() -> GroupedData:
        """Group by shard with an identical plan on each call, so Spark reuses a single shuffle."""
        return sharded_df.toDF(*sharded_df.columns).groupBy("shard")

    tasks = _DedupTasks(search)
    run_schema = from_arrow_schema(_RUN_SCHEMA)
    anchors = group_by_shard().applyInArrow(
        lambda rows: tasks.count_anchors(rows), _ANCHORS_SCHEMA
    )
    duplicate_anchors = find_duplicate_anchors(anchors, n_shards).select(
        "shard", "key", (col("n_runs") > search.max_anchor_runs).alias("crowded")
    )
    runs = (
        group_by_shard()
        .cogroup(duplicate_anchors.groupBy("shard"))
        .applyInArrow(lambda rows, keys: tasks.cut_runs(rows, keys), run_schema)
    )
    for sort_fn in (tasks.sort_runs, tasks.sort_windows):
        keyed_df = runs.withColumn("key", expr("if(crowded, xxhash64(bytes), key)"))
        # Use a total order so that a retried task emits exactly the same rows.
        sorted_df = keyed_df.repartition("key").sortWithinPartitions(
            "key", "shard", "start", "n_windows"
        )
        runs = sorted_df.mapInArrow(sort_fn, run_schema)
    return (
        group_by_shard()
        .cogroup(runs.select("shard", "start", "n_windows").groupBy("shard"))
        .applyInArrow(
            lambda rows, duplicates: tasks.cut_repeats(rows, duplicates),
            _CLEANED_SCHEMA,
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def find_duplicate_anchors(anchors: DataFrame, n_shards: int) -> DataFrame:
    """Return each shard's anchors that have multiple runs corpus-wide, with the total as ``n_runs``.

    A hot anchor has one row per shard. If that many rows fit in one task, a window function sums
    them in a single shuffle. Otherwise, totals are aggregated and joined back with hot keys salted.
    """
    if n_shards <= get_rows_per_task(anchors.sparkSession):
        total = F.sum("n_runs").over(Window.partitionBy("key"))
        return anchors.withColumn("n_runs", total).where("n_runs > 1")
    anchors = materialize(anchors)
    totals = (
        anchors.groupBy("key").agg(F.sum("n_runs").alias("n_runs")).where("n_runs > 1")
    )
    return lookup_join(anchors.drop("n_runs"), materialize(totals), ["key"], "inner")


def shard_documents(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``shard``, ``doc_id`` and binary ``text``, and the shard count.

    Rows are hash-partitioned by id into shards of about ``shard_bytes``. Rows that share an id
    (including null) and would overflow a shard are range-partitioned by id and text into extra
    shards instead.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes(col("text")).alias("text")
    )
    # Wrap the id in a struct to get a null-safe join key.
    keyed_df = texts.withColumn("key", struct("doc_id"))
    size = F.sum(length("text") + _ROW_OVERHEAD_BYTES)
    sizes_by_id = keyed_df.groupBy("key").agg(
        size.alias("size"), ((count("*") > 1) & (size > shard_bytes)).alias("overfull")
    )
    n_bytes, skewed_bytes = sizes_by_id.selectExpr(
        "zeroifnull(sum(size))", "zeroifnull(sum(size) FILTER (WHERE overfull))"
    ).first()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil((n_bytes - skewed_bytes) / shard_bytes), 4 * n_cores)
    hash_shard = pmod(xxhash64("doc_id"), lit(n_shards)).cast("int").alias("shard")
    if not skewed_bytes:
        return texts.select(hash_shard, "*"), n_shards

    n_extra_shards = math.ceil(skewed_bytes / shard_bytes)
    skewed_keys = materialize(sizes_by_id.where("overfull").select("key"))
    unskewed_df = lookup_join(keyed_df, skewed_keys, ["key"], "left_anti").select(
        hash_shard, *texts.columns
    )
    # Identical rows are interchangeable, so the source partition id is a safe tiebreaker.
    skewed_df = (
        lookup_join(keyed_df, skewed_keys, ["key"], "left_semi")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(n_extra_shards, *texts.columns, "origin")
        .select((n_shards + spark_partition_id()).alias("shard"), *texts.columns)
    )
    return unskewed_df.union(materialize(skewed_df)), n_shards + n_extra_shards


class _Shard:
    """A shard's texts in one buffer, ordered deterministically across steps and task retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data, self.bounds = flatten_bytes(rows["text"].combine_chunks())

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


class _DedupTasks:
    """Executor-side steps of `remove_repeated_substrings`."""

    def __init__(self, search: RepeatSearchConfig) -> None:
        self.window = search.min_bytes
        self.anchor = search.anchor_bytes

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Count the runs of each distinct anchor in a shard."""
        shard = _Shard(rows)
        keys = np.concatenate(
            [np.empty(0, np.int64), *(runs.key for runs in self._runs(shard))]
        )
        keys, counts = np.unique(keys, return_counts=True)
        shard_ids = np.full(len(keys), shard.number, np.int32)
        return pa.table({"key": keys, "shard": shard_ids, "n_runs": counts})

    def cut_runs(self, rows: pa.Table, duplicate_anchors: pa.Table) -> pa.Table:
        """Extract a shard's runs for the given anchors, marking later copies as duplicates."""
        shard = _Shard(rows)
        duplicate_anchors = duplicate_anchors.sort_by("key")
        batches = []
        keys = duplicate_anchors["key"].to_numpy()
        is_hot = duplicate_anchors["crowded"].to_numpy()
        for runs in self._runs_among(shard, keys):
            is_duplicate = self._equal_earlier_run(shard.data, runs)
            batches.append(
                _build_known_repeat_rows(
                    shard.number, runs.start[is_duplicate], runs.n_windows[is_duplicate]
                )
            )
            runs = runs.pick(~is_duplicate)
            fields = runs._asdict() | {
                "crowded": is_hot[np.searchsorted(keys, runs.key)],
                "doc_id": shard.doc_ids.take(shard.owner(runs.start)),
                "shard": np.full(len(runs.key), shard.number, np.int32),
            }
            batches += self._with_bytes(pa.record_batch(fields), shard.data, runs.start)
        return pa.Table.from_batches(batches, _RUN_SCHEMA)

    def sort_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicates from runs sorted by key, plus the individual windows of hot anchors."""
        for duplicates, distinct, is_new in self._distinct_runs(batches):
            yield from duplicates
            is_hot = distinct["crowded"].to_numpy(zero_copy_only=False)
            yield from self._single_windows(distinct.filter(is_hot & is_new))
            yield from self._repeated_windows(distinct.filter(~is_hot))

    def sort_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicates from individual windows sorted by key."""
        for duplicates, _, _ in self._distinct_runs(batches):
            yield from duplicates

    def cut_repeats(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the bytes covered by duplicate windows from a shard's texts."""
        shard = _Shard(rows)
        duplicates = duplicates.sort_by("start")
        starts = duplicates["start"].to_numpy()
        ends = np.maximum.accumulate(
            starts + self._n_bytes(duplicates["n_windows"].to_numpy())
        )
        doc_idx, starts, ends = _merge_adjacent_ranges(
            shard.owner(starts), starts, ends
        )

        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(shard.data))
        kept_bytes = shard.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(shard.bounds)))
        removed_before = lengths_to_offsets(ends - starts)[span_offsets]
        doc_starts = shard.bounds[doc_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": unflatten_bytes(kept_bytes, shard.bounds - removed_before).cast(
                    pa.binary()
                ),
            }
        )

    def _n_bytes(self, n_windows: np.ndarray) -> np.ndarray:
        return n_windows + self.window - 1

    def _runs(self, shard: _Shard) -> Iterator[Runs]:
        return iter_minimizer_runs(shard.data, shard.bounds, self.window, self.anchor)

    def _runs_among(self, shard: _Shard, keys: np.ndarray) -> Iterator[Runs]:
        """Yield the shard's runs whose key is in the sorted ``keys``, batched to fit one sort."""
        batch, n_runs = [], 0
        for runs in self._runs(shard) if len(keys) else ():
            candidate_keys = keys.take(np.searchsorted(keys, runs.key), mode="clip")
            batch.append(runs.pick(candidate_keys == runs.key))
            n_runs += len(batch[-1].key)
            if n_runs >= _SUFFIX_BATCH_SIZE:
                yield Runs.join(batch)
                batch, n_runs = [], 0
        if n_runs:
            yield Runs.join(batch)

    def _equal_earlier_run(self, data: np.ndarray, runs: Runs) -> np.ndarray:
        """Return a mask of the runs that are byte-identical to an earlier entry in ``runs``."""
        buckets = (
            np.unique(runs.key, return_inverse=True)[1] * self.window + runs.n_windows
        )
        depths = self._n_bytes(runs.n_windows)
        return _is_duplicate_rank(rank_suffixes(data, runs.start, depths, buckets))

    def _distinct_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[list[pa.RecordBatch], pa.RecordBatch, np.ndarray]]:
        """Yield each batch's duplicate runs, its distinct runs, and a mask of the newly seen ones.

        Distinct runs are sorted by key, then by corpus order. A key can span batches, so the
        distinct runs of the last key are carried over.
        """
        carryover = pa.RecordBatch.from_pylist([], _RUN_SCHEMA)
        for batch in batches:
            known_duplicates = batch.filter(batch["bytes"].is_null())
            rows = pa.concat_batches(
                [carryover, batch.filter(batch["bytes"].is_valid()).cast(_RUN_SCHEMA)]
            )
            order = pc.sort_indices(
                rows, [(name, "ascending") for name in ("key", *_CORPUS_SORT_COLS)]
            )
            rows = rows.take(order)
            is_duplicate = self._equal_earlier_run(*_flatten_runs(rows))
            duplicates, distinct = rows.filter(is_duplicate), rows.filter(~is_duplicate)
            duplicates = _build_known_repeat_rows(
                *(duplicates[c].to_numpy() for c in ("shard", "start", "n_windows"))
            )
            yield [known_duplicates, duplicates], distinct, order.to_numpy()[
                ~is_duplicate
            ] >= carryover.num_rows
            keys = distinct["key"].to_numpy()
            carryover = distinct.filter(keys == keys[-1:])

    def _repeated_windows(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows by suffix-sorting runs that share an anchor, bucketed by its offset."""
        data, runs = _flatten_runs(rows)
        _, group_starts, sizes = np.unique(
            runs.key, return_index=True, return_counts=True
        )
        group_starts = group_starts[sizes > 1]
        sizes = sizes[sizes > 1]
        window_offsets = lengths_to_offsets(runs.n_windows)
        for chunk in chunks(
            window_offsets[group_starts + sizes] - window_offsets[group_starts],
            _SUFFIX_BATCH_SIZE,
        ):
            members = concat_ranges(group_starts[chunk], sizes[chunk])
            run_idx, offset = _expand_windows(members, runs.n_windows[members])
            anchor_ids = np.repeat(
                np.repeat(group_starts[chunk], sizes[chunk]), runs.n_windows[members]
            )
            buckets = anchor_ids * self.window + runs.lead[run_idx] - offset
            depths = np.full(len(run_idx), self.window)
            is_duplicate = _is_duplicate_rank(
                rank_suffixes(data, runs.start[run_idx] + offset, depths, buckets)
            )
            run_idx = run_idx[is_duplicate]
            offset = offset[is_duplicate]
            starts = rows["start"].to_numpy()[run_idx] + offset
            yield _build_known_repeat_rows(
                rows["shard"].to_numpy()[run_idx], starts, np.ones_like(starts)
            )

    def _single_windows(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Explode each run into single-window runs."""
        data, runs = _flatten_runs(rows)
        for chunk in chunks(runs.n_windows, _SUFFIX_BATCH_SIZE):
            run_idx, offset = _expand_windows(
                np.arange(chunk.start, chunk.stop), runs.n_windows[chunk]
            )
            fields = {
                name: rows[name].take(run_idx)
                for name in ("key", "crowded", "doc_id", "shard")
            }
            fields["start"] = rows["start"].to_numpy()[run_idx] + offset
            fields |= {
                "n_windows": np.ones_like(run_idx),
                "lead": runs.lead[run_idx] - offset,
            }
            yield from self._with_bytes(
                pa.record_batch(fields), data, runs.start[run_idx] + offset
            )

    def _with_bytes(
        self, rows: pa.RecordBatch, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Add a ``bytes`` column with each run's content, read from ``data`` at ``starts``."""
        lengths = self._n_bytes(rows["n_windows"].to_numpy())
        for chunk in chunks(lengths, _BATCH_BYTES):
            content = unflatten_bytes(
                data[concat_ranges(starts[chunk], lengths[chunk])],
                lengths_to_offsets(lengths[chunk]),
            )
            yield rows[chunk].append_column("bytes", content).select(
                _RUN_SCHEMA.names
            ).cast(_RUN_SCHEMA)


def _flatten_runs(rows: pa.RecordBatch) -> tuple[np.ndarray, Runs]:
    """Concatenate the bytes of shuffled runs; return the buffer and the runs with offsets into it."""
    data, bounds = flatten_bytes(rows["bytes"])
    key, n_windows, lead = (
        rows[name].to_numpy() for name in ("key", "n_windows", "lead")
    )
    return data, Runs(key, bounds[:-1], n_windows, lead)


def _expand_windows(
    run_idx: np.ndarray, n_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the offset within that run for every window."""
    return np.repeat(run_idx, n_windows), concat_ranges(
        np.zeros_like(run_idx), n_windows
    )


def _is_duplicate_rank(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that have the same rank as an earlier entry."""
    indices = np.arange(len(ranks))
    first_idx = np.full(len(ranks), len(ranks))
    np.minimum.at(first_idx, ranks, indices)
    return first_idx[ranks] < indices


def _merge_adjacent_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive ranges of a group where one starts inside or at the end of the previous."""
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (
        (group_ids[1:] != group_ids[:-1])
        | (starts[1:] > ends[:-1])
        | (starts[1:] < starts[:-1])
    )
    first_idx = np.flatnonzero(is_new_range)
    return group_ids[first_idx], starts[first_idx], np.maximum.reduceat(ends, first_idx)


def _build_known_repeat_rows(
    shard: np.ndarray | int, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    """Build rows for confirmed duplicate runs. The key only distributes them across partitions."""
    shard = np.broadcast_to(shard, starts.shape)
    shard, starts, ends = _merge_adjacent_ranges(shard, starts, starts + n_windows)
    fields = {
        "key": starts + shard,
        "shard": shard,
        "start": starts,
        "n_windows": ends - starts,
    }
    return pa.record_batch(
        {name: fields.get(name, pa.nulls(len(starts))) for name in _RUN_SCHEMA.names}
    ).cast(_RUN_SCHEMA)
