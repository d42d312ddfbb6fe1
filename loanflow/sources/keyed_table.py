"""An idempotent upsert target for ``foreachBatch``, backed by plain Parquet directories."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, zeroifnull
from pyspark.sql.types import StructType

from loanflow.frames import materialize, create_small_df
from loanflow.operators.combine import lookup_join, estimate_row_bytes
from loanflow.operators.ranking import top_n_per_key
from loanflow.session import get_broadcast_threshold, get_rows_per_task
from loanflow.sources import files
from loanflow.sources.storage import DataRoot

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_PART = "part"
_VERSION = "_version"
_STATE = "_state"

# Maximum number of keys pushed down to a scan. The Bloom filter false positive rate is set so
# that, even at this limit, about 90% of row groups with no matching key are skipped.
_MAX_PUSHDOWN_KEYS = 1000
_FALSE_POSITIVE_RATE = 0.1 / _MAX_PUSHDOWN_KEYS

# Maps each partition number, as a string, to the directories that hold its data.
PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of snapshots and per-batch changes. Reads get each key's latest rows.

    ``partition`` is an integer derived from the keys, such as a month or a bucket. A batch reads
    and writes only the partitions containing its keys. Each partition is compacted into a new
    snapshot after ``max_changes`` batches. A manifest, written last, lists the active directories,
    so readers never see a partial batch. Unreferenced directories are left to a retention policy.
    """

    root: DataRoot
    schema: StructType | str
    keys: Sequence[str]
    partition: Column | int = 0
    max_changes: int = 24
    row_group_rows: int = 100_000

    @property
    def version(self) -> int | None:
        """The number of batches applied, or None before the first commit."""
        return self._state()["version"]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._current(self._state()["folders"])

    def history(self) -> DataFrame:
        """Return the snapshots and all later changes. Equals `read` if no key was written twice."""
        return self._stacked(self._state()["folders"]).drop(_VERSION)

    def lookup(
        self,
        lookup_df: DataFrame,
        where: str = "true",
        on: Sequence[str] | None = None,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in ``lookup_df``, among rows that satisfy ``where``.

        ``on`` may be a prefix of the key columns if it determines the partition. Files within a
        partition are sorted and have Bloom filters on the first key column. A small lookup
        therefore reads only the row groups with its keys, and a large one those in its key range.

        If ``n_tasks`` is set, rows are repartitioned across that many tasks before sorting. Use it
        for rows that are much larger in memory than on disk.
        """
        folders = self._state()["folders"]
        leading_key = col(self.keys[0])
        if not folders:
            return self._stacked(folders).drop(_VERSION)
        keys = lookup_df.select(*(on or self.keys))
        pruning_aggs = collect_set(self._part()), F.min(leading_key), F.max(leading_key)
        size_aggs = count("*"), zeroifnull(F.sum(estimate_row_bytes(keys)))
        partitions, min_key, max_key, n_keys, n_bytes = keys.agg(
            *pruning_aggs, *size_aggs
        ).first()
        if n_keys <= min(_MAX_PUSHDOWN_KEYS, get_rows_per_task(self.root.spark)):
            # Exclude null: it matches no row and would disable Bloom filtering for the IN list.
            key_filter = leading_key.isin(
                {key for (key,) in keys.select(leading_key).collect()} - {None}
            )
        else:
            key_filter = leading_key.between(min_key, max_key)
        candidates = (
            self._stacked(_select_partitions(folders, partitions))
            .filter(key_filter)
            .filter(where)
        )
        needs_shuffle = n_bytes > get_broadcast_threshold(self.root.spark)
        join_input = (
            candidates.repartition(n_tasks, *keys.columns)
            if n_tasks and needs_shuffle
            else candidates
        )
        matched_df = lookup_join(
            join_input, keys, keys.columns, "left_semi", n_bytes, same_keys=candidates
        )
        if n_tasks and not needs_shuffle:
            matched_df = matched_df.repartition(n_tasks, *keys.columns)
        return self._newest(matched_df)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(version, self._write(rows, version, _SNAPSHOT))

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, one per key, replacing all existing rows with the same key."""
        folders = self._state()["folders"]
        for part, new_folders in self._write(rows, version, _CHANGES).items():
            folders[part] = folders.get(part, []) + new_folders
        changes = _filter_by_kind(folders, _CHANGES)
        if to_compact := [
            part for part, names in changes.items() if len(names) >= self.max_changes
        ]:
            folders |= self._write(
                self._current(_select_partitions(folders, to_compact)),
                version,
                _SNAPSHOT,
            )
        self._commit(version, folders)

    def sink(
        self, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> Callable[[DataFrame, int], None]:
        """Return a ``foreachBatch`` function that upserts each batch's changes exactly once."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            n_applied = self.version or 0
            if batch_id == n_applied:
                self.upsert(compute_changes(batch), n_applied + 1)
            elif batch_id != n_applied - 1:
                raise RuntimeError(
                    f"{self.root.location} has {n_applied} batches, but the stream is at batch"
                    f" {batch_id}: the table and the checkpoint do not belong together"
                )

        return upsert_batch

    def _state(self) -> dict:
        return self.root.read_state(_STATE) or {"version": None, "folders": {}}

    def _commit(self, version: int, folders: PartitionFolders) -> None:
        self.root.write_state(_STATE, {"version": version, "folders": folders})

    def _part(self) -> Column:
        return zeroifnull(lit(self.partition).cast("bigint")).cast("string")

    def _write(self, rows: DataFrame, version: int, kind: str) -> PartitionFolders:
        name = f"{version:010d}-{kind}"
        versioned_df = rows.withColumns({_VERSION: lit(version), _PART: self._part()})
        sorted_df = versioned_df.hint("rebalance", _PART).sortWithinPartitions(
            _PART, *self.keys
        )
        options = {
            "parquet.block.row.count.limit": self.row_group_rows,
            f"parquet.bloom.filter.enabled#{self.keys[0]}": True,
            f"parquet.bloom.filter.fpp#{self.keys[0]}": _FALSE_POSITIVE_RATE,
            # Use the smallest sufficient filter per row group; candidate sizes halve from 1 MB.
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self.keys[0]}": 11,
        }
        self.root.store(name, sorted_df, [_PART], options)
        partition_dirs = files.list_names(
            self.root.spark, self.root.path(name), f"{_PART}=*"
        )
        return {folder.partition("=")[2]: [name] for folder in partition_dirs}

    def _current(self, folders: PartitionFolders) -> DataFrame:
        """Merge changes into snapshots with an anti join, as snapshots may have duplicate keys."""
        snapshots, changes = (
            _filter_by_kind(folders, kind) for kind in (_SNAPSHOT, _CHANGES)
        )
        if not changes:
            return self._stacked(snapshots).drop(_VERSION)
        latest_df = self._newest(self._stacked(changes))
        if not snapshots:
            return latest_df
        latest_df = materialize(latest_df)
        snapshot_df = self._stacked(snapshots).drop(_VERSION)
        unchanged_df = lookup_join(
            snapshot_df, latest_df.select(*self.keys), self.keys, "left_anti"
        )
        return latest_df.unionByName(unchanged_df)

    def _stacked(self, folders: PartitionFolders) -> DataFrame:
        empty_df = create_small_df(self.root.spark, [], self.schema).withColumn(
            _VERSION, lit(0)
        )
        paths = [
            self.root.path(f"{name}/{_PART}={part}")
            for part, names in folders.items()
            for name in names
        ]
        return (
            self.root.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, self.keys, [desc(_VERSION)], 1).drop(_VERSION)


def _select_partitions(
    folders: PartitionFolders, partitions: Iterable[str]
) -> PartitionFolders:
    return {part: folders[part] for part in partitions if part in folders}


def _filter_by_kind(folders: PartitionFolders, kind: str) -> PartitionFolders:
    filtered = {
        part: [n for n in names if n.endswith(kind)] for part, names in folders.items()
    }
    return {part: names for part, names in filtered.items() if names}
