"""Best-fit packing of documents into training sequences (Ding et al. 2024), with conflicts.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Remainders
are placed longest first, each in the tightest bin that fits it without a conflict. Duplicates
conflict, since a model would learn to copy one from the other. Exceeding the per-source limit is
also a conflict, which keeps a mix of sources in each sequence.

Remainders are hashed into groups of bounded size, which are packed independently. This distributes
a dominant source or cluster evenly, and costs at most a few partially filled bins per group.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    least,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from loanflow.frames import materialize
from loanflow.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    iter_text_slices,
    with_computed_column,
)
from loanflow.llm.components import connected_components, salted_left_join
from loanflow.llm.simhash import SimHash, fingerprint, find_spanning_edges
from loanflow.llm.tokenizing import TextEncoder
from loanflow.operators.reshape import replicate_rows

_ITEM_COLS = ["doc_id", "source", "cluster", "doc_tokens"]
_PIECE_COLS = [*_ITEM_COLS, "piece", "token_start", "n_tokens"]

# Approximate text bytes per task, and tokens held in memory per group, when filling sequences.
_TASK_BYTES, _GROUP_TOKENS = 24 << 20, 3 << 20


@dataclass(frozen=True)
class PackingRules:
    """Bin limits: ``capacity`` tokens, one piece per cluster, ``max_per_source`` pieces per source.

    A source with k times as many documents as all others combined gets k times the limit, since
    there is too little other data to mix it with. The limit does not apply if there is only one
    source, and None disables it. ``group_size`` is the average number of documents packed together.
    """

    capacity: int = 2048
    max_per_source: int | None = 3
    group_size: int = 4096

    def __post_init__(self) -> None:
        limits = self.capacity, self.max_per_source, self.group_size
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("capacity, max_per_source and group_size must be positive")

    def source_limit(self, n_source: int, n_others: int) -> int | None:
        """Return a source's per-bin piece limit, given its piece count and that of all others."""
        if self.max_per_source is None or not n_others:
            return None
        return max(self.max_per_source, self.max_per_source * n_source // n_others)


@dataclass
class _Bin:
    """A sequence being packed, with bitmasks of the sources and clusters it no longer accepts."""

    closed_sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    rules: PackingRules = PackingRules(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents with `pack_items` by token count, including the EOS token.

    ``docs`` must have a ``source`` column. ``cluster`` is a bigint such as the ``component_id`` of
    near duplicates. By default identical texts form a cluster. Null and empty texts are treated as
    identical and take one token each.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    cluster = xxhash64(text) if cluster is None else cluster
    counted, n_tokens = with_computed_column(docs, encoder.count(text))
    return pack_items(
        counted.select("doc_id", "source", cluster, n_tokens).toDF(*_ITEM_COLS), rules
    )


def pack_near_copies_apart(
    docs: DataFrame,
    encoder: TextEncoder,
    rules: PackingRules = PackingRules(),
    simhash: SimHash = SimHash(),
) -> DataFrame:
    """Pack like `pack_documents` in one pass, clustering as `find_near_duplicate_groups` does.

    The cluster id is the smallest fingerprint in the cluster, so rows with a duplicate or null id
    are also separated from their near duplicates.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    computed_cols = fingerprint(text, simhash).alias("node"), encoder.count(text).alias(
        "doc_tokens"
    )
    fingerprinted = materialize(docs.select("doc_id", "source", *computed_cols))
    nodes = materialize(fingerprinted.select("node").distinct())
    roots = connected_components(find_spanning_edges(nodes, simhash))
    with_roots = salted_left_join(fingerprinted, roots, "node", spread_by="doc_id")
    return pack_items(with_roots.withColumn("cluster", coalesce("root", "node")), rules)


def pack_items(items: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign items with ``doc_id``, ``source``, ``cluster`` and ``doc_tokens`` columns to bins.

    The result has those columns and one row per ``piece``: the ``n_tokens`` tokens starting at
    ``token_start`` in the document are placed at ``bin_offset`` in ``bin_id``. Bin ids are unique
    but not consecutive, and are deterministic regardless of row order or partitioning.

    A null source or cluster never conflicts. Duplicate rows and rows with a null id are all
    placed. An item with no tokens produces no pieces. Other columns are ignored.
    """
    typed = items.selectExpr(
        "doc_id", "string(source)", "bigint(cluster)", "bigint(doc_tokens)"
    )
    item_counts = materialize(
        typed.filter("doc_tokens > 0").groupBy(*_ITEM_COLS).count()
    )
    n_items = item_counts.agg(zeroifnull(F.sum("count"))).first()[0]
    n_groups = max(1, math.ceil(n_items / rules.group_size))
    pieces = (
        replicate_rows(item_counts, "count", "copy")
        .withColumn(
            "piece",
            expr(f"explode(sequence(0, (doc_tokens - 1) div {rules.capacity}))"),
        )
        .withColumn("token_start", col("piece") * rules.capacity)
        .withColumn(
            "n_tokens", least(expr("doc_tokens - token_start"), lit(rules.capacity))
        )
        .withColumn(
            "group", pmod(xxhash64(*_ITEM_COLS, "copy", "piece"), lit(n_groups))
        )
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_COLS)]
        )
        sources = _assign_conflict_bits(table["source"])
        clusters = _assign_conflict_bits(table["cluster"])
        placements = best_fit(table["n_tokens"].to_pylist(), sources, clusters, rules)
        bins, offsets = np.array(list(placements)).T
        bin_ids = bins * n_groups + table["group"].to_numpy()
        packed = table.select(_PIECE_COLS).append_column("bin_id", pa.array(bin_ids))
        return packed.append_column("bin_offset", pa.array(offsets))

    schema = pieces.selectExpr(*_PIECE_COLS, "0L AS bin_id", "0L AS bin_offset").schema
    return pieces.groupBy("group").applyInArrow(pack_group, schema.toNullable())


def pack_tokens(
    docs: DataFrame, encoder: TextEncoder, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Pack like `pack_documents`, adding token ``ids``. Rows are grouped by bin, in offset order.

    Texts are hash-partitioned, and each task tokenizes, packs and fills one bounded group at a
    time, so the corpus is tokenized once and tokens are never shuffled. Use `assemble_sequences` to
    get one row per bin.

    Null and empty texts take one token. Duplicate rows and rows with a null id are all placed.
    """
    text = to_utf8_bytes(col("text"))
    source = col("source").cast("string")
    cluster = xxhash64(text).alias("cluster")
    prepared = docs.select("doc_id", source, cluster, text.alias("text"))
    (n_bytes,) = prepared.agg(zeroifnull(F.sum(length("text") + 1))).first()
    n_tasks = max(1, math.ceil(n_bytes / _TASK_BYTES))
    row_hash = xxhash64("doc_id", "source", "cluster")
    with_task = prepared.withColumn("task", pmod(row_hash, lit(n_tasks)).cast("int"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bins = 0
        for group in _tokenize_in_groups(batches, encoder, rules.group_size):
            pieces, bins = _pack_tokenized_docs(group, rules)
            bin_ids = (n_bins + bins) * n_tasks + group["task"][0].as_py()
            n_bins += bins[-1] + 1
            yield pieces.add_column(len(_PIECE_COLS), "bin_id", pa.array(bin_ids))

    bigint_exprs = (
        f"0L AS {name}" for name in [*_PIECE_COLS[3:], "bin_id", "bin_offset"]
    )
    schema = prepared.selectExpr(
        *_PIECE_COLS[:3], *bigint_exprs, "array(0) AS ids"
    ).schema.toNullable()
    partitioned = with_task.repartitionById(n_tasks, "task").sortWithinPartitions(
        row_hash
    )
    return partitioned.mapInArrow(pack_partition, schema)


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    rules: PackingRules,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin index and offset. Sources and clusters are single-bit masks, or 0.

    Bins are kept sorted by free space. The search starts at the first bin with enough space and
    scans forward until one has no conflict; ties go to the oldest bin.
    """
    remainders = Counter(
        source for size, source in zip(sizes, sources) if size < rules.capacity
    )
    n_remainders = remainders.total()
    limits = {
        source: rules.source_limit(n, n_remainders - n)
        for source, n in remainders.items()
    }
    bins: list[_Bin] = []
    by_free_space: list[tuple[int, int]] = []
    for size, source, cluster in zip(sizes, sources, clusters):
        for pos in range(bisect_left(by_free_space, (size, 0)), len(by_free_space)):
            candidate = bins[by_free_space[pos][1]]
            if not (candidate.closed_sources & source or candidate.clusters & cluster):
                free_space, bin_idx = by_free_space.pop(pos)
                break
        else:
            free_space, bin_idx = rules.capacity, len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_idx]
        target_bin.clusters |= cluster
        target_bin.per_source[source] += 1
        if target_bin.per_source[source] == limits.get(source):
            target_bin.closed_sources |= source
        if free_space > size:
            insort(by_free_space, (free_space - size, bin_idx))
        yield bin_idx, rules.capacity - free_space


def fill_sequences(placements: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join placements to separately stored token ids and apply `assemble_sequences`.

    ``tokens`` has one row of ``ids`` per ``doc_id``, as returned by `TokenFiles.documents`.
    Pieces with a null or unmatched ``doc_id`` are dropped.
    """
    joined = placements.join(tokens.select("doc_id", "ids"), "doc_id")
    return assemble_sequences(
        joined.withColumn("ids", expr("slice(ids, token_start + 1, n_tokens)"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each bin's unpadded ``ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = packed.selectExpr("bin_id", "struct(bin_offset, doc_id, ids) AS piece")
    bins = pieces.groupBy("bin_id").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.bin_offset AS offsets",
    )


def _tokenize_in_groups(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, n_docs: int
) -> Iterator[pa.RecordBatch]:
    """Replace text with ``ids``, in groups of about ``n_docs`` rows or `_GROUP_TOKENS` tokens."""
    buffer = []
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        buffer.append(
            docs.drop_columns("text").append_column("ids", encoder.encode(docs["text"]))
        )
        n_tokens = sum(len(part["ids"].values) for part in buffer)
        if sum(map(len, buffer)) >= n_docs or n_tokens >= _GROUP_TOKENS:
            group, buffer = pa.concat_batches(buffer), []
            yield group
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_tokenized_docs(
    docs: pa.RecordBatch, rules: PackingRules
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the packed pieces, sorted by bin and offset, and the bin index of each piece."""
    doc_offsets = docs["ids"].offsets.to_numpy().astype(np.int64)
    lengths = np.diff(doc_offsets)
    n_pieces = -(-lengths // rules.capacity)
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    starts = rules.capacity * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    sizes = np.minimum(lengths[doc_idx] - starts, rules.capacity)

    longest_first = np.argsort(-sizes, kind="stable")
    sources, clusters = (
        _assign_conflict_bits(docs[key].take(doc_idx[longest_first]))
        for key in ("source", "cluster")
    )
    placements = best_fit(sizes[longest_first].tolist(), sources, clusters, rules)
    bins, offsets = np.array(list(placements)).T
    bin_order = np.lexsort([offsets, bins])
    doc_idx, starts, sizes = (
        arr[longest_first[bin_order]] for arr in (doc_idx, starts, sizes)
    )

    tokens = docs["ids"].values
    ids = pa.concat_arrays(
        [tokens.slice(*span) for span in zip(doc_offsets[doc_idx] + starts, sizes)]
    )
    columns = {key: docs[key].take(doc_idx) for key in _PIECE_COLS[:3]}
    columns |= dict(
        zip(
            _PIECE_COLS[3:], [lengths[doc_idx], starts // rules.capacity, starts, sizes]
        )
    )
    columns["bin_offset"] = offsets[bin_order]
    columns["ids"] = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), ids.cast(pa.int32())
    )
    return pa.record_batch(columns), bins[bin_order]


def _assign_conflict_bits(values: pa.Array | pa.ChunkedArray) -> list[int]:
    """Map each duplicated value to its own bit. Nulls and unique values never conflict: use 0."""
    values = values.to_pylist()
    duplicates = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    bit_by_value = {value: 1 << i for i, value in enumerate(duplicates)}
    return [bit_by_value.get(value, 0) for value in values]
