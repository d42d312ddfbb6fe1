"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and each document's words are streamed through
it, so the corpus is never shuffled. Words are runs of digits, lowercased ASCII letters and
non-ASCII characters, so matching ignores ASCII case, punctuation and whitespace.
"""

import pickle
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sha2, unhex, zeroifnull

from loanflow.frames import materialize
from loanflow.llm.automaton import Automaton
from loanflow.llm.batches import (
    apply_row_udf,
    to_utf8_bytes,
    with_computed_column,
    with_struct_fields,
)
from loanflow.llm.documents import with_edited_text
from loanflow.llm.side_tables import TaskReader, make_task_reader
from loanflow.llm.spans import Span, merge_spans, replace_spans
from loanflow.operators.combine import lookup_join, union_all
from loanflow.operators.ranking import with_running_totals
from loanflow.sources.storage import DataRoot

_NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_WORD = re.compile(rb"[^ ]+")

_BLOCKS = "start bigint, block binary"
_BLOCK_BYTES = 1 << 18

_MATCHES_SCHEMA = "struct<hits: array<array<bigint>>, names: array<string>>"
_REPORT_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,"
    " remainder: string, leaks_again: boolean>"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for reporting a match and for dropping a document.

    A match must be at least ``window_words`` long, or cover a shorter item in full. A document is
    dropped if the fraction of its words in such matches exceeds ``max_coverage``.

    Each automaton indexes ``automaton_bytes`` of item text, rounded up to the end of its last item,
    and uses about 80 times that much memory per Python worker. Larger benchmarks give the same
    result but need one extra corpus scan per automaton; each scan materializes only its matches.
    """

    window_words: int = 10
    max_coverage: float = 0.5
    automaton_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")


@dataclass
class _LazyAutomaton:
    """An automaton that each task loads on first use."""

    read: Callable[[], bytes]

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton(*pickle.loads(self.read()))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Annotate each document with its overlap with ``items``, a table of ``item_id`` and ``text``.

    ``n_hit`` counts the matched words out of ``n_words``. ``spans`` holds the matched ranges as
    word and code point offsets, and ``item_ids`` the matched item ids as sorted strings.
    ``remainder`` is the text with each span replaced by a newline, or null if nothing matched.

    Rows are evaluated independently. Null text in either table has no words. Item ids are
    deduplicated, and items with a null id are matched but omitted from ``item_ids``.
    """
    scanned_df, report_col = _scan_documents(docs, items, thresholds, check_cuts=False)
    return with_struct_fields(
        scanned_df, col(report_col).dropFields("leaks_again")
    ).drop(report_col)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Remove the spans reported by `find_contamination`, leaving clean documents unchanged.

    A document is dropped if it exceeds ``max_coverage``, or if removing a span joins the
    surrounding words into a new match. The output therefore contains no window of any item.
    """
    docs, report_col = _scan_documents(docs, items, thresholds, check_cuts=True)
    report = col(report_col)
    retained_df = docs.filter(
        (report.n_hit <= thresholds.max_coverage * report.n_words) & ~report.leaks_again
    )
    return with_edited_text(retained_df, report.remainder).drop(report_col)


def _build_automata(
    items: DataFrame, thresholds: ContaminationThresholds
) -> list[_LazyAutomaton]:
    """Build automata on the executors and write them to shared storage. Returns at least one."""

    def build_automaton_blocks(rows: pa.Table) -> pa.Table:
        words = (
            text.translate(_NORMALISATION_TABLE).split()
            for text in rows["text"].to_pylist()
        )
        data = _serialize_automaton(
            zip(rows["name"].to_pylist(), words), thresholds.window_words
        )
        starts = range(0, len(data), _BLOCK_BYTES)
        blocks = [data[start : start + _BLOCK_BYTES] for start in starts]
        parts = pa.repeat(rows["part"][0], len(blocks))
        return pa.table({"part": parts, "start": list(starts), "block": blocks})

    root = DataRoot.scratch(items.sparkSession, "leaks")
    schema = f"part bigint, {_BLOCKS}"
    blocks_df = (
        _partition_items(items, thresholds.automaton_bytes)
        .groupBy("part")
        .applyInArrow(build_automaton_blocks, schema)
    )
    partitions_df = (
        root.write("automata", blocks_df, ["part"]).filter("start = 0").select("part")
    )
    paths = [f"automata/part={part}" for (part,) in sorted(partitions_df.collect())]
    readers = [
        partial(_concat_blocks, make_task_reader(root, path, _BLOCKS)) for path in paths
    ]
    return [
        *map(
            _LazyAutomaton,
            readers or [partial(_serialize_automaton, [], thresholds.window_words)],
        )
    ]


def _partition_items(items: DataFrame, max_bytes: int) -> DataFrame:
    """Return each item's ``name``, ``text`` and ``part``, the ``max_bytes`` chunk it starts in."""
    sized_df = materialize(
        items.filter("text IS NOT NULL")
        .selectExpr("string(item_id) AS name", "binary(string(text)) AS text")
        .selectExpr("*", "length(text) + 1L AS size", "xxhash64(name, text) AS digest")
    )
    n_rows, n_bytes = sized_df.agg(count("*"), zeroifnull(F.sum("size"))).first()
    if n_bytes <= max_bytes:
        return sized_df.selectExpr("name", "text", "0L AS part")
    cumulative_df = with_running_totals(sized_df, ["size"], ["digest"], n_rows=n_rows)
    return cumulative_df.selectExpr(
        "name", "text", f"(size_running - size) div {max_bytes} AS part"
    )


def _serialize_automaton(
    items: Iterable[tuple[str | None, list[bytes]]], window: int
) -> bytes:
    return pickle.dumps(tuple(Automaton.of(items, window)))


def _concat_blocks(read_blocks: TaskReader) -> bytes:
    return b"".join(read_blocks().sort_by("start")["block"].to_pylist())


def _scan_documents(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds,
    check_cuts: bool,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a report column, and its name. Tasks load one automaton at a time."""
    automata = _build_automata(items, thresholds)
    text = col("text")
    if len(automata) == 1:
        report = partial(_scan_text, automata[0], thresholds.window_words)
        return with_computed_column(docs, apply_row_udf(report, _REPORT_SCHEMA, text))

    key_col, matches_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "found")
    )
    keyed_df = docs.withColumn(key_col, unhex(sha2(to_utf8_bytes(text), 256)))
    matches_df = _materialize_matches(keyed_df.select(key_col, "text"), automata).toDF(
        key_col, matches_col
    )
    if check_cuts:
        cut_contexts = apply_row_udf(
            partial(_get_cut_contexts, thresholds.window_words),
            "array<binary>",
            text,
            col(matches_col),
        )
        contexts_df = lookup_join(keyed_df, matches_df, [key_col], "inner").select(
            key_col, explode(cut_contexts)
        )
        new_matches_df = _materialize_matches(contexts_df, automata).toDF(
            key_col, "again"
        )
        flagged_matches = col(matches_col).withField(
            "leaks_again", col("again").isNotNull()
        )
        matches_df = materialize(
            matches_df.join(new_matches_df, key_col, "left").select(
                key_col, flagged_matches.alias(matches_col)
            )
        )
    report = apply_row_udf(_build_report, _REPORT_SCHEMA, text, col(matches_col))
    scanned_df, report_col = with_computed_column(
        lookup_join(keyed_df, matches_df, [key_col]), report
    )
    return scanned_df.drop(key_col, matches_col), report_col


def _materialize_matches(
    keyed_texts: DataFrame, automata: list[_LazyAutomaton]
) -> DataFrame:
    """Return one row per matched key, combining its `_find_matches` results across all automata."""

    def scan(shared: _LazyAutomaton) -> DataFrame:
        matches = apply_row_udf(
            partial(_find_matches, shared), _MATCHES_SCHEMA, col("text")
        )
        matched_df = with_struct_fields(
            keyed_texts.toDF("key", "text"), matches
        ).filter("size(hits) > 0")
        return materialize(matched_df.drop("text").dropDuplicates(["key"]))

    merge_sql = "struct(flatten(collect_list(hits)) AS hits, flatten(collect_list(names)) AS names)"
    return materialize(
        union_all(*map(scan, automata)).groupBy("key").agg(expr(merge_sql))
    )


def _scan_text(shared: _LazyAutomaton, window: int, text: bytes) -> dict:
    matches = _find_matches(shared, text)
    cut_contexts = _get_cut_contexts(window, text, matches) if matches["hits"] else []
    has_new_match = any(
        _find_matches(shared, context)["hits"] for context in cut_contexts
    )
    return _build_report(text, matches | {"leaks_again": has_new_match})


def _find_matches(shared: _LazyAutomaton, text: bytes) -> dict:
    """Return the matched word spans (``hits``) and their item ids (``names``) for one automaton."""
    automaton = shared.automaton
    hits = list(automaton.occurrences(text.translate(_NORMALISATION_TABLE).split()))
    item_ids = set().union(
        *(automaton.windows[state][1] for state in {hit[2] for hit in hits})
    )
    return {
        "hits": merge_spans(hit[:2] for hit in hits),
        "names": list(item_ids - {None}),
    }


def _get_cut_contexts(window: int, text: bytes, found: dict) -> list[bytes]:
    """Return the words around each removed span, the only places a new match can form."""
    words, remaining_words, cuts, prev_end = (
        text.translate(_NORMALISATION_TABLE).split(),
        [],
        [],
        0,
    )
    for start, end in merge_spans(found["hits"]):
        remaining_words += words[prev_end:start]
        cuts.append(len(remaining_words))
        prev_end = end
    remaining_words += words[prev_end:]
    return [
        b" ".join(remaining_words[max(cut - window + 1, 0) : cut + window - 1])
        for cut in cuts
    ]


def _build_report(text: bytes, found: dict | None) -> dict:
    found = found or {"hits": [], "names": []}
    normalised = text.translate(_NORMALISATION_TABLE)
    hits = merge_spans(found["hits"])
    spans, remainder = _remove_spans(text, normalised, hits) if hits else ([], None)
    return {
        "n_words": len(normalised.split()),
        "n_hit": sum(end - start for start, end in hits),
        "item_ids": sorted({*found["names"]}),
        "spans": spans,
        "remainder": remainder,
        "leaks_again": found.get("leaks_again", False),
    }


def _remove_spans(
    text: bytes, normalised: bytes, hits: list[Span]
) -> tuple[list[tuple], str]:
    """Return the spans as word and code point offsets, and the text with a newline for each."""
    word_spans = [word.span() for word in _WORD.finditer(normalised)]
    byte_spans = [(word_spans[start][0], word_spans[end - 1][1]) for start, end in hits]
    segments = pairwise([0, *(offset for span in byte_spans for offset in span)])
    char_offsets = list(
        accumulate(len(text[a:b].decode(errors="replace")) for a, b in segments)
    )
    spans = [
        (*hit, start, end)
        for hit, start, end in zip(hits, char_offsets[::2], char_offsets[1::2])
    ]
    return spans, replace_spans(text, byte_spans, b"\n").decode(errors="replace")
