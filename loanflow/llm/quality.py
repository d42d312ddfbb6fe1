"""Quality filters based on word counts, repetition and compression ratio.

Prose of a given length compresses to a fairly narrow band of ratios. Templates, logs and spam fall
below it; encoded blobs and noise fall above it. Fixed-size chunks are checked as well as the whole
text, because a repetitive half and a random half average out to a normal ratio.

The band depends on the corpus, so it is fitted to the ratios of all its documents: median and
spread as functions of length, separately for scripts with one, two or more bytes per character.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from loanflow.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    apply_batch_udf,
    concat_ranges,
    with_struct_fields,
)
from loanflow.llm.ratio_curves import Observed, fit_ratio_curves
from loanflow.sources.storage import DataRoot

# Length in bytes, and the minimum and maximum compression ratio accepted there. Short texts
# compress less. These limits are wide enough for any script; `CorpusBands` narrows them per corpus.
OUTER_BANDS = (
    (64, 0.55, 1.20),
    (256, 0.43, 0.95),
    (1 << 10, 0.36, 0.75),
    (1 << 12, 0.29, 0.68),
    (1 << 14, 0.24, 0.62),
    (1 << 16, 0.20, 0.58),
    (1 << 20, 0.15, 0.55),
)

# Ratios are quantized to thousandths and counted per length bucket. Chunks have their own bucket.
_RATIO_STEPS = 1000
_BUCKETS_PER_DOUBLING = 2
_BUCKET_LENGTHS = 2 ** (np.arange(32 * _BUCKETS_PER_DOUBLING) / _BUCKETS_PER_DOUBLING)
_CHUNK_BUCKET = -2
# A text's weight is split across its chunks. Integer weights make the sums order-independent.
_TEXT_WEIGHT_SCALE = 1 << 24

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, reason string,"
    " compression_ratio double, n_chunks bigint, n_repetitive_chunks bigint,"
    " n_incompressible_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Limits are interpolated on a log scale between the lengths in ``bands``, and are constant
    outside that range. Up to ``max_odd_chunk_percent`` of the chunks may fall outside their band.

    Within ``bands``, the limits narrow to ``spreads_below`` and ``spreads_above`` robust standard
    deviations around the corpus median, on a log scale. The upper margin is wider because names,
    numbers and quotations raise the ratio of good prose. The standard deviation is floored at
    ``min_spread``, so that slight differences are not rejected in a uniform corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = OUTER_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 35
    zstd_level: int = 3
    spreads_below: float = 3.5
    spreads_above: float = 7.0
    min_spread: float = 0.02

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratio for texts of the given lengths."""
        lengths, lower, upper = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_bytes, np.log(lengths), lower), np.interp(
            log_bytes, np.log(lengths), upper
        )


@dataclass(frozen=True)
class CorpusBands:
    """Lower and upper compression ratio limits fitted to a corpus, keyed by bytes per character.

    ``texts`` has one pair per length bucket, and ``chunks`` a single pair. The limits widen
    gradually towards the outer bands at lengths with few samples. A text of a rare length is still
    checked through its chunks, which are comparable with those of all other texts.
    """

    texts: dict[int, list[list[float]]] = field(default_factory=dict)
    chunks: dict[int, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: QualityRules = QualityRules()
    ) -> "CorpusBands":
        """Fit the bands to all texts within the outer limits, most of which must be prose.

        Texts are deduplicated and weighted equally regardless of length. Only a histogram is
        collected to the driver, and its size does not depend on the number of texts.
        """
        histograms = defaultdict(lambda: defaultdict(list))
        for width, bucket, step, weight in sorted(
            _ratio_histogram(docs, rules).collect()
        ):
            is_chunk = bucket == _CHUNK_BUCKET
            length = rules.chunk_bytes if is_chunk else _BUCKET_LENGTHS[bucket]
            histograms[is_chunk, width][length].append(
                (step / _RATIO_STEPS, weight / _TEXT_WEIGHT_SCALE)
            )
        texts, chunks = {}, {}
        for (is_chunk, width), by_length in histograms.items():
            if is_chunk:
                (chunks[width],) = _fit_ratio_limits(
                    by_length, np.array([rules.chunk_bytes]), rules
                )
            else:
                texts[width] = _fit_ratio_limits(by_length, _BUCKET_LENGTHS, rules)
        return cls(texts, chunks)

    def save(self, root: DataRoot, name: str) -> None:
        """Save the bands so that later batches of any size are checked against the same limits."""
        root.write_json(name, [list(self.texts.items()), list(self.chunks.items())])

    @classmethod
    def load(cls, root: DataRoot, name: str) -> "CorpusBands":
        """Load bands written by `save`."""
        if (stored := root.read_json(name)) is None:
            raise FileNotFoundError(f"no finished bands at {root.path(name)}")
        return cls(*map(dict, stored))

    def of_texts(
        self, rules: QualityRules, widths: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        """Return each text's lower and upper ratio limits, interpolated between length buckets."""
        outer_band = rules.band(n_bytes)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        band = np.array(outer_band)
        for width, knots in self.texts.items():
            mask = widths == width
            band[:, mask] = [
                np.interp(log_bytes[mask], np.log(_BUCKET_LENGTHS), y)
                for y in zip(*knots)
            ]
        return np.clip(band, *outer_band)

    def of_chunks(self, rules: QualityRules, widths: np.ndarray) -> np.ndarray:
        """Return the lower and upper ratio limits for each text's chunks."""
        outer_band = rules.band(rules.chunk_bytes)
        band = [self.chunks.get(width, outer_band) for width in widths.tolist()]
        return np.clip(np.reshape(band, (-1, 2)).T, *outer_band)


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: CorpusBands | None = None,
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the first rejection ``reason`` to each document.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed``
    is true if the word counts alone reject the document.

    Unless ``bands`` is given, a first pass fits the bands to ``docs``. Rows are then evaluated
    without a shuffle, and duplicate rows get the same result. A null or empty text has no words and
    a null ratio, and is rejected as ``too_short``.
    """
    return with_struct_fields(
        docs, _quality_report_column(rules, bands or CorpusBands.fit(docs, rules))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: CorpusBands | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return docs.filter(
        _quality_report_column(rules, bands or CorpusBands.fit(docs, rules))["kept"]
    )


def _ratio_histogram(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Sum the weights of distinct texts and their chunks by width, length bucket and ratio step."""
    schema = (
        "plausible boolean, width int, bucket int, step int, chunk_steps array<int>"
    )
    metrics = apply_batch_udf(partial(_compute_metrics, rules), schema, col("text"))
    texts = docs.select("text", xxhash64("text").alias("digest"))
    deduplicated = (
        with_struct_fields(texts, metrics).filter("plausible").drop("text").distinct()
    )
    weighted = deduplicated.selectExpr(
        "width",
        f"""inline(array_append(
            transform(chunk_steps, chunk -> struct(
                {_CHUNK_BUCKET} AS bucket,
                chunk AS step,
                ceil({_TEXT_WEIGHT_SCALE} / size(chunk_steps)) AS weight)),
            struct(bucket, step, {_TEXT_WEIGHT_SCALE}L AS weight)))""",
    )
    return weighted.groupBy("width", "bucket", "step").sum("weight")


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    def quantize(ratios: np.ndarray) -> np.ndarray:
        return np.rint(np.nan_to_num(ratios) * _RATIO_STEPS).astype(np.int32)

    data, text_offsets = flatten_bytes(texts)
    lengths = np.maximum(np.diff(text_offsets), 1)
    ratio = _compression_ratios(
        data, text_offsets[:-1], text_offsets[1:], rules.zstd_level
    )
    lower, upper = rules.band(lengths)
    n_chunks, chunk_ratio = _chunk_compression_ratios(data, text_offsets, rules)
    metrics = {
        "plausible": (lower <= ratio) & (ratio <= upper),
        "width": _bytes_per_code_point(texts),
        "bucket": np.rint(np.log2(lengths) * _BUCKETS_PER_DOUBLING).astype(np.int32),
        "step": quantize(ratio),
        "chunk_steps": pa.ListArray.from_arrays(
            lengths_to_offsets(n_chunks), quantize(chunk_ratio)
        ),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _fit_ratio_limits(
    histograms: dict[float, list[tuple[float, float]]],
    lengths: np.ndarray,
    rules: QualityRules,
) -> list[list[float]]:
    """Fit lower and upper ratio limits at ``lengths`` from weighted per-length histograms."""

    def expected_ratio(n_bytes: np.ndarray | float) -> np.ndarray:
        return np.mean(rules.band(n_bytes), axis=0)

    observations = []
    for length, histogram in histograms.items():
        ratios, weights = np.array(histogram).T
        log_residuals = np.log(
            np.maximum(ratios, 1 / _RATIO_STEPS) / expected_ratio(length)
        )
        observations.append(Observed.of(np.log2(length), log_residuals, weights))
    median, std_below, std_above = fit_ratio_curves(
        observations, np.log2(lengths), rules.min_spread
    )
    limits = np.exp(
        [
            median - rules.spreads_below * std_below,
            median + rules.spreads_above * std_above,
        ]
    )
    return (limits * expected_ratio(lengths)).T.tolist()


def _bytes_per_code_point(texts: pa.Array) -> np.ndarray:
    """Return each text's rounded bytes per code point. A script's width affects its compression."""
    strings = texts.cast(pa.large_binary()).view(pa.large_string())
    n_bytes = pc.binary_length(strings).to_numpy()
    n_chars = pc.utf8_length(strings).to_numpy()
    return np.rint(n_bytes / np.maximum(n_chars, 1)).clip(1, 4).astype(np.int32)


def _quality_report_column(rules: QualityRules, bands: CorpusBands) -> Column:
    return apply_batch_udf(
        partial(_assess_batch, rules, bands), _REPORT_SCHEMA, col("text")
    )


def _assess_batch(
    rules: QualityRules, bands: CorpusBands, texts: pa.Array
) -> pa.StructArray:
    data, text_offsets = flatten_bytes(texts)
    strings = texts.cast(pa.large_binary()).view(pa.large_string())
    n_words, word_chars, n_repeat_words = _word_counts(strings)
    too_short = n_words < rules.min_words
    too_many_repeats = 100 * n_repeat_words > rules.max_repeat_percent * n_words

    ratio = _compression_ratios(
        data, text_offsets[:-1], text_offsets[1:], rules.zstd_level
    )
    widths = _bytes_per_code_point(texts)
    lower, upper = bands.of_texts(rules, widths, np.diff(text_offsets))
    n_chunks, chunk_ratio = _chunk_compression_ratios(data, text_offsets, rules)
    n_below, n_above = _count_outlier_chunks(
        n_chunks, chunk_ratio, bands.of_chunks(rules, widths)
    )
    too_many_outliers = (
        100 * (n_below + n_above) > rules.max_odd_chunk_percent * n_chunks
    )
    failures = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": ratio < lower,
        "incompressible": ratio > upper,
        "odd_chunks": too_many_outliers,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    report = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), text_offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(strings),
        "n_repeat_words": n_repeat_words,
        "base_failed": too_short | too_many_repeats,
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "compression_ratio": pa.array(ratio, mask=np.isnan(ratio)),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }
    return pa.StructArray.from_arrays(list(report.values()), list(report))


def _word_counts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's words, their code points, and the words covered by repeated trigrams."""
    words, text_idx = _flatten_non_blank_parts(pc.ascii_split_whitespace(strings))
    count_per_text = partial(np.bincount, minlength=len(strings))
    word_ids = _factorize(words)

    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    bigram_ids = _factorize(
        pa.array(word_ids[starts] * len(word_ids) + word_ids[starts + 1])
    )
    trigram_ids = _factorize(
        pa.array(
            (text_idx[starts] * len(word_ids) + bigram_ids) * len(word_ids)
            + word_ids[starts + 2]
        )
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts[:, None] + np.arange(3)] = True

    word_chars = count_per_text(text_idx, pc.utf8_length(words).to_numpy()).astype(
        np.int64
    )
    return count_per_text(text_idx), word_chars, count_per_text(text_idx[covered])


def _count_duplicate_lines(strings: pa.Array) -> np.ndarray:
    lines, text_idx = _flatten_non_blank_parts(pc.split_pattern(strings, "\n"))
    _, first_idx = np.unique(
        text_idx * len(lines) + _factorize(lines), return_index=True
    )
    return np.bincount(np.delete(text_idx, first_idx), minlength=len(strings))


def _flatten_non_blank_parts(split_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank parts of split texts, and the index of each part's parent text."""
    parts = split_texts.flatten()
    non_blank = pc.and_not(
        pc.greater(pc.binary_length(parts), 0), pc.ascii_is_space(parts)
    )
    return (
        parts.filter(non_blank),
        pc.list_parent_indices(split_texts).filter(non_blank).to_numpy(),
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes below ``len(values)``, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> np.ndarray:
    """Return compressed size over raw size for each slice of ``data``, or NaN if it is empty."""
    compress = zstandard.ZstdCompressor(level=level).compress
    sizes = [
        len(compress(data[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(sizes) / np.where(ends > starts, ends - starts, np.nan)


def _chunk_compression_ratios(
    data: np.ndarray, text_offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's chunk count, and a flat array of all chunk compression ratios.

    The last chunk is aligned to the end of the text and may overlap the previous one, so that all
    chunks have the same length. A text shorter than one chunk has no chunks.
    """
    size = rules.chunk_bytes
    lengths = np.diff(text_offsets)
    n_chunks = np.where(lengths >= size, -(-lengths // size), 0)
    text_idx = np.repeat(np.arange(len(lengths)), n_chunks)
    chunk_offsets = np.minimum(
        size * concat_ranges(np.zeros_like(n_chunks), n_chunks),
        lengths[text_idx] - size,
    )
    starts = text_offsets[text_idx] + chunk_offsets
    return n_chunks, _compression_ratios(data, starts, starts + size, rules.zstd_level)


def _count_outlier_chunks(
    n_chunks: np.ndarray, ratio: np.ndarray, band: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's chunks that fall below and above its band."""
    text_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    lower, upper = band[:, text_idx]
    count_per_text = partial(np.bincount, minlength=len(n_chunks))
    return count_per_text(text_idx[ratio < lower]), count_per_text(
        text_idx[ratio > upper]
    )
