"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram binds its letter vectors by
rotating each according to its position and multiplying them elementwise. A text's profile bundles
(sums) its trigram vectors, and a language's prototype bundles its text profiles. The predicted
language is the one whose prototype has the highest cosine similarity.

The model holds one vector per language regardless of corpus size, and supports any script without
a predefined alphabet.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanflow.frames import create_small_df
from loanflow.llm.batches import (
    lengths_to_offsets,
    apply_batch_udf,
    to_utf8_bytes,
    iter_text_slices,
    with_struct_fields,
)
from loanflow.sources.storage import DataRoot

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Process texts and trigrams in blocks whose matrices fit in the CPU cache.
_BYTES_AT_ONCE = 384 << 10
_BYTES_PER_PROFILE = 1 << 10
_TRIGRAM_BATCH_SIZE = 256

# Each training text's weights are scaled to this norm. Integer weights keep sums order-independent.
_ROW_OVERHEAD_BYTES = 1024

_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageProfiles:
    """One ``prototypes`` row per entry in ``languages``, using letter vectors from ``seed``."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 2048, seed: int = 0
    ) -> "LanguageProfiles":
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

        Texts are weighted equally regardless of length, and duplicate rows are all counted. Each
        task pre-aggregates to one vector per language, so a dominant language does not cause skew.
        """
        labelled_df = docs.filter("lang IS NOT NULL").select(
            col("lang").cast("string"), to_utf8_bytes(col("text")).alias("text")
        )
        partial_sums = labelled_df.mapInArrow(
            partial(_sum_language_profiles, dimensions, seed),
            "lang string, prototype array<double>",
        )
        totals = partial_sums.groupBy("lang").agg(
            Summarizer.sum(array_to_vector("prototype"))
        )
        rows = totals.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, so it cannot be a language"
            )
        prototypes = np.array([vector.toArray() for _, vector in rows]).reshape(
            -1, dimensions
        )
        return cls([row.lang for row in rows], prototypes, seed)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype floored at 0.

        Each row is classified from ``text`` alone. The result is `UNDETERMINED` with score 0 if the
        text is null or has no letters, or if the model is empty. Ties go to the first language.
        """
        predict = partial(
            _predict_nearest_language,
            np.array(self.languages, object),
            self.prototypes,
            self.seed,
        )
        return with_struct_fields(
            docs, apply_batch_udf(predict, _PREDICTION_SCHEMA, col("text"))
        )

    def save(self, root: DataRoot, name: str = "language_profiles") -> None:
        """Write the model as a table with one row per language."""
        rows = (
            {"lang": lang, "prototype": prototype, "seed": self.seed}
            for lang, prototype in zip(self.languages, self.prototypes)
        )
        schema = "lang string, prototype array<double>, seed bigint"
        root.write(name, create_small_df(root.spark, rows, schema))

    @classmethod
    def load(
        cls, root: DataRoot, name: str = "language_profiles"
    ) -> "LanguageProfiles":
        """Load a model written by `save`."""
        rows = sorted(root.read(name).collect())
        prototypes = np.array([row.prototype for row in rows])
        return cls([row.lang for row in rows], prototypes, rows[0].seed if rows else 0)


class _Trigrams(NamedTuple):
    """Distinct trigrams per text, encoded as three-digit numbers in base ``len(alphabet)``."""

    alphabet: list[int]
    owner: np.ndarray
    trigram: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Trigrams":
        """Count lowercase letter trigrams, normalising each word boundary to a single space.

        Trigrams are weighted by the square root of their count so repeated words do not dominate.
        """
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.int32
        ).astype(np.int64)
        unique_points = np.flatnonzero(np.bincount(code_points)).tolist()
        alphabet = [
            ord(" "),
            *(point for point in unique_points if chr(point).isalpha()),
        ]
        point_to_digit = np.zeros(unique_points[-1] + 1, np.int64)
        point_to_digit[alphabet] = np.arange(len(alphabet))
        digits = point_to_digit[code_points]

        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        keep_mask = digits > 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts] = True
        text_ids = np.repeat(
            np.arange(len(padded)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )
        digits = digits[keep_mask]

        trigram_ids = (digits[:-2] * len(alphabet) + digits[1:-1]) * len(
            alphabet
        ) + digits[2:]
        packed_keys = (trigram_ids * len(padded) + text_ids[2:])[
            text_ids[:-2] == text_ids[2:]
        ]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        trigram_ids, text_ids = np.divmod(packed_keys, len(padded))
        return cls(alphabet, text_ids, trigram_ids, np.rint(np.sqrt(counts)))

    def bundle(self, n_owners: int, dimensions: int, seed: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each owner (a text or a language)."""
        letters = letter_vectors(self.alphabet, dimensions, seed)
        rotated = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        unique_trigrams, col_indices = np.unique(self.trigram, return_inverse=True)
        sums = np.zeros((n_owners, dimensions))
        for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
            block = unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
            a, b, c = np.unravel_index(block, [len(self.alphabet)] * 3)
            vectors = rotated[0][a] * rotated[1][b] * rotated[2][c]
            entries = slice(*np.searchsorted(col_indices, [start, start + len(block)]))
            flat_indices = (
                self.owner[entries] * len(block) + col_indices[entries] - start
            )
            weights = np.bincount(
                flat_indices, self.weight[entries], n_owners * len(block)
            )
            sums += weights.reshape(n_owners, -1).astype(np.float32) @ vectors.astype(
                np.float32
            )
        return sums


def letter_vectors(code_points: list[int], dimensions: int, seed: int) -> np.ndarray:
    """Return a pseudorandom +1/-1 vector per code point, deterministic across machines."""
    n_bytes = -(-dimensions // 8)
    digests = b"".join(
        hashlib.shake_128(b"%d:%d" % (seed, p)).digest(n_bytes) for p in code_points
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
        len(code_points), -1
    )[:, :dimensions]
    return 2 * bits.astype(np.int8) - 1


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _predict_nearest_language(
    languages: np.ndarray, prototypes: np.ndarray, seed: int, texts: pa.Array
) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    for rows in (
        iter_text_slices(texts, _BYTES_AT_ONCE, _BYTES_PER_PROFILE)
        if len(languages)
        else ()
    ):
        trigrams = _Trigrams.of(texts[rows])
        profiles = trigrams.bundle(rows.stop - rows.start, prototypes.shape[1], seed)
        nonempty_indices = np.flatnonzero(np.bincount(trigrams.owner))
        similarities = (
            _l2_normalize(profiles[nonempty_indices]) @ _l2_normalize(prototypes).T
        )
        predictions[rows.start + nonempty_indices] = languages[
            similarities.argmax(axis=1)
        ]
        scores[rows.start + nonempty_indices] = (
            similarities.max(axis=1).clip(0, 1).round(12)
        )
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def _sum_language_profiles(
    dimensions: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by language. The sum is linear, so no per-text vector is built."""
    sums = defaultdict(float)
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _BYTES_AT_ONCE, _BYTES_PER_PROFILE):
            labels = batch["lang"][rows].dictionary_encode()
            trigrams = _Trigrams.of(batch["text"][rows])
            norms = np.sqrt(np.bincount(trigrams.owner, trigrams.weight**2))
            lang_trigrams = trigrams._replace(
                owner=labels.indices.to_numpy()[trigrams.owner],
                weight=np.ceil(
                    _ROW_OVERHEAD_BYTES * trigrams.weight / norms[trigrams.owner]
                ),
            )
            lang_vectors = lang_trigrams.bundle(
                len(labels.dictionary), dimensions, seed
            )
            for lang_index in np.flatnonzero(np.bincount(lang_trigrams.owner)):
                sums[labels.dictionary[lang_index].as_py()] += lang_vectors[lang_index]
    if sums:
        yield pa.record_batch({"lang": list(sums), "prototype": list(sums.values())})
