"""Encode text as token ids with a Hugging Face tokenizer."""

import json
import os
import re
from codecs import charmap_decode
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from loanflow.llm.batches import lengths_to_offsets, flatten_bytes, apply_batch_udf
from loanflow.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# UTF-8 leading bytes that cannot start a whitespace character.
_IS_WORD_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
# Words that the byte-level pre-tokenizer never splits: runs of Latin or Cyrillic letters.
_SINGLE_PRETOKEN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")


class TextEncoder:
    """Encodes text with a broadcast ``tokenizers`` tokenizer, appending ``end_id`` to each text.

    ``path`` defaults to `DEFAULT_VOCABULARY` in the ``TOKENIZER_DIR`` directory. No other special
    tokens are added. A special token that appears literally in a text is encoded as its special
    id, unless ``specials_as_text`` is set.

    Byte-level BPE never merges across word boundaries. For such tokenizers each worker caches
    token ids per word, which produces the same ids several times faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        end_id: int = 0,
        specials_as_text: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.specials_as_text = specials_as_text
        config = json.loads(tokenizer.to_str())
        self.by_word = _can_split_at_word_boundaries(config)
        self.added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        # Workers reuse broadcast values across tasks, so a cache attached to this one persists.
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer)
        )

    def ids(self, text: Column) -> Column:
        """Return the token ids of each text. Null or empty text produces only ``end_id``."""
        return apply_batch_udf(self.encode, "array<int>", text)

    def count(self, text: Column) -> Column:
        """Return the length of `ids` without serializing the token ids back to the JVM."""
        return apply_batch_udf(
            lambda texts: pc.list_value_length(self.encode(texts)), "bigint", text
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of non-null UTF-8 texts, as `ids` does for a column."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[:-1] = _find_word_boundaries(data)
            for token in self.added_tokens:
                for match in re.finditer(re.escape(token), data):
                    is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        state = self._shared.value
        if not hasattr(state, "cache"):
            state.cache, state.model = WordCache(), state.tokenizer.model
            state.tokenizer.encode_special_tokens = self.specials_as_text
        ids, counts = state.cache.ids_of(
            data, word_offsets, partial(self._encode_word, state)
        )
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids_with_eos = np.insert(ids, token_offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids_with_eos
        )

    def _encode_word(self, state: SimpleNamespace, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self.by_word and _SINGLE_PRETOKEN.fullmatch(text):
            pretoken, _ = charmap_decode(word, "strict", _BYTE_TO_UNICODE)
            return [token.id for token in state.model.tokenize(pretoken)]
        return state.tokenizer.encode(text, add_special_tokens=False).ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits in any context.

    Splits are guaranteed between an ASCII letter and an ASCII non-letter, before a word's leading
    space, and after a single newline.
    """
    is_boundary = np.zeros(len(data), bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_WORD_START[data[spaces + 1]]]] = True
    newlines = 1 + np.flatnonzero(data[1:-1] == ord("\n"))
    after_non_space = (data[newlines - 1] > 0x20) & (data[newlines - 1] < 0x80)
    is_boundary[1 + newlines[after_non_space & _IS_WORD_START[data[newlines + 1]]]] = (
        True
    )
    return is_boundary


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether splitting text with `_find_word_boundaries` preserves its token ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _SINGLE_PRETOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
