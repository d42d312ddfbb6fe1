"""Helpers for running Python UDFs over text in Arrow batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, explode, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def apply_batch_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``kernel`` to batches of ``text``, passed as binary arrays without nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batches(texts: pa.Array) -> pa.Array:
        results = [kernel(batch).cast(arrow_type) for batch in iter_text_batches(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(map_batches, result_type)(to_utf8_bytes(text))


def apply_row_udf(
    func: Callable[..., Any], result_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Call ``func`` on each row with the text's UTF-8 bytes, then the ``extra_cols`` values."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return arrow_udf(map_rows, result_type)(to_utf8_bytes(text), *extra_cols)


def to_utf8_bytes(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def with_computed_column(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive ``expr`` as a uniquely named column and return the DataFrame and the name.

    Spark would inline a plain column's expression into every filter on it. The output of a
    generator such as ``explode`` is evaluated only once.
    """
    col_name = f"computed_{uuid.uuid4().hex}"
    return df.select("*", explode(array(expr)).alias(col_name)), col_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing any with the same names."""
    df, col_name = with_computed_column(df, struct_col)
    return (
        df.drop(*df.schema[col_name].dataType.names)
        .select("*", f"{col_name}.*")
        .drop(col_name)
    )


def chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. A larger item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(
    texts: pa.Array, n_bytes: int = SLICE_BYTES, row_overhead: int = 0
) -> Iterator[slice]:
    """Yield row slices of about ``n_bytes``, counting ``row_overhead`` extra bytes per text."""
    return chunks(pc.binary_length(texts).to_numpy() + row_overhead, n_bytes)


def iter_text_batches(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the batch of texts for each slice from `iter_text_slices`."""
    return (texts[row_slice] for row_slice in iter_text_slices(texts, n_bytes))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes`, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
