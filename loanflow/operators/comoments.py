"""Partial aggregation for pairwise correlation: per-partition sums for all column pairs.

Dozens of columns produce hundreds of pairs. That many aggregate expressions overwhelm code
generation, whereas matrix products over Arrow batches are cheap.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

PARTIAL_SCHEMA = (
    "x_no int, y_no int, n_rows bigint, n bigint, products double, mean_x double, mean_y double,"
    " squares_x double, squares_y double, low_x double, low_y double, high_x double, high_y double"
)

# Entry [x, y] of each matrix describes column x on the rows where both x and y are finite.
Sums = dict[str, np.ndarray]


def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of double columns to one row of `PARTIAL_SCHEMA` per pair with x <= y."""
    batch_sums = (_compute_batch_sums(batch) for batch in batches if batch.num_rows)
    first = next(batch_sums, None)
    if first is None:
        return
    sums = reduce(_merge_sums, batch_sums, first)
    x, y = np.triu_indices(len(sums["n"]))
    columns = {"x_no": x.astype(np.int32), "y_no": y.astype(np.int32)}
    columns |= {name: sums[name][x, y].astype(np.int64) for name in ("n_rows", "n")}
    columns["products"] = sums["products"][x, y]
    for name in ("mean", "squares", "low", "high"):
        columns |= {f"{name}_x": sums[name][x, y], f"{name}_y": sums[name][y, x]}
    yield pa.RecordBatch.from_pydict(columns)


def _compute_batch_sums(batch: pa.RecordBatch) -> Sums:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_finite = np.isfinite(values)
    values[~is_finite] = np.nan
    counts = is_finite.sum(axis=1)
    initial = {
        "n": 0,
        "mean": 0,
        "squares": 0,
        "products": 0,
        "low": np.inf,
        "high": -np.inf,
    }
    initial["n_rows"] = batch.num_rows
    sums = {
        name: np.full((len(values),) * 2, start, float)
        for name, start in initial.items()
    }

    # Columns with no missing values use every row, so one matrix product covers all their pairs.
    complete_cols = np.flatnonzero(counts == batch.num_rows)
    pairs = np.ix_(complete_cols, complete_cols)
    deviations = _centre(values[complete_cols], sums, pairs)
    sums["products"][pairs] = deviations @ deviations.T

    # Compute each remaining pair over the valid rows of its sparser column.
    for y in np.flatnonzero((counts > 0) & (counts < batch.num_rows)):
        xs = np.flatnonzero(counts >= counts[y])[:, None]
        rows = np.flatnonzero(is_finite[y])
        x_values = values[xs, rows]
        y_values = np.where(np.isnan(x_values), np.nan, values[y, rows])
        products = _rowwise_dot(
            _centre(x_values, sums, (xs, y)), _centre(y_values, sums, (y, xs))
        )
        sums["products"][xs, y] = sums["products"][y, xs] = products
    return sums


def _centre(values: np.ndarray, sums: Sums, pairs: tuple) -> np.ndarray:
    """Write row-wise statistics into ``sums`` at ``pairs`` and return the mean-centred values."""
    is_valid = ~np.isnan(values)
    n = is_valid.sum(axis=1, keepdims=True)
    mean = np.where(is_valid, values, 0.0).sum(axis=1, keepdims=True) / np.maximum(n, 1)
    deviations = np.where(is_valid, values - mean, 0.0)
    sums["n"][pairs], sums["mean"][pairs] = n, mean
    sums["squares"][pairs] = _rowwise_dot(deviations, deviations)
    sums["low"][pairs] = np.fmin.reduce(values, axis=1, keepdims=True, initial=np.inf)
    sums["high"][pairs] = np.fmax.reduce(values, axis=1, keepdims=True, initial=-np.inf)
    return deviations


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)[:, None]


def _merge_sums(a: Sums, b: Sums) -> Sums:
    """Merge centred sums without catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    n = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    b_fraction = b["n"] / np.maximum(n, 1)
    weight = a["n"] * b_fraction
    return {
        "n_rows": a["n_rows"] + b["n_rows"],
        "n": n,
        "mean": a["mean"] + delta * b_fraction,
        "squares": a["squares"] + b["squares"] + weight * delta * delta,
        "products": a["products"] + b["products"] + weight * delta * delta.T,
        "low": np.minimum(a["low"], b["low"]),
        "high": np.maximum(a["high"], b["high"]),
    }


# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
