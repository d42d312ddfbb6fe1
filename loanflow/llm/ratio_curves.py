"""Smooth curves for the median and spread of compression ratio as a function of text length.

All values are log ratios. There is no minimum sample size: the fewer texts there are near a length,
the more the curve relies on neighbouring lengths and the greater its uncertainty.
"""

from typing import NamedTuple

import numpy as np

_QUARTILE_IN_DEVIATIONS = 0.6745

# Priors: the standard deviation of a corpus around the expected curve, the kernel length scale in
# log2 length, and the standard deviation of individual texts.
_PRIOR_DOUBT = 0.3
_PRIOR_REACH = 10.0
_PRIOR_SPREAD = 0.08

# The pseudo-count of the prior spread, and the sample size at which a length gets half weight.
_PRIOR_TEXTS, _HALF_SAY_TEXTS = 1, 10

# Spread is pooled across neighbouring lengths. Weights halve over this distance in log2 length.
_SPREAD_BANDWIDTH = 0.5

# Noise floor that applies regardless of sample size, which keeps the curve smooth.
_MIN_UNCERTAINTY = 0.002


class Observed(NamedTuple):
    """Summary statistics for texts at one log2 length: count, median, lower and upper spread."""

    at: float
    n_texts: float
    median: float
    below: float
    above: float

    @classmethod
    def of(
        cls, log_length: float, values: np.ndarray, weights: np.ndarray
    ) -> "Observed":
        """Summarize a histogram of ascending ``values``, deriving each spread from its quartile."""
        cdf = (np.cumsum(weights) - weights / 2) / weights.sum()
        q1, median, q3 = np.interp([0.25, 0.5, 0.75], cdf, values)
        std_below, std_above = (
            np.array([median - q1, q3 - median]) / _QUARTILE_IN_DEVIATIONS
        )
        return cls(log_length, weights.sum(), median, std_below, std_above)


def fit_ratio_curves(
    observations: list[Observed], grid: np.ndarray, min_spread: float
) -> np.ndarray:
    """Estimate the median and the lower and upper standard deviation at each point of ``grid``.

    ``observations`` must be sorted by ascending length, with medians relative to the expected
    curve. The median is fitted with a Gaussian process, whose uncertainty is included in the
    standard deviations.
    """
    log_lengths, n_texts, *stats = np.array(observations).T
    reliability = n_texts / (n_texts + _HALF_SAY_TEXTS)
    medians, *spreads = (
        _weighted_median_filter(values, reliability) for values in stats
    )

    def estimate_spreads(points: np.ndarray) -> np.ndarray:
        weighted_dof = 0.5 ** (
            np.abs(points[:, None] - log_lengths) / _SPREAD_BANDWIDTH
        ) * np.maximum(n_texts - 1, 0)
        pool_weights = weighted_dof * reliability / n_texts + np.finfo(float).tiny
        total_dof = weighted_dof.sum(axis=1)
        # Small-sample quartiles can be close together by chance, so add about one standard error.
        pooled = (
            np.array(spreads)
            @ pool_weights.T
            / pool_weights.sum(axis=1)
            * (1 + (total_dof + 1) ** -0.5)
        )
        shrunk = (total_dof * pooled + _PRIOR_TEXTS * _PRIOR_SPREAD) / (
            total_dof + _PRIOR_TEXTS
        )
        return np.maximum(shrunk, min_spread)

    noise_var = (
        np.pi / 2 * estimate_spreads(log_lengths).mean(axis=0) ** 2 / n_texts
        + _MIN_UNCERTAINTY**2
    )
    cross_cov = _matern_covariance(log_lengths, grid)
    weights = (
        np.linalg.pinv(
            _matern_covariance(log_lengths, log_lengths) + np.diag(noise_var),
            hermitian=True,
        )
        @ cross_cov
    )
    posterior_std = np.sqrt(
        np.maximum(_PRIOR_DOUBT**2 - (weights * cross_cov).sum(axis=0), 0)
    )
    return np.array(
        [medians @ weights, *np.hypot(estimate_spreads(grid), posterior_std)]
    )


def _weighted_median_filter(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply a weighted median filter with a window of three.

    Assumes near duplicates can outnumber prose in one length bucket, but not in two adjacent ones.
    """
    value_windows, weight_windows = (
        np.lib.stride_tricks.sliding_window_view(np.pad(arr, 1, "edge"), 3)
        for arr in (values, weights)
    )
    order = np.argsort(value_windows, axis=1)
    cum_weights = np.take_along_axis(weight_windows, order, axis=1).cumsum(axis=1)
    median_idx = (cum_weights < cum_weights[:, -1:] / 2).sum(axis=1)
    return np.sort(value_windows, axis=1)[np.arange(len(values)), median_idx]


def _matern_covariance(x1: np.ndarray, x2: np.ndarray) -> np.ndarray:
    """Compute the Matern 3/2 covariance matrix between two sets of points."""
    distance = np.sqrt(3) * np.abs(x1[:, None] - x2) / _PRIOR_REACH
    return _PRIOR_DOUBT**2 * (1 + distance) * np.exp(-distance)
