"""Robust STL decomposition (Cleveland, Cleveland, McRae and Terpenning, 1990), vectorised over equal-length series."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

SEASONAL_PERIOD = 12
SEASONAL_WINDOW = 7
TREND_WINDOW = 23
LOW_PASS_WINDOW = 13
INNER_PASSES, REWEIGHTED_ROUNDS = 2, 15


def _kernel_weights(
    distance: np.ndarray, bandwidth: np.ndarray, power: int
) -> np.ndarray:
    """Return bisquare or tricube weights, set to 1 up to 0.1% of the bandwidth and to 0 above 99.9% of it."""
    weights = (1 - (distance / bandwidth) ** power) ** power
    return np.where(
        distance <= 0.001 * bandwidth,
        1.0,
        np.where(distance <= 0.999 * bandwidth, weights, 0.0),
    )


class _Loess:
    """Local linear regression via matrix products at `length` positions, extrapolated by `beyond` on each side."""

    def __init__(self, length: int, window: int, beyond: int = 0):
        points = np.arange(-beyond, length + beyond)
        offsets = np.arange(length)[:, None] - points
        bandwidth = (
            np.sort(np.abs(offsets), axis=0)[min(window, length) - 1]
            + max(window - length, 0) // 2
        )
        self.kernels = [
            _kernel_weights(np.abs(offsets), bandwidth, 3) * offsets**power
            for power in range(3)
        ]
        self.least_spread = (0.001 * (length - 1)) ** 2
        self.beyond = beyond

    def __call__(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        weight_sum = weights @ self.kernels[0]
        mean_x, mean_xx = (weights @ kernel / weight_sum for kernel in self.kernels[1:])
        mean_y, mean_xy = (
            (weights * values) @ kernel / weight_sum for kernel in self.kernels[:2]
        )
        var_x = mean_xx - mean_x**2
        fitted = mean_y - np.where(
            var_x > self.least_spread, mean_x * (mean_xy - mean_x * mean_y) / var_x, 0.0
        )
        # If the local weights are all zero, in-sample points keep their value and extrapolated ones use the nearest fit.
        in_sample = slice(self.beyond, self.beyond + values.shape[1])
        fallback = np.where(weight_sum[:, in_sample] > 0, fitted[:, in_sample], values)
        return (
            np.where(
                weight_sum > 0, fitted, fallback[:, [0, *range(values.shape[1]), -1]]
            )
            if self.beyond
            else fallback
        )


def _decompose(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_series, n = values.shape
    trend_loess = _Loess(n, TREND_WINDOW)
    low_pass_loess = _Loess(n, LOW_PASS_WINDOW)
    low_pass = np.eye(n + 2 * SEASONAL_PERIOD)
    for width in (SEASONAL_PERIOD, SEASONAL_PERIOD, 3):
        low_pass = sliding_window_view(low_pass, width, axis=1).mean(axis=2)
    low_pass = low_pass_loess(low_pass, np.ones_like(low_pass))

    # Cycle-subseries of equal length are smoothed together. Indices start one year before the first observation.
    years, extra_months = divmod(n, SEASONAL_PERIOD)
    cycle_smoothers = [
        (
            _Loess(length, SEASONAL_WINDOW, beyond=1),
            months[:, None] + SEASONAL_PERIOD * np.arange(length + 2),
        )
        for months, length in (
            (np.arange(extra_months), years + 1),
            (np.arange(extra_months, SEASONAL_PERIOD), years),
        )
        if len(months)
    ]

    # Floor the robustness bandwidth so that, once most months fit exactly, they keep their weight and outliers
    # stay downweighted.
    min_bandwidth = 1e-10 * np.abs(values).max(axis=1, keepdims=True)
    trend, weights, cycle = (
        np.zeros_like(values),
        np.ones_like(values),
        np.empty((n_series, n + 2 * SEASONAL_PERIOD)),
    )
    for _ in range(1 + REWEIGHTED_ROUNDS):
        for _ in range(INNER_PASSES):
            for loess, padded_idx in cycle_smoothers:
                sample_idx = padded_idx[:, 1:-1] - SEASONAL_PERIOD
                subseries = (
                    array[:, sample_idx].reshape(-1, sample_idx.shape[1])
                    for array in (values - trend, weights)
                )
                cycle[:, padded_idx] = loess(*subseries).reshape(
                    n_series, *padded_idx.shape
                )
            seasonal = cycle[:, SEASONAL_PERIOD:-SEASONAL_PERIOD] - cycle @ low_pass
            trend = trend_loess(values - seasonal, weights)
        abs_resid = np.abs(values - trend - seasonal)
        weights = _kernel_weights(
            abs_resid,
            np.maximum(6 * np.median(abs_resid, axis=1, keepdims=True), min_bandwidth),
            2,
        )
    return trend, seasonal


def decompose(batch: pd.DataFrame) -> pd.DataFrame:
    """Return the `trend` and `seasonal` component arrays for each series in `values`."""
    results = []
    for _, group in batch.groupby("n_months"):
        with np.errstate(all="ignore"):
            trend, seasonal = _decompose(np.stack(group["values"].tolist()))
        results.append(
            pd.DataFrame(
                {"trend": list(trend), "seasonal": list(seasonal)}, group.index
            )
        )
    return pd.concat(results)
