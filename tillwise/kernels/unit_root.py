"""Augmented Dickey-Fuller regressions (Said and Dickey, 1984), vectorised over equal-length series."""

import math

import numpy as np
import pandas as pd

# For a series scaled to at most 1, a column with a smaller norm after projection is treated as numerically zero.
_NOISE_TOLERANCE = 1e-11


def _qr_r_factor(values: np.ndarray, lags: int, level_last: bool) -> np.ndarray:
    """Return R from the QR factorisation of [constant, lagged level, lagged differences, first difference]."""
    diffs = np.diff(values)
    lagged_level = [values[:, lags:-1]]
    lagged_diffs = [diffs[:, lags - lag : -lag] for lag in range(1, lags + 1)]
    predictors = (
        lagged_diffs + lagged_level if level_last else lagged_level + lagged_diffs
    )
    return np.linalg.qr(
        np.stack([np.ones_like(lagged_level[0]), *predictors, diffs[:, lags:]], axis=2),
        mode="r",
    )


def _run_adf_test(values: np.ndarray) -> dict[str, np.ndarray]:
    n = values.shape[1]
    values = values / np.maximum(
        np.abs(values).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    # The models are nested, so one factorisation gives the SSE for every lag order.
    r_full = _qr_r_factor(values, max_lag, level_last=False)
    n_obs = n - 1 - max_lag
    is_full_rank = (
        np.abs(np.diagonal(r_full, axis1=1, axis2=2)).min(axis=1) > _NOISE_TOLERANCE
    )
    sse = np.cumsum(r_full[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    best_lag = np.argmin(
        n_obs * np.log(sse / n_obs) + 2 * np.arange(max_lag + 1), axis=1
    )

    statistics = np.full(len(values), np.nan)
    for lags in np.unique(best_lag[is_full_rank]):
        series_mask = is_full_rank & (best_lag == lags)
        r_refit = _qr_r_factor(values[series_mask], lags, level_last=True)
        sigma = np.abs(r_refit[:, -1, -1]) / math.sqrt(n - 3 - 2 * lags)
        statistics[series_mask] = (
            np.sign(r_refit[:, -2, -2]) * r_refit[:, -2, -1] / sigma
        )
    return {
        "used_lag": np.where(is_full_rank, best_lag, np.nan),
        "adf_statistic": statistics,
    }


def dickey_fuller(batch: pd.DataFrame) -> pd.DataFrame:
    """Return `used_lag` and `adf_statistic` for each series in `values`.

    Both are null if any candidate regression is collinear or fits perfectly.
    """
    with np.errstate(all="ignore"):
        groups = batch.groupby("n_months")["values"]
        results = pd.concat(
            pd.DataFrame(_run_adf_test(np.stack(group.tolist())), group.index)
            for _, group in groups
        )
    return results.astype({"used_lag": "Int32"})
