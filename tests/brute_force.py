"""Brute-force reference implementations of the statistics, sharing no code or optimisations with the library."""

import math
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(1500)


def group_by_key(rows, key, value=lambda row: row) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return groups


def _integrate(integrand, low: float, high: float) -> float:
    return (
        (high - low)
        / 2
        * _WEIGHTS
        @ integrand((high - low) / 2 * _NODES + (high + low) / 2)
    )


def f_survival(f: float, df1: int, df2: int) -> float:
    """Compute the F survival function by integrating the density over an angle, with tan(angle)^2 = f * df1 / df2."""

    def density(angle):
        return np.sin(angle) ** (df1 - 1) * np.cos(angle) ** (df2 - 1)

    lower_limit = math.atan(math.sqrt(f * df1 / df2))
    return float(
        _integrate(density, lower_limit, math.pi / 2)
        / _integrate(density, 0, math.pi / 2)
    )


def t_two_sided_p_value(t: float, df: int) -> float:
    return f_survival(t * t, 1, df)


def chi_square_survival(x: float, df: int) -> float:
    def density(sqrt_x):
        return sqrt_x ** (df - 1) * np.exp(-(sqrt_x**2) / 2)

    return float(
        _integrate(density, math.sqrt(x), math.sqrt(x) + 40)
        / _integrate(density, 0, 40)
    )


@cache
def t_critical(level: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if t_two_sided_p_value(mid, df) > 1 - level else (low, mid)
        )
    return low


def ols(columns: list, target) -> SimpleNamespace:
    """Fit a dense ordinary least squares regression of `target` on an intercept and `columns`."""
    target = np.asarray(target, float)
    design = np.column_stack([np.ones(len(target)), *columns])
    n, k = design.shape
    design_pinv = np.linalg.pinv(design, rcond=1e-20)
    coef = design_pinv @ target
    residuals = target - design @ coef
    sse = residuals @ residuals
    sst = n * target.var()
    df = n - k
    with np.errstate(all="ignore"):
        covariance = sse / df * design_pinv @ design_pinv.T
        t = coef / np.sqrt(covariance.diagonal())
        f = (sst - sse) / (k - 1) / (sse / df)
        r2 = 1 - sse / sst
        adjusted_r2 = 1 - (1 - r2) * (n - 1) / df
    return SimpleNamespace(
        n=n,
        k=k,
        df=df,
        coef=coef,
        covariance=covariance,
        t=t,
        residuals=residuals,
        sse=sse,
        r2=r2,
        adjusted=adjusted_r2,
        f=f,
    )


def coefficient_rows(model: SimpleNamespace, features: list[str]) -> list[tuple]:
    rows = []
    for name, coef, variance, t in zip(
        ["const", *features], model.coef, model.covariance.diagonal(), model.t
    ):
        std_error = math.sqrt(variance)
        p = t_two_sided_p_value(t, model.df)
        margin = t_critical(0.95, model.df) * std_error
        rows.append(
            (name, coef, std_error, t, p, coef - margin, coef + margin, p < 0.05)
        )
    return rows


def standardise(values) -> np.ndarray:
    values = np.asarray(values, float)
    return (values - values.mean()) / values.std()


def pearson(x, y) -> tuple:
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return None, None
    r = np.corrcoef(x, y)[0, 1]
    return r, t_two_sided_p_value(
        r * math.sqrt((len(x) - 2) / max(1 - r * r, 1e-300)), len(x) - 2
    )


def _loess(values, weights, window: int, position: int) -> float | None:
    n = len(values)
    left = min(max(position - window // 2, 0), max(n - window, 0))
    indices = np.arange(left, min(left + window, n))
    bandwidth = (
        max(position - indices[0], indices[-1] - position) + max(window - n, 0) // 2
    )
    distance = np.abs(indices - position) / bandwidth
    local_weights = (
        np.where(distance <= 0.999, (1 - distance**3) ** 3, 0) * weights[indices]
    )
    if local_weights.sum() <= 0:
        return None
    local_weights /= local_weights.sum()
    mean = local_weights @ indices
    variance = local_weights @ (indices - mean) ** 2
    if math.sqrt(variance) > 0.001 * (n - 1):
        local_weights *= 1 + (position - mean) * (indices - mean) / variance
    return local_weights @ values[indices]


def _loess_smooth(values, weights, window: int) -> np.ndarray:
    fits = (
        _loess(values, weights, window, position) for position in range(len(values))
    )
    return np.array([value if fit is None else fit for value, fit in zip(values, fits)])


def stl(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a robust STL decomposition, computed point by point."""
    n = len(values)
    trend, weights = np.zeros(n), np.ones(n)
    for _ in range(16):
        for _ in range(2):
            cycle = np.zeros(n + 24)
            for offset in range(12):
                subseries, subseries_weights = (values - trend)[offset::12], weights[
                    offset::12
                ]
                smoothed = _loess_smooth(subseries, subseries_weights, 7)
                before, after = (
                    _loess(subseries, subseries_weights, 7, position)
                    for position in (-1, len(subseries))
                )
                cycle[offset::12] = [
                    smoothed[0] if before is None else before,
                    *smoothed,
                    smoothed[-1] if after is None else after,
                ]
            low_pass = cycle
            for width in (12, 12, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycle[12:-12] - _loess_smooth(low_pass, np.ones(n), 13)
            trend = _loess_smooth(values - seasonal, weights, 23)
        abs_residuals = np.abs(values - trend - seasonal)
        abs_residuals /= 6 * np.median(abs_residuals)
        weights = np.select(
            [abs_residuals <= 0.001, abs_residuals <= 0.999],
            [1, (1 - abs_residuals**2) ** 2],
            0,
        )
    return trend, seasonal


def run_exponential_smoothing(
    values,
    first_month: int,
    params: tuple,
    initial_state,
    multiplicative: bool = False,
    horizon: int = 0,
) -> tuple:
    """Return the one-step-ahead errors and the forecasts, given an initial level, trend and seasonal terms."""
    alpha, beta, gamma, phi = params
    level, trend, *seasonals = [*initial_state, *[0.0] * (14 - len(initial_state))]
    errors, forecasts = [], []
    for step, value in enumerate([*values, *[None] * horizon]):
        month = (first_month - 1 + step) % 12
        base = level + phi * trend
        fitted = base * seasonals[month] if multiplicative else base + seasonals[month]
        error = 0.0 if value is None else value - fitted
        errors.append(error)
        forecasts.append(fitted)
        u, v = (
            (error / seasonals[month], error / base)
            if multiplicative
            else (error, error)
        )
        level, trend, seasonals[month] = (
            base + alpha * u,
            phi * trend + alpha * beta * u,
            seasonals[month] + gamma * v,
        )
    return np.array(errors[: len(values)]), np.array(forecasts[len(values) :])


def min_smoothing_sse(values, params: tuple, n_states: int) -> float:
    """Return the sum of squared errors of additive smoothing with fixed parameters and the optimal initial state."""
    errors = run_exponential_smoothing(values, 1, params, np.zeros(n_states))[0]
    effects = np.column_stack(
        [
            run_exponential_smoothing(0 * values, 1, params, unit)[0]
            for unit in np.eye(n_states)
        ]
    )
    residuals = errors - effects @ np.linalg.lstsq(effects, errors, rcond=1e-10)[0]
    return residuals @ residuals
