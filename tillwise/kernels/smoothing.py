"""Exponential smoothing (Holt; Winters, 1960; Gardner and McKenzie, 1985), vectorised across series.

For fixed smoothing weights, the one-step errors are linear in the initial state (approximately so with
multiplicative seasonality), so a Gauss-Newton step finds the optimal state. A multi-start compass search then
optimises only the weights. Fitting is deterministic, and each series is fitted independently.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

SEASONAL_PERIOD = 12
SERIES_PER_CHUNK = 1024
TRIALS_PER_STEP = 512

# Weights are in the order alpha, beta, gamma, phi.
_LOWEST = np.array([0, 0, 0, 0.8])
_HIGHEST = np.array([1, 1, 1, 0.995])
_INACTIVE_WEIGHTS = np.array([0, 0, 0, 1.0])
_INITIAL_WEIGHTS = np.array(
    [
        (alpha, *rest)
        for alpha in (0, 0.3, 0.6, 0.9)
        for rest in ((0, 0, 0.98), (0.2, 0, 0.98), (0, 0.1, 0.9))
    ]
)
_FIRST_STRIDE, _LAST_STRIDE = 0.18, 0.01


class _ModelSpec(NamedTuple):
    n_weights: int
    season: str | None


MODEL_SPECS = {
    "holt_linear": [_ModelSpec(2, None)],
    "holt_winters": [_ModelSpec(3, "additive")],
    "damped": [_ModelSpec(4, "additive"), _ModelSpec(4, "multiplicative")],
}


def _smooth(
    values: np.ndarray,
    weights: np.ndarray,
    initial_state: np.ndarray,
    season: str | None,
):
    """Yield each month's one-step errors and updated state. Axis 0 of `values` is time; NaN marks a series' end."""
    alpha, beta, gamma, phi = weights
    level, trend, *seasonals = initial_state
    for month, (value, observed) in enumerate(
        zip(np.nan_to_num(values), 1.0 * ~np.isnan(values))
    ):
        damped_trend = phi * trend
        seasonal = seasonals[month % SEASONAL_PERIOD] if season else 0.0
        base = level + damped_trend
        error = observed * (
            value - (base * seasonal if season == "multiplicative" else base + seasonal)
        )
        level_error, seasonal_error = (
            (error / seasonal, error / base)
            if season == "multiplicative"
            else (error, error)
        )
        level = base + alpha * level_error
        trend = damped_trend + alpha * beta * level_error
        if season:
            seasonals[month % SEASONAL_PERIOD] = seasonal + gamma * seasonal_error
        yield error, (level, trend, *seasonals)


def _refine_initial_state(
    values: np.ndarray, weights: np.ndarray, state: np.ndarray, season: str | None
) -> np.ndarray:
    """Apply one Gauss-Newton step to each column's initial state. Return the SSE in row 0, followed by the state."""
    # Level and seasonality are only identifiable up to a constant, so the last seasonal term is held fixed.
    n_free = len(state) - bool(season)
    epsilon = 1e-7 if season == "multiplicative" else 1.0
    perturbations = epsilon * np.eye(len(state), n_free)
    perturbed_states = (
        state[:, None] + np.pad(perturbations, ((0, 0), (0, 1)))[:, :, None]
    )
    errors = np.array(
        [error for error, _ in _smooth(values, weights, perturbed_states, season)]
    )
    errors[:, :-1] -= errors[:, -1:]
    augmented_jacobian = np.ascontiguousarray(errors.T)
    gram = np.nan_to_num(
        augmented_jacobian @ augmented_jacobian.swapaxes(1, 2), posinf=0, neginf=0
    )
    ridge = (
        1e-12
        * (epsilon**2 + np.trace(gram[:, :-1, :-1], axis1=1, axis2=2))[:, None, None]
        * np.eye(n_free)
    )
    state = (
        state
        - perturbations
        @ np.linalg.solve(gram[:, :-1, :-1] + ridge, gram[:, :-1, -1:])[..., 0].T
    )
    sse = sum(error**2 for error, _ in _smooth(values, weights, state, season))
    valid = np.isfinite(sse) & (
        (state[2:] > 0).all(axis=0) if season == "multiplicative" else True
    )
    return np.vstack([np.where(valid, sse, np.inf), state])


class _ParameterSearch:
    """Compass search for the best `weights` and initial state (`start`) of each column of `values`.

    Expects `values` scaled to a magnitude of at most 1.
    """

    def __init__(self, values: np.ndarray, spec: _ModelSpec):
        self.values = values
        self.form = spec
        n_series = values.shape[1]
        seasonals = np.full(
            (SEASONAL_PERIOD if spec.season else 0, n_series),
            float(spec.season == "multiplicative"),
        )
        self.start = np.vstack(
            [
                np.nanmean(values[:SEASONAL_PERIOD], axis=0),
                np.zeros(n_series),
                seasonals,
            ]
        )
        self.weights = self._allowed(np.tile(_INITIAL_WEIGHTS[0], (n_series, 1)))
        self.sse = np.full(n_series, np.inf)

    def _allowed(self, trials: np.ndarray) -> np.ndarray:
        weights = np.where(
            np.arange(4) < self.form.n_weights,
            trials.clip(_LOWEST, _HIGHEST),
            _INACTIVE_WEIGHTS,
        ).T
        weights[1] *= weights[0] > 0
        return weights

    def polish(self) -> None:
        refined = _refine_initial_state(
            self.values, self.weights, self.start, self.form.season
        )
        improved = refined[0] < self.sse
        self.sse[improved], self.start[:, improved] = (
            refined[0, improved],
            refined[1:, improved],
        )

    def attempt(self, series_idx: np.ndarray, trials: np.ndarray) -> np.ndarray:
        """Evaluate one row of trial weights per entry of `series_idx`. Update and return the series that improved."""
        weights = self._allowed(trials)
        changed = (weights != self.weights[:, series_idx]).any(axis=0)
        series_idx, weights = series_idx[changed], weights[:, changed]
        inputs = self.values[:, series_idx], weights, self.start[:, series_idx]
        chunks = zip(
            *(
                np.array_split(array, 1 + len(series_idx) // TRIALS_PER_STEP, axis=1)
                for array in inputs
            )
        )
        refined = np.hstack(
            [_refine_initial_state(*chunk, self.form.season) for chunk in chunks]
        )
        # Ignore improvements within floating-point error, or reruns could converge to different weights.
        improving_trials = np.flatnonzero(
            refined[0] < self.sse[series_idx] * (1 - 1e-7) - 1e-16
        )
        improving_trials = improving_trials[
            np.argsort(refined[0, improving_trials], kind="stable")
        ]
        improved, first_idx = np.unique(series_idx[improving_trials], return_index=True)
        best_trials = improving_trials[first_idx]
        self.weights[:, improved], self.start[:, improved] = (
            weights[:, best_trials],
            refined[1:, best_trials],
        )
        self.sse[improved] = refined[0, best_trials]
        return improved

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        n_series = len(self.sse)
        axes = np.diag(_HIGHEST - _LOWEST)[: self.form.n_weights]
        self.polish()
        self.polish()
        self.attempt(
            np.repeat(np.arange(n_series), len(_INITIAL_WEIGHTS)),
            np.tile(_INITIAL_WEIGHTS, (n_series, 1)),
        )
        step_sizes = np.full(n_series, _FIRST_STRIDE)
        directions = np.vstack([axes, -axes])
        # Each iteration either lowers the SSE by a minimum fraction or shrinks the step size, so the search terminates.
        while len(active := np.flatnonzero(step_sizes > _LAST_STRIDE)):
            trials = (
                self.weights.T[active, None]
                + step_sizes[active, None, None] * directions
            )
            step_sizes[
                np.setdiff1d(
                    active,
                    self.attempt(
                        np.repeat(active, len(directions)), trials.reshape(-1, 4)
                    ),
                )
            ] /= 3
        self.polish()
        return self.weights, np.where(np.isinf(self.sse), np.nan, self.start)


def _unscale_state(
    state: np.ndarray, scale: np.ndarray, season: str | None
) -> np.ndarray:
    """Restore the original scale and move the seasonal mean into the level, which leaves fitted values unchanged."""
    if season is None:
        return state * scale
    level = state[0]
    trend = state[1]
    seasonals = state[2:]
    mean = state[2:].mean(axis=0)
    if season == "additive":
        return np.vstack([level + mean, trend, seasonals - mean]) * scale
    return np.vstack([level * mean * scale, trend * mean * scale, seasonals / mean])


def _fit_chunk(chunk: pd.DataFrame, spec: _ModelSpec) -> pd.DataFrame:
    lengths = chunk["n_months"].to_numpy()
    series_idx = np.arange(len(chunk))
    values = np.full((lengths.max(), len(chunk)), np.nan)
    values.T[np.arange(len(values)) < lengths[:, None]] = np.concatenate(
        chunk["values"].tolist()
    )
    scale = 10 ** np.ceil(np.log10(np.nanmax(np.abs(values), axis=0).clip(1e-300)))
    # Round to 12 digits to remove floating-point error from summation order, so reruns fit the same model.
    weights, initial_state = _ParameterSearch((values / scale).round(12), spec).run()
    initial_state = _unscale_state(initial_state, scale, spec.season)

    errors, states = map(
        np.array, zip(*_smooth(values, weights, initial_state, spec.season))
    )
    final_state = states[lengths - 1, :, series_idx].T
    first_month = np.array([date.month for date in chunk["first_month"]])
    calendar_idx = (
        2
        + (np.arange(len(initial_state) - 2)[:, None] + 1 - first_month)
        % SEASONAL_PERIOD,
        series_idx,
    )
    active_weights = weights[: spec.n_weights]
    columns = {
        "model": list(
            np.vstack(
                [
                    active_weights[:3],
                    initial_state[:2],
                    initial_state[calendar_idx],
                    active_weights[3:],
                ]
            ).T
        ),
        "season": spec.season,
        "level": final_state[0],
        "trend": final_state[1],
        "phi": weights[3],
        "terms": list(final_state[calendar_idx].T),
        "sse": np.square(errors).sum(axis=0),
        "residuals": [error[:length] for error, length in zip(errors.T, lengths)],
    }
    return pd.DataFrame(columns, chunk.index)


def fit_smoothing(batch: pd.DataFrame) -> pd.DataFrame:
    """Fit every model spec valid for each series' `method` and values, and keep the fit with the lowest SSE.

    Series that cannot be fitted are returned with nulls.
    """
    fits = []
    for method, group in batch.sort_values("n_months").groupby("method"):
        for spec in MODEL_SPECS[method]:
            eligible = (
                group[group["values"].map(np.min) > 0]
                if spec.season == "multiplicative"
                else group
            )
            with np.errstate(all="ignore"):
                offsets = range(0, len(eligible), SERIES_PER_CHUNK)
                fits += [
                    _fit_chunk(eligible.iloc[offset : offset + SERIES_PER_CHUNK], spec)
                    for offset in offsets
                ]
    ranked = pd.concat(fits).sort_values("sse", kind="stable")
    sse_by_season = {
        f"sse_{season}": ranked["sse"][ranked["season"] == season]
        for season in ("additive", "multiplicative")
    }
    return ranked[~ranked.index.duplicated()].assign(**sse_by_season)
