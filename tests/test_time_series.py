"""Test trends, decompositions, statistical tests and forecasts against per-series NumPy reference implementations."""

import calendar
import math
from functools import cache
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    group_by_key,
    min_smoothing_sse,
    ols,
    run_exponential_smoothing,
    t_critical,
    t_two_sided_p_value,
)
from tests.support import assert_rows_equal, month, stated
from tillwise.operators import decomposition, forecasts
from tillwise.queries import member_sales, shop_series

Z = 1.2815515655446004
ROUNDING_TOLERANCE = 5.2e-5


class MonthlySeries(NamedTuple):
    months: tuple
    values: np.ndarray

    @classmethod
    def of(cls, observations):
        values_by_month = group_by_key(
            observations, lambda row: row[0], lambda row: row[1]
        )
        months = tuple(
            sorted(
                day for day in values_by_month if day and values_by_month[day] != [None]
            )
        )
        return cls(
            months, np.array([math.fsum(values_by_month[day]) for day in months])
        )

    @property
    def n(self):
        return len(self.months)

    @property
    def gapless(self):
        return month(self.n - 1, self.months[0]) == self.months[-1]

    @property
    def seasonal(self):
        return self.gapless and self.n >= 24

    @property
    def calendar_months(self):
        return sorted({day.month for day in self.months})

    @property
    def has_seasonal_df(self):
        return self.n >= 6 and self.n - len(self.calendar_months) >= 2

    def indicators(self, months):
        return [
            [day.month == month_no for day in months]
            for month_no in self.calendar_months[1:]
        ]

    def ahead(self, horizon=24):
        return [month(step, self.months[-1]) for step in range(1, horizon + 1)]


@cache
def shops(folder):
    rows_by_shop = group_by_key(
        stated(folder, "shop_monthly_series"),
        lambda row: row.shop_name,
        lambda row: row[1:3],
    )
    return {
        shop: MonthlySeries.of(observations)
        for shop, observations in rows_by_shop.items()
    }


def monthly_spend_series(facts):
    return MonthlySeries.of((fact.month_start, fact.amount) for fact in facts)


def fit_linear_trend(series):
    fit = ols([range(series.n)], series.values)
    slope, r2, p = (
        (
            fit.coef[1],
            fit.r2,
            t_two_sided_p_value(fit.t[1], fit.df),
        )
        if np.ptp(series.values)
        else (0.0, 0.0, 1.0)
    )
    strength = "strong" if r2 > 0.49 else "moderate" if r2 > 0.16 else "weak"
    return slope, r2, p, "upward" if slope > 0 else "downward", strength, p < 0.05


def classical_decomposition(series):
    n, values = series.n, series.values
    moving_avg = np.convolve(values, [1 / 24, *[1 / 12] * 11, 1 / 24], "valid")
    fit_x = np.arange(6, n - 7)
    fit_y = moving_avg[:-1]
    head = np.polyval(np.polyfit(fit_x[:12], fit_y[:12], 1), np.arange(6))
    tail = np.polyval(np.polyfit(fit_x[-12:], fit_y[-12:], 1), np.arange(n - 6, n))
    trend = np.concatenate([head, moving_avg, tail])
    monthly_means = np.array(
        [(values - trend)[offset::12].mean() for offset in range(12)]
    )
    seasonal = np.resize(monthly_means - monthly_means.mean(), n)
    return trend, seasonal, values - trend - seasonal, values - seasonal


def anomaly_directions(residuals):
    threshold = 2 * np.std(residuals, ddof=1)
    return [
        "above" if e > threshold else "below" if e < -threshold else None
        for e in residuals - np.mean(residuals)
    ]


def regression_forecast(series, method, horizon=24):
    """Return (forecast, lower bound, upper bound) for each step of the horizon."""
    steps = np.arange(1, horizon + 1)
    is_seasonal = method == "seasonal_regression"
    model = ols(
        [range(series.n), *(series.indicators(series.months) if is_seasonal else [])],
        series.values,
    )
    if method == "drift":
        return [
            (series.values[-1] + model.coef[1] * step, None, None) for step in steps
        ]
    future_x = [
        np.ones(horizon),
        series.n - 1 + steps,
        *(series.indicators(series.ahead(horizon)) if is_seasonal else []),
    ]
    noise_variance = 0 if is_seasonal else model.sse / model.df
    predictions = [
        (
            x @ model.coef,
            t_critical(0.8, model.df)
            * math.sqrt(x @ model.covariance @ x + noise_variance),
        )
        for x in np.transpose(future_x)
    ]
    return [(point, point - margin, point + margin) for point, margin in predictions]


def smoothing_forecast(series, method, row, horizon=24):
    """Recompute the forecast from the fitted parameters, asserting that the SSE is no worse than the best baseline's."""
    model = row.model
    multiplicative = row.asDict().get("season") == "multiplicative"
    if method == "holt_linear":
        weights, initial_state, baselines = (
            (*model[:2], 0, 1),
            model[2:],
            [(beta, 0, 1) for beta in (0, 0.2)],
        )
    else:
        weights, initial_state = (
            *model[:3],
            model[17] if method == "damped" else 1,
        ), model[3:17]
        baselines = [(0, 0, 0.98 if method == "damped" else 1)]
    assert len(model) == {"holt_linear": 4, "holt_winters": 17, "damped": 18}[method]
    assert all(0 <= weight <= 1 for weight in weights) and (
        method != "damped" or 0.8 <= weights[3] <= 0.995
    )
    assert not multiplicative or series.values.min() > 0
    errors, points = run_exponential_smoothing(
        series.values,
        series.months[0].month,
        weights,
        initial_state,
        multiplicative,
        horizon,
    )
    baseline_sse = min(
        min_smoothing_sse(series.values, (alpha, *rest), len(initial_state))
        for alpha in (0, 0.3, 0.6)
        for rest in baselines
    )
    assert errors @ errors <= 1e-4 + baseline_sse * (1 + 1e-6)
    assert row.asDict().get("sse", errors @ errors) == pytest.approx(
        errors @ errors, rel=1e-9, abs=1e-9
    )
    if method == "damped":
        mean_abs_fitted = np.abs(series.values - errors).mean()
        cv = min(errors.std(ddof=1) / mean_abs_fitted, 0.4) if mean_abs_fitted else 0.15
        assert row.asDict().get("cv", cv) == pytest.approx(cv, abs=1e-9)
        margins = Z * cv * np.abs(points) * np.sqrt(np.arange(1, horizon + 1))
        return list(zip(points, np.maximum(points - margins, 0), points + margins))
    return list(zip(points, points - Z * errors.std(), points + Z * errors.std()))


def assert_forecast_matches(rows, series, method, horizon=24):
    rows = sorted(rows, key=lambda row: row.month_start)
    assert [row.month_start for row in rows] == series.ahead(horizon)
    assert {row.asDict().get("method", method) for row in rows} == {method}
    if method in ("holt_linear", "holt_winters", "damped"):
        expected = smoothing_forecast(series, method, rows[0], horizon)
    else:
        assert rows[0].asDict().get("model") is None
        expected = regression_forecast(series, method, horizon)
    for step, (row, values) in enumerate(zip(rows, expected), start=1):
        expected_row = dict(
            zip(("forecast", "lower_bound", "upper_bound"), values), step=step
        )
        columns = [name for name in expected_row if name in row]
        assert_rows_equal(
            [[row[name] for name in columns]],
            [[expected_row[name] for name in columns]],
            ROUNDING_TOLERANCE,
        )


def assert_shop_forecasts_match(result_df, folder, select_method):
    methods = {
        shop: method
        for shop, series in shops(folder).items()
        if (method := select_method(series))
    }
    rows_by_shop = group_by_key(result_df.collect(), lambda row: row.shop_name)
    assert rows_by_shop.keys() == methods.keys()
    for shop, method in methods.items():
        if method == "insufficient_data":
            assert rows_by_shop[shop] == [
                (shop, 0, None, method, None, None, None, None)
            ]
        else:
            assert_forecast_matches(rows_by_shop[shop], shops(folder)[shop], method)


def select_forecast_method(series):
    if series.n < 6:
        return "insufficient_data"
    return (
        "holt_winters"
        if series.seasonal
        else "seasonal_regression" if series.has_seasonal_df else "drift"
    )


def test_stl_assigns_spike_in_constant_series_to_residual(spark):
    rows = [("shop", month(t), 26200.0 if t == 25 else 13100.0) for t in range(48)]
    components_df = decomposition.decompose_stl(
        spark.createDataFrame(rows, "name string, month_start date, value double"),
        ["name"],
    )
    assert_rows_equal(
        components_df, [(*row, 13100.0, 0.0, row[2] - 13100, row[2]) for row in rows]
    )


def dickey_fuller(values):
    """Run the augmented Dickey-Fuller test and return (lags, statistic, p-value, stationary)."""

    def fit_regression(lags, offset):
        diffs = np.diff(values)
        regressors = [
            values[offset:-1],
            *(diffs[offset - lag : -lag] for lag in range(1, lags + 1)),
        ]
        augmented = np.column_stack(
            [np.ones(len(regressors[0])), *regressors, diffs[offset:]]
        )
        return (
            ols(regressors, diffs[offset:])
            if np.linalg.matrix_rank(augmented, 1e-11) == augmented.shape[1]
            else None
        )

    n, values = len(values), values / (np.abs(values).max() or 1)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    fits = [fit_regression(lags, max_lags) for lags in range(max_lags + 1)]
    if None in fits:
        return None, None, None, None
    lags = int(
        np.argmin([fit.n * math.log(fit.sse / fit.n) + 2 * fit.k for fit in fits])
    )
    t = fit_regression(lags, lags).t[1]
    mackinnon_coefs = (
        [0.038269, 1.4412, 2.1659]
        if t <= -1.61
        else [-0.010368, -0.12745, 0.93202, 1.7339]
    )
    p = (
        0.0
        if t < -18.83
        else 1.0 if t > 2.74 else NormalDist().cdf(np.polyval(mackinnon_coefs, t))
    )
    return lags, t, p, p < 0.05


def ljung_box(resid):
    n, lags = len(resid), min(20, len(resid) - 1)
    if not resid.round(4).any():
        return None, None, None
    q = (
        n
        * (n + 2)
        * sum(
            (resid[k:] @ resid[:-k] / (resid @ resid)) ** 2 / (n - k)
            for k in range(1, lags + 1)
        )
    )
    return (
        q,
        brute_force.chi_square_survival(q, lags),
        brute_force.chi_square_survival(q, lags) < 0.05,
    )


def durbin_watson(resid):
    if not resid.round(4).any():
        return None, None
    statistic = np.square(np.diff(resid)).sum() / (resid @ resid)
    return statistic, 1.5 < statistic < 2.5


def test_rescale_forecast_bands(spark, data_dir):
    expected = []
    for row in shop_series.shop_seasonal_forecast(spark, data_dir).collect():
        for level, z in ((90, 1.6448536269514722), (95, 1.959963984540054)):
            margin = (row.upper_bound - row.forecast) * z / Z
            expected.append(
                (
                    *row[:2],
                    level,
                    *row[2:4],
                    max(row.forecast - margin, 0.0),
                    row.forecast + margin,
                )
            )
    assert_rows_equal(
        shop_series.rescale_forecast_bands(spark, data_dir),
        expected,
        ROUNDING_TOLERANCE,
    )


def test_rescaling_preserves_stored_confidence_level_and_null_bounds(spark):
    stored_df = spark.createDataFrame(
        [(1.0, -1.0, 3.0), (5.0, None, None)],
        "forecast double, lower_bound double, upper_bound double",
    )
    expected = [
        (1.0, -1.0, 3.0, 80),
        (1.0, 0.0, 4.0587, 95),
        (5.0, None, None, 80),
        (5.0, None, None, 95),
    ]
    assert_rows_equal(forecasts.rescale_intervals(stored_df, [0.8, 0.95]), expected)


def test_overflow_in_one_series_does_not_affect_others(spark):
    rows = [
        (name, month(t), scale * (2 + math.sin(t)))
        for name, scale in (("huge", 1e300), ("fine", 10.0))
        for t in range(30)
    ]
    series_df = spark.createDataFrame(
        rows, "name string, month_start date, value double"
    )
    combined_df, isolated_df = (
        forecasts.fit_models(df, ["name"], forecasts.BY_SOURCE_POLICY)
        for df in (series_df, series_df.filter("name = 'fine'"))
    )
    assert_rows_equal(
        [row for row in combined_df.collect() if row.name == "fine"],
        isolated_df.collect(),
    )


@pytest.mark.parametrize(
    ("policy", "methods"),
    [
        (
            forecasts.MEMBER_POLICY,
            "insufficient_data holt_linear holt_linear holt_linear linear linear holt_winters",
        ),
        (
            forecasts.SHORT_SERIES_POLICY,
            "none none holt_linear holt_linear drift drift holt_winters",
        ),
        (
            forecasts.BY_SOURCE_POLICY,
            "none none linear linear linear seasonal_regression damped",
        ),
    ],
)
def test_policies_select_method_by_series_length(spark, policy, methods):
    lengths = (1, 2, 6, 11, 12, 23, 24)
    rows = [(n, month(t), 100.0 + 5 * t) for n in lengths for t in range(n)]
    models_df = forecasts.fit_models(
        spark.createDataFrame(rows, "n int, month_start date, value double"),
        ["n"],
        policy,
    )
    method_by_length = {
        n: method for n, method in zip(lengths, methods.split()) if method != "none"
    }
    expected = [
        (n, method, None if method == "insufficient_data" else 100.0 + 5 * n)
        for n, method in method_by_length.items()
    ]
    assert_rows_equal(
        forecasts.generate_forecasts(models_df, horizon=1).select(
            "n", "method", "forecast"
        ),
        expected,
        0.5,
    )


def expected_trend_rows(facts):
    series = monthly_spend_series(facts)
    facts_by_month = group_by_key(facts, lambda fact: fact.month_start)
    for index, (day, total) in enumerate(zip(*series)):
        pct_change = 100 * (total / series.values[index - 1] - 1) if index else None
        monthly_stats = total / len(facts_by_month[day]), len(
            {fact.receipt_no for fact in facts_by_month[day]}
        )
        moving_avg = series.values[max(index - 2, 0) : index + 1].mean()
        yield day, f"{day:%b-%Y}", total, *monthly_stats, pct_change, moving_avg, *fit_linear_trend(
            series
        )[
            :5
        ]


def expected_month_effect_rows(series):
    model = ols(series.indicators(series.months), series.values)
    fit_stats = (
        model.n,
        model.r2,
        model.adjusted,
        brute_force.f_survival(model.f, model.k - 1, model.df),
    )
    p_values = [t_two_sided_p_value(t, model.df) for t in model.t]
    return [
        (
            month_no,
            calendar.month_name[month_no],
            month_no == series.calendar_months[0],
            coef,
            p,
            p < 0.05,
            *fit_stats,
        )
        for month_no, coef, p in zip(series.calendar_months, model.coef, p_values)
    ]


def test_member_sales_forecast(spark, data_dir):
    result_df = member_sales.member_sales_forecast(spark, data_dir)
    split_rows = stated(data_dir, "member_sales_split")
    assert_rows_equal(
        result_df.filter("method IS NULL"),
        [(row.month_start, *row[3:], *[None] * 5) for row in split_rows],
    )
    for segment in ("member", "non_member"):
        series = MonthlySeries.of(
            (row.month_start, row[f"{segment}_sales"]) for row in split_rows
        )
        forecast_df = result_df.dropna(subset="method").selectExpr(
            "month_start",
            "method",
            f"{segment}_forecast forecast",
            f"{segment}_model model",
        )
        assert_forecast_matches(
            forecast_df.collect(),
            series,
            "holt_winters" if series.seasonal else "linear",
        )
