"""Batch forecasting: select a method for each series, fit it and generate forecasts in one job.

All methods share one model schema, with a `level`, a `trend` damped by `phi` and twelve seasonal
`terms`, so stored models can forecast at any horizon and confidence level without refitting.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillwise.functions.distributions import t_critical, z_critical
from tillwise.functions.numbers import round_for_display
from tillwise.kernels import smoothing
from tillwise.operators.series import (
    HAS_MIN_MONTHS,
    PERIOD,
    HAS_SEASONAL_HISTORY,
    Keys,
    collect_in_month_order,
    apply_series_kernel,
    with_positions,
)
from tillwise.operators.trend import with_linear_fit, with_seasonal_linear_fit
from tillwise.session import checkpoint, repartition_for_compute

HORIZON = 24
CONFIDENCE_LEVEL = 0.80

# Cap and fallback for the coefficient of variation, which sets the interval width of a damped forecast.
MAX_CV, DEFAULT_CV = 0.4, 0.15

INSUFFICIENT_DATA = "insufficient_data"
HAS_SEASONAL_DOF = f"({HAS_MIN_MONTHS} AND n_months - n_calendar_months >= 2)"
_UNDER_A_YEAR = f"gapless AND n_months < {PERIOD}"

# A policy maps methods to SQL conditions in priority order. The first matching method is used.
MethodPolicy = Mapping[str, str]
OVERALL_POLICY: MethodPolicy = {
    "holt_winters": HAS_SEASONAL_HISTORY,
    "seasonal_regression": HAS_SEASONAL_DOF,
    "drift": HAS_MIN_MONTHS,
    INSUFFICIENT_DATA: "true",
}
BY_SOURCE_POLICY: MethodPolicy = {
    "damped": HAS_SEASONAL_HISTORY,
    "seasonal_regression": HAS_SEASONAL_DOF,
    "linear": HAS_MIN_MONTHS,
}
MEMBER_POLICY: MethodPolicy = {
    "holt_winters": HAS_SEASONAL_HISTORY,
    "holt_linear": f"{_UNDER_A_YEAR} AND n_months >= 2",
    "linear": "n_months >= 2",
    INSUFFICIENT_DATA: "true",
}
SHORT_SERIES_POLICY: MethodPolicy = {
    "holt_winters": HAS_SEASONAL_HISTORY,
    "holt_linear": f"{_UNDER_A_YEAR} AND {HAS_MIN_MONTHS}",
    "drift": HAS_MIN_MONTHS,
}

MODEL_COLUMNS = {
    "method": "string",
    "n_months": "int",
    "last_month": "date",
    "model": "array<double>",
    "season": "string",
    "level": "double",
    "trend": "double",
    "phi": "double",
    "terms": "array<double>",
    "sse": "double",
    "sigma": "double",
    "cv": "double",
    "df": "int",
    "sxx": "double",
    "support": "array<struct<n: bigint, centre: double>>",
    "aic": "double",
    "bic": "double",
    "aic_additive": "double",
    "aic_multiplicative": "double",
    "residuals": "array<double>",
}


def fit_models(series: DataFrame, keys: Keys, policy: MethodPolicy) -> DataFrame:
    """Fit a model to each series that matches a policy condition, returning one row of `MODEL_COLUMNS` per series."""
    method_cases = " ".join(
        f"WHEN {condition} THEN '{method}'" for method, condition in policy.items()
    )
    routed = with_positions(series, keys).selectExpr(
        "*", f"CASE {method_cases} END AS method"
    )
    methods_by_fitter = {
        _fit_smoothing: set(smoothing.MODEL_SPECS),
        _fit_seasonal_regression: {"seasonal_regression"},
        _fit_linear_trend: {"linear", "drift"},
        _fit_placeholder: {INSUFFICIENT_DATA},
    }
    selected_methods = set(policy)
    if len(selected_methods) > 1:
        routed = checkpoint(routed)
        selected_methods = {
            row.method for row in routed.select("method").distinct().collect()
        }
    fitters = [
        fit for fit, methods in methods_by_fitter.items() if methods & selected_methods
    ] or [_fit_placeholder]
    fitted = (
        fit(routed.filter(col("method").isin(methods_by_fitter[fit])), keys)
        for fit in fitters
    )
    return reduce(
        DataFrame.union, (_select_model_columns(models, keys) for models in fitted)
    )


def _select_model_columns(models: DataFrame, keys: Keys) -> DataFrame:
    existing_columns = set(models.columns)
    columns = (
        f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in MODEL_COLUMNS.items()
    )
    return models.selectExpr(*keys, *columns)


def _fit_placeholder(routed: DataFrame, keys: Keys) -> DataFrame:
    return routed.filter("position = n_months - 1").selectExpr(
        *keys, "method", "n_months", "month_start AS last_month"
    )


def _fit_smoothing(routed: DataFrame, keys: Keys) -> DataFrame:
    output_columns = (
        "model",
        "season",
        "level",
        "trend",
        "phi",
        "terms",
        "sse",
        "residuals",
    )
    schema = ", ".join(f"{name} {MODEL_COLUMNS[name]}" for name in output_columns)
    schema += ", sse_additive double, sse_multiplicative double"
    fits = apply_series_kernel(
        repartition_for_compute(routed, *keys),
        [*keys, "method"],
        smoothing.fit_smoothing,
        schema,
    )
    bias = "aggregate(residuals, 0d, (sum, e) -> sum + e) / n_months"
    fit_stats = fits.selectExpr(
        "*",
        "add_months(first_month, n_months - 1) AS last_month",
        f"sqrt(abs(sse / n_months - pow({bias}, 2))) AS sigma",
        "aggregate(zip_with(values, residuals, (y, e) -> abs(y - e)), 0d, (sum, x) -> sum + x) / n_months AS typical",
        # One seasonal term is determined by the others, so it is not a free parameter.
        "size(model) - int(season IS NOT NULL) AS n_terms",
    )

    def information_criterion_sql(sse: str, penalty: str = "2") -> str:
        return f"n_months * ln({sse} / n_months) + {penalty} * n_terms"

    cv = f"if(typical = 0, {DEFAULT_CV}d, least(sigma * sqrt(n_months / (n_months - 1)) / typical, {MAX_CV}d))"
    return fit_stats.selectExpr(
        "*",
        f"if(method = 'damped', {cv}, NULL) AS cv",
        f"{information_criterion_sql('sse')} AS aic",
        f"{information_criterion_sql('sse', 'ln(n_months)')} AS bic",
        f"{information_criterion_sql('sse_additive')} AS aic_additive",
        f"{information_criterion_sql('sse_multiplicative')} AS aic_multiplicative",
    )


def _build_regression_models(
    fitted: DataFrame, keys: Keys, dof_sql: str, *extra_aggregates: str
) -> DataFrame:
    models = fitted.groupBy(*keys, "method", "n_months").agg(
        expr("max(month_start) AS last_month"),
        expr("max(slope) AS trend"),
        expr("max(sxx) AS sxx"),
        expr("sum(residual * residual) AS sse"),
        expr(f"max({dof_sql}) AS df"),
        collect_in_month_order("residual").alias("residuals"),
        *map(expr, extra_aggregates),
    )
    return models.selectExpr("*", "1d AS phi", "sqrt(sse / df) AS sigma")


def _fit_linear_trend(routed: DataFrame, keys: Keys) -> DataFrame:
    level_sql = (
        "max_by(if(method = 'drift', value, value - residual), position) AS level"
    )
    return _build_regression_models(
        with_linear_fit(routed, keys), keys, "greatest(n_months - 2, 1)", level_sql
    )


def _fit_seasonal_regression(routed: DataFrame, keys: Keys) -> DataFrame:
    observed_months_sql = "sort_array(collect_set(struct(month_no, month_n, month_mean, month_centre))) AS seen"
    models = _build_regression_models(
        with_seasonal_linear_fit(routed, keys),
        keys,
        "n_months - n_calendar_months - 1",
        observed_months_sql,
    )
    # Calendar months with no observations fall back to the lowest-numbered observed month.
    months_sql = f"transform(sequence(1, {PERIOD}), m -> seen[greatest(int(array_position(seen.month_no, m)) - 1, 0)])"
    return models.selectExpr("*", f"{months_sql} AS months").selectExpr(
        "*",
        "trend * (n_months - 1) AS level",
        "transform(months, m -> m.month_mean - trend * m.month_centre) AS terms",
        "transform(months, m -> struct(m.month_n AS n, m.month_centre AS centre)) AS support",
    )


def generate_forecasts(
    models: DataFrame, horizon: int = HORIZON, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Generate one row per model and forecast `step`, with `month_start`, `forecast` and method-specific bounds.

    `interval_kind` identifies the bounds as a constant-width band, a band that widens with the step, a confidence
    interval for the mean, or a prediction interval. Regression forecasts are rounded to 4 decimals.
    """
    if horizon < 1:
        raise ValueError(f"a forecast looks at least one month ahead, not {horizon}")
    z = z_critical(level)
    steps = models.withColumn("t", t_critical(level, "df")).selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    )
    point_forecasts = steps.selectExpr(
        "*",
        "add_months(last_month, step) AS month_start",
        f"(month(last_month) + step - 1) % {PERIOD} AS slot",
        "n_months - 1 + step AS x",
        "level + trend * if(phi = 1, step, phi * (1 - pow(phi, step)) / (1 - phi)) AS base",
    ).selectExpr(
        "*",
        "if(season = 'multiplicative', base * terms[slot], base + coalesce(get(terms, slot), 0d)) AS forecast",
    )
    interval_specs = {
        "holt_winters": ("constant", f"{z}d * sigma"),
        "damped": ("widening", f"{z}d * cv * abs(forecast) * sqrt(step)"),
        "seasonal_regression": (
            "mean",
            "t * sigma * sqrt(1 / support[slot].n + pow(x - support[slot].centre, 2) / sxx)",
        ),
        "linear": (
            "prediction",
            "t * sigma * sqrt(1 + 1 / n_months + pow(x - (n_months - 1) / 2, 2) / sxx)",
        ),
    }
    kind_cases = " ".join(
        f"WHEN '{method}' THEN '{kind}'" for method, (kind, _) in interval_specs.items()
    )
    margin_cases = " ".join(
        f"WHEN '{method}' THEN {margin}"
        for method, (_, margin) in interval_specs.items()
    )
    with_bounds = point_forecasts.selectExpr(
        "*", f"CASE method {margin_cases} END AS margin"
    ).selectExpr(
        *models.columns,
        "step",
        "month_start",
        "forecast",
        "if(method = 'damped' AND forecast < margin, 0d, forecast - margin) AS lower_bound",
        "forecast + margin AS upper_bound",
        f"CASE method {kind_cases} END AS interval_kind",
    )
    is_regression = col("df").isNotNull()
    value_columns = ("forecast", "lower_bound", "upper_bound")
    return with_bounds.withColumns(
        {
            name: when(is_regression, round_for_display(name)).otherwise(col(name))
            for name in value_columns
        }
    )


def with_residuals(series: DataFrame, models: DataFrame, keys: Keys) -> DataFrame:
    """Add each observation's `position` and its `residual` from the series' fitted model."""
    residuals = models.selectExpr(
        *keys, "posexplode(residuals) AS (position, residual)"
    )
    return with_positions(series, keys).join(residuals, [*keys, "position"])


def rescale_intervals(
    forecasts: DataFrame,
    levels: Sequence[float],
    stored_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Rescale stored forecast intervals to each confidence level, returning one row per forecast and `level_pct`.

    Intervals are scaled by the ratio of normal quantiles, and the lower bound is floored at 0. Rows without bounds
    and rows at `stored_level` pass through unchanged.
    """
    ratios = ", ".join(
        f"{round(100 * level)}, {z_critical(level) / z_critical(stored_level)}d"
        for level in levels
    )
    by_level = forecasts.selectExpr(
        "*", f"stack({len(levels)}, {ratios}) AS (level_pct, ratio)"
    )
    half_width = "(upper_bound - forecast) * ratio"
    is_unchanged = expr(f"ratio = 1 OR {half_width} IS NULL")
    rescaled_sql = {
        "lower_bound": f"greatest(forecast - {half_width}, 0d)",
        "upper_bound": f"forecast + {half_width}",
    }
    bounds = {
        name: when(is_unchanged, col(name)).otherwise(round_for_display(expr(sql)))
        for name, sql in rescaled_sql.items()
    }
    return by_level.withColumns(bounds).drop("ratio")
