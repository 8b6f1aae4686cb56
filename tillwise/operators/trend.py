"""Closed-form least-squares trends and month effects for multiple series, computed with window functions.

Residuals are computed per row rather than from sums of squares, so a perfectly linear series has zero residuals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.distributions import SIGNIFICANCE_LEVEL, correlation_p_value
from tillwise.functions.numbers import round_columns
from tillwise.operators import model_checks
from tillwise.operators.series import HAS_MIN_MONTHS, Keys, over, with_positions


def with_linear_fit(indexed_series: DataFrame, keys: Keys) -> DataFrame:
    """Regress value on position, adding `slope`, `mean`, `sxx` (the positions' centred sum of squares) and `residual`."""
    series_window = over(keys)
    centred = indexed_series.selectExpr(
        "*",
        "position - (n_months - 1) / 2 AS dx",
        "n_months * (pow(n_months, 2) - 1) / 12 AS sxx",
        f"if(min(value) {series_window} = max(value) {series_window}, value, avg(value) {series_window}) AS mean",
    )
    with_slope = centred.selectExpr(
        "*", f"try_divide(sum(dx * (value - mean)) {series_window}, sxx) AS slope"
    )
    return with_slope.selectExpr("*", "value - mean - slope * dx AS residual")


def with_month_means(indexed_series: DataFrame, keys: Keys) -> DataFrame:
    """Add `month_no` and that calendar month's count (`month_n`), mean value (`month_mean`) and mean position (`month_centre`)."""
    month_window = over(keys, "month_no")
    return indexed_series.selectExpr("*", "month(month_start) AS month_no").selectExpr(
        "*",
        f"count(*) {month_window} AS month_n",
        f"if(min(value) {month_window} = max(value) {month_window}, value, avg(value) {month_window}) AS month_mean",
        f"avg(position) {month_window} AS month_centre",
    )


def with_seasonal_linear_fit(indexed_series: DataFrame, keys: Keys) -> DataFrame:
    """Regress value on position with one intercept per calendar month, giving the pooled within-month slope."""
    series_window = over(keys)
    centred = with_month_means(indexed_series, keys).selectExpr(
        "*", "position - month_centre AS dx"
    )
    with_sums = centred.selectExpr(
        "*",
        f"sum(dx * dx) {series_window} AS sxx",
        f"sum(dx * (value - month_mean)) {series_window} AS sxy",
    )
    with_slope = with_sums.selectExpr("*", "try_divide(sxy, sxx) AS slope")
    return with_slope.selectExpr("*", "value - month_mean - slope * dx AS residual")


def fit_linear_trend(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the direction, strength and significance of each series' trend. The time index skips missing months."""
    by_series = with_linear_fit(
        with_positions(series, keys).filter(HAS_MIN_MONTHS), keys
    ).groupBy(*keys, "n_months", "slope")
    fits = by_series.agg(
        expr(
            "coalesce(1 - try_divide(sum(pow(residual, 2)), sum(pow(value - mean, 2))), 0d) AS r_squared"
        )
    )
    with_p_values = fits.selectExpr(
        "*", "sqrt(greatest(r_squared, 0d)) AS r"
    ).withColumn("p_value", correlation_p_value("r", "n_months"))
    return with_p_values.selectExpr(
        *keys,
        "n_months",
        "slope",
        "r_squared",
        "p_value",
        "if(slope > 0, 'upward', 'downward') AS direction",
        "CASE WHEN r > 0.7d THEN 'strong' WHEN r > 0.4d THEN 'moderate' ELSE 'weak' END AS strength",
        f"p_value < {SIGNIFICANCE_LEVEL}d AS significant",
    ).withColumns(round_columns("slope", "r_squared", "p_value"))


def month_effects(series: DataFrame, keys: Keys) -> DataFrame:
    """Estimate each calendar month's mean relative to the base month (the lowest `month_no` present), with no trend term."""
    series_window = over(keys)
    observations = with_month_means(
        with_positions(series, keys).filter(HAS_MIN_MONTHS), keys
    )
    month_stats = observations.groupBy(
        *keys, "month_no", "month_n", "month_mean", expr("n_months AS n_obs")
    ).agg(expr("sum(pow(value - month_mean, 2)) AS squares"))
    effects = month_stats.selectExpr(
        "*",
        f"min(struct(month_no, month_n, month_mean)) {series_window} AS base",
        f"count(*) {series_window} AS n_terms",
        f"sum(squares) {series_window} AS sse",
    ).selectExpr(
        "*",
        "month_no = base.month_no AS is_base",
        "month_mean - base.month_mean AS effect",
    )
    ss_between = f"sum(month_n * effect * effect) {series_window} - pow(sum(month_n * effect) {series_window}, 2) / n_obs"
    estimates = effects.selectExpr(
        "*",
        f"sse + {ss_between} AS sst",
        "n_obs - n_terms AS df",
        "if(is_base, month_mean, effect) AS coef",
        "sqrt(try_divide(sse, n_obs - n_terms) * (1 / base.month_n + if(is_base, 0, 1 / month_n))) AS std_err",
    )
    fit_stat_cols = ("r_squared", "adj_r_squared", "f_pvalue")
    with_stats = model_checks.with_fit_statistics(
        model_checks.with_t_tests(estimates)
    ).withColumns(round_columns(*fit_stat_cols))
    return with_stats.selectExpr(
        *keys,
        "month_no",
        "date_format(make_date(2000, month_no, 1), 'MMMM') AS month_name",
        "is_base",
        "coef",
        "p_value",
        "coalesce(significant, false) AS significant",
        "n_obs",
        *fit_stat_cols,
    )
