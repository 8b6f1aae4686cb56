"""Time series decomposition into trend, seasonal and residual components, and residual-based anomaly detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.numbers import round_for_display, round_columns
from tillwise.kernels import stl
from tillwise.operators.series import (
    HAS_MIN_MONTHS,
    HAS_SEASONAL_HISTORY,
    Keys,
    series_window_sql,
    apply_series_kernel,
    over,
    with_positions,
)
from tillwise.operators.trend import with_linear_fit
from tillwise.session import repartition_for_compute

ANOMALY_STDDEV_THRESHOLD = 2


def _derive_components(components: DataFrame, keys: Keys) -> DataFrame:
    return components.selectExpr(
        *keys,
        "month_start",
        "value",
        "trend",
        "seasonal",
        "value - trend - seasonal AS residual",
        "value - seasonal AS adjusted",
    ).withColumns(round_columns("trend", "seasonal", "residual", "adjusted"))


def decompose_classical(series: DataFrame, keys: Keys) -> DataFrame:
    """Decompose gapless series of at least two years using a centred 2x12 moving average.

    The trend is linearly extrapolated at both ends.
    """
    series_window = over(keys)
    ordered_window = series_window_sql(keys)
    endpoints_sql = (
        f"(lag(value, 6) {ordered_window} + lead(value, 6) {ordered_window}) / 2"
    )
    smoothed = (
        with_positions(series, keys)
        .filter(HAS_SEASONAL_HISTORY)
        .selectExpr(
            "*",
            f"(sum(value) {series_window_sql(keys, 'ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING')} + {endpoints_sql}) / 12 AS average",
        )
    )

    def extrapolate_sql(fit_condition: str) -> str:
        regr_args = (
            f"if({fit_condition} AND position < n_months - 7, average, NULL), position"
        )
        return f"regr_intercept({regr_args}) {series_window} + regr_slope({regr_args}) {series_window} * position"

    edge_trend_sql = f"if(position < 6, {extrapolate_sql('position < 18')}, {extrapolate_sql('position >= n_months - 19')})"
    components = (
        smoothed.selectExpr("*", f"coalesce(average, {edge_trend_sql}) AS trend")
        .selectExpr(
            "*", f"avg(value - trend) {over(keys, 'month(month_start)')} AS pattern"
        )
        .selectExpr(
            "*",
            f"pattern - avg(if(position < 12, pattern, NULL)) {series_window} AS seasonal",
        )
    )
    return _derive_components(components, keys)


def decompose_stl(series: DataFrame, keys: Keys) -> DataFrame:
    """Decompose gapless series of at least two years using STL, which is robust to outliers."""
    eligible_series = with_positions(
        repartition_for_compute(series, *keys), keys
    ).filter(HAS_SEASONAL_HISTORY)
    fits = apply_series_kernel(
        eligible_series,
        keys,
        stl.decompose,
        "trend array<double>, seasonal array<double>",
    )
    exploded = fits.selectExpr(
        *keys,
        "first_month",
        "posexplode(arrays_zip(values, trend, seasonal)) AS (i, part)",
    )
    components = exploded.selectExpr(
        *keys,
        "add_months(first_month, i) AS month_start",
        "part.values AS value",
        "part.*",
    )
    return _derive_components(components, keys)


def anomaly_direction(
    keys: Keys, n_stddevs: float = ANOMALY_STDDEV_THRESHOLD
) -> Column:
    """Return `above` or `below` if `residual` is over `n_stddevs` standard deviations from its series' mean, else null."""
    series_window = over(keys)
    deviation = f"residual - avg(residual) {series_window}"
    threshold = f"{n_stddevs} * nullif(stddev_samp(residual) {series_window}, 0)"
    return expr(
        f"CASE WHEN {deviation} > {threshold} THEN 'above' WHEN {deviation} < -{threshold} THEN 'below' END"
    )


def detect_anomalies(series: DataFrame, keys: Keys, decomposed: DataFrame) -> DataFrame:
    """Detect anomalous months from the residuals in `decomposed`.

    Series without enough seasonal history to be decomposed fall back to linear trend residuals.
    """
    short_series = with_linear_fit(
        with_positions(series, keys).filter(
            f"{HAS_MIN_MONTHS} AND NOT {HAS_SEASONAL_HISTORY}"
        ),
        keys,
    )

    def select_anomalies(residuals: DataFrame, basis: str) -> DataFrame:
        anomalies = residuals.withColumn("direction", anomaly_direction(keys)).dropna(
            subset="direction"
        )
        return anomalies.selectExpr(
            *keys,
            "month_start",
            f"'{basis}' AS basis",
            "value AS actual",
            "residual",
            "direction",
        )

    detrended = short_series.withColumn("residual", round_for_display("residual"))
    return select_anomalies(decomposed, "decomposition").union(
        select_anomalies(detrended, "trend")
    )
