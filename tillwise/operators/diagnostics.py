"""Statistical tests for stationarity and residual autocorrelation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    chi_square_tail,
    normal_cdf,
)
from tillwise.functions.numbers import round_for_display, round_columns
from tillwise.kernels.unit_root import dickey_fuller
from tillwise.operators.model_checks import is_uncorrelated
from tillwise.operators.series import (
    HAS_MIN_MONTHS,
    Keys,
    series_window_sql,
    apply_series_kernel,
    over,
    with_positions,
)
from tillwise.session import repartition_for_compute

MAX_LAGS = 20

# MacKinnon's (1994) approximation for a regression with a constant: maps the ADF statistic t to a z-score.
_ADF_SCORE = """
    CASE WHEN t < -18.83d THEN double('-inf')
         WHEN t <= -1.61d THEN 2.1659d + 1.4412d * t + 0.038269d * t * t
         WHEN t <= 2.74d THEN 1.7339d + 0.93202d * t - 0.12745d * t * t - 0.010368d * t * t * t
         WHEN t > 2.74d THEN double('inf') END"""


def run_adf_test(series: DataFrame, keys: Keys) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, selecting the lag by AIC.

    Observations are treated as consecutive, ignoring any missing months.
    """
    eligible_series = with_positions(
        repartition_for_compute(series, *keys), keys
    ).filter(HAS_MIN_MONTHS)
    fits = apply_series_kernel(
        eligible_series, keys, dickey_fuller, "used_lag int, adf_statistic double"
    )
    results = fits.withColumnRenamed("adf_statistic", "t").withColumn(
        "adf_pvalue", normal_cdf(_ADF_SCORE)
    )
    return results.selectExpr(
        *keys,
        "n_months",
        "used_lag",
        "t AS adf_statistic",
        "adf_pvalue",
        f"adf_pvalue < {SIGNIFICANCE_LEVEL}d AS is_stationary",
    ).withColumns(round_columns("adf_statistic", "adf_pvalue"))


def _sum_of_squares_sql(residual: str) -> str:
    """Return a SQL aggregate for the sum of squares, which is null if every residual rounds to 0 at four decimals."""
    return f"if(max(abs({residual})) > 5e-5, sum(pow({residual}, 2)), NULL)"


def run_autocorrelation_tests(fitted: DataFrame, keys: Keys) -> DataFrame:
    """Run the Ljung-Box test on `residual` and the Durbin-Watson test on `value - month_mean` for each series."""
    ordered_window = series_window_sql(keys)
    lags = range(1, MAX_LAGS + 1)
    centred = fitted.selectExpr(
        *keys,
        "month_start",
        "n_months",
        f"residual - avg(residual) {over(keys)} AS e",
        "value - month_mean AS d",
    )
    lag_products = centred.selectExpr(
        "*",
        f"d - lag(d) {ordered_window} AS step",
        *(f"e * lag(e, {lag}, 0d) {ordered_window} AS product{lag}" for lag in lags),
    )
    weighted_sum_sql = " + ".join(
        f"pow(sum(product{lag}) / {_sum_of_squares_sql('e')}, 2) / greatest(n_months - {lag}, 1)"
        for lag in lags
    )
    statistics = lag_products.groupBy(*keys, "n_months").agg(
        expr(f"least({MAX_LAGS}, n_months - 1) AS n_lags"),
        expr(f"n_months * (n_months + 2d) * ({weighted_sum_sql}) AS ljung_box_stat"),
        round_for_display(expr(f"sum(step * step) / {_sum_of_squares_sql('d')}")).alias(
            "durbin_watson"
        ),
    )
    results = statistics.withColumn(
        "ljung_box_pvalue", chi_square_tail("ljung_box_stat", "n_lags")
    )
    return results.select(
        *keys,
        "n_months",
        "n_lags",
        "ljung_box_stat",
        "ljung_box_pvalue",
        expr(f"ljung_box_pvalue < {SIGNIFICANCE_LEVEL}d AS autocorrelated"),
        "durbin_watson",
        is_uncorrelated("durbin_watson").alias("dw_ok"),
    ).withColumns(round_columns("ljung_box_stat", "ljung_box_pvalue"))
