"""Queries that analyse and forecast every shop's monthly sales in one job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.functions.numbers import round_for_display
from tillwise.operators import (
    decomposition,
    diagnostics,
    forecasts,
    gaps,
    series,
    trend,
)
from tillwise.operators.forecasts import (
    HAS_SEASONAL_DOF,
    HORIZON,
    INSUFFICIENT_DATA,
    CONFIDENCE_LEVEL,
    MethodPolicy,
)
from tillwise.operators.series import HAS_MIN_MONTHS, HAS_SEASONAL_HISTORY
from tillwise.operators.tenants import SHOP_KEYS, prepare_rents, build_shop_sales_series
from tillwise.queries import resolve_output_folder
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import GTO_RENTS
from tillwise.sources.storage import write_table

FORECAST_KEY_COLUMNS = ("shop_name", "step", "month_start")
FORECAST_INTERVAL_COLUMNS = (
    *FORECAST_KEY_COLUMNS,
    "forecast",
    "lower_bound",
    "upper_bound",
)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_rents = RawTables(spark, data_dir).required(GTO_RENTS)
    not_null_filter = "shop_name IS NOT NULL AND gto_reporting_month IS NOT NULL AND gto_amount IS NOT NULL"
    return build_shop_sales_series(prepare_rents(raw_rents.filter(not_null_filter)))


def _fit_shop_models(
    spark: SparkSession, data_dir: str, policy: MethodPolicy
) -> DataFrame:
    return forecasts.fit_models(_sales(spark, data_dir), SHOP_KEYS, policy)


def _stored(models: DataFrame, out_dir: str | None, table_name: str) -> DataFrame:
    """Write fitted models and their information criteria for inspection and reuse with other horizons."""
    return write_table(
        models, f"{resolve_output_folder(models.sparkSession, out_dir)}/{table_name}"
    )


def shop_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's sales on a complete calendar, with month-on-month change and a three-month moving average."""
    metric_cols = {
        "mom_pct_change": series.percent_change("value", SHOP_KEYS),
        "ma3": series.moving_average("value", SHOP_KEYS),
    }
    return series.add_missing_months(
        _sales(spark, data_dir).withColumns(metric_cols), SHOP_KEYS
    )


def shop_filled_series(
    spark: SparkSession, data_dir: str, fill: str = "linear"
) -> DataFrame:
    """Impute and flag missing months in each shop's sales. `fill` is `linear`, `previous` (forward fill) or `zero`."""
    return gaps.fill_gaps(_sales(spark, data_dir), SHOP_KEYS, fill)


def shop_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direction, strength and significance of each shop's linear sales trend."""
    return trend.fit_linear_trend(_sales(spark, data_dir), SHOP_KEYS)


def shop_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's calendar-month effects on sales and their significance, relative to its baseline month."""
    return trend.month_effects(_sales(spark, data_dir), SHOP_KEYS)


def shop_stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run robust STL decomposition on the sales of each shop with enough history, flagging anomalous months."""
    return decomposition.decompose_stl(_sales(spark, data_dir), SHOP_KEYS).withColumn(
        "anomaly", decomposition.anomaly_direction(SHOP_KEYS)
    )


def shop_classical_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run moving-average decomposition and seasonal adjustment on the sales of each shop with enough history."""
    return decomposition.decompose_classical(_sales(spark, data_dir), SHOP_KEYS)


def shop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a shop's sales are outliers relative to its trend and seasonality."""
    sales = _sales(spark, data_dir)
    return decomposition.detect_anomalies(
        sales, SHOP_KEYS, decomposition.decompose_classical(sales, SHOP_KEYS)
    )


def shop_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each shop's sales for stationarity with the augmented Dickey-Fuller test."""
    return diagnostics.run_adf_test(_sales(spark, data_dir), SHOP_KEYS)


def shop_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each shop's seasonal regression residuals for autocorrelation."""
    eligible_series = series.with_positions(_sales(spark, data_dir), SHOP_KEYS).filter(
        HAS_SEASONAL_DOF
    )
    return diagnostics.run_autocorrelation_tests(
        trend.with_seasonal_linear_fit(eligible_series, SHOP_KEYS), SHOP_KEYS
    )


def shop_holt_winters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast sales for shops with enough history using additive Holt-Winters, with a constant-width interval."""
    models = _stored(
        _fit_shop_models(spark, data_dir, {"holt_winters": HAS_SEASONAL_HISTORY}),
        out_dir,
        "holt_winters_models",
    )
    return forecasts.generate_forecasts(models, horizon, level).select(
        *FORECAST_INTERVAL_COLUMNS, "sse", "model"
    )


def shop_holt_linear(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each shop's sales with Holt's linear trend method, which is non-seasonal and suits short histories."""
    models = _fit_shop_models(
        spark, data_dir, {"holt_linear": "gapless AND n_months >= 2"}
    )
    return forecasts.generate_forecasts(models, horizon).select(
        *FORECAST_KEY_COLUMNS, "forecast", "sse", "model"
    )


def shop_damped_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast sales for shops with enough history using a damped trend, the best seasonality type and a widening interval."""
    models = _stored(
        _fit_shop_models(spark, data_dir, {"damped": HAS_SEASONAL_HISTORY}),
        out_dir,
        "damped_models",
    )
    return forecasts.generate_forecasts(models, horizon, level).select(
        *FORECAST_INTERVAL_COLUMNS, "season", "cv", "sse", "model"
    )


def shop_seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each shop's sales from a linear trend plus month effects, with a confidence interval for the mean."""
    models = _fit_shop_models(
        spark, data_dir, {"seasonal_regression": HAS_SEASONAL_DOF}
    )
    return forecasts.generate_forecasts(models, horizon, level).select(
        *FORECAST_INTERVAL_COLUMNS
    )


def shop_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Extrapolate each shop's linear trend with a prediction interval, and add a drift forecast from its last value."""
    linear_forecasts = forecasts.generate_forecasts(
        _fit_shop_models(spark, data_dir, {"linear": HAS_MIN_MONTHS}), horizon, level
    )
    drift = expr("level + element_at(residuals, -1) + trend * step")
    return linear_forecasts.select(
        *FORECAST_INTERVAL_COLUMNS, round_for_display(drift).alias("drift_forecast")
    )


def shop_auto_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each shop with the most complex model its history supports. Shops with insufficient data get step 0 only."""
    shop_forecasts = forecasts.generate_forecasts(
        _fit_shop_models(spark, data_dir, forecasts.OVERALL_POLICY), horizon, level
    )
    is_fitted = f"method != '{INSUFFICIENT_DATA}'"
    return shop_forecasts.filter(f"{is_fitted} OR step = 1").selectExpr(
        "shop_name",
        f"if({is_fitted}, step, 0) AS step",
        f"if({is_fitted}, month_start, NULL) AS month_start",
        "method",
        "forecast",
        "lower_bound",
        "upper_bound",
        "model",
    )


def shop_filled_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    fill: str = "linear",
) -> DataFrame:
    """Impute missing months so that shops with gaps also get a seasonal decomposition and two forecasts."""
    return gaps.fill_gaps_and_forecast(
        _sales(spark, data_dir), SHOP_KEYS, horizon, level, fill
    )


def rescale_forecast_bands(
    spark: SparkSession, data_dir: str, levels: tuple[float, ...] = (0.90, 0.95)
) -> DataFrame:
    """Rescale the seasonal forecasts' 80% intervals to other confidence levels without refitting."""
    rescaled = forecasts.rescale_intervals(
        shop_seasonal_forecast(spark, data_dir), levels
    )
    return rescaled.select(
        "shop_name",
        "step",
        "level_pct",
        "month_start",
        "forecast",
        "lower_bound",
        "upper_bound",
    )
