"""Fill missing months in time series so they can be used for seasonal decomposition and forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators import decomposition, forecasts
from tillwise.operators.forecasts import HORIZON, CONFIDENCE_LEVEL
from tillwise.operators.series import (
    MIN_MONTHS,
    HAS_SEASONAL_HISTORY,
    Keys,
    series_window_sql,
    add_missing_months,
    over,
)
from tillwise.session import stage

# SQL to impute a missing month from the nearest observations `before` and `after` it, keyed by fill method.
FILL_EXPRESSIONS = {
    "linear": "before.value + (after.value - before.value) * (month_no - before.no) / (after.no - before.no)",
    "previous": "before.value",
    "zero": "0d",
}


def fill_gaps(series: DataFrame, keys: Keys, fill: str = "linear") -> DataFrame:
    """Return every month between each series' first and last observation, with `value` and an `is_filled` flag.

    Null values are treated as missing months. Observed values are preserved, and months are treated as evenly spaced.
    """
    if fill not in FILL_EXPRESSIONS:
        raise ValueError(
            f"gaps are filled by one of {', '.join(FILL_EXPRESSIONS)}, not {fill!r}"
        )
    all_months = add_missing_months(
        series.select(*keys, "month_start", "value").dropna(subset="value"), keys
    )
    indexed = all_months.selectExpr(
        "*", "12 * year(month_start) + month(month_start) AS month_no"
    )
    last_observation_sql = (
        "last(if(value IS NULL, NULL, (month_no AS no, value))) IGNORE NULLS"
    )
    with_neighbours = indexed.selectExpr(
        "*",
        f"{last_observation_sql} {series_window_sql(keys, 'ROWS UNBOUNDED PRECEDING')} AS before",
        f"{last_observation_sql} {series_window_sql(keys, 'DESC ROWS UNBOUNDED PRECEDING')} AS after",
    )
    value_sql = f"coalesce(value, {FILL_EXPRESSIONS[fill]}) AS value"
    return with_neighbours.selectExpr(
        *keys, "month_start", value_sql, "value IS NULL AS is_filled"
    )


def fill_gaps_and_forecast(
    series: DataFrame,
    keys: Keys,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    fill: str = "linear",
) -> DataFrame:
    """Return each series' history (`kind` is `observed` or `filled`) plus `horizon` months of kind `forecast`.

    Series spanning at least two years with at least six observed months are modelled as if they had no gaps. They get
    robust `trend` and `seasonal` components, a Holt-Winters forecast with a prediction interval, and a damped forecast.
    Other series return only their history. Forecasts are null if a model cannot be fitted.
    """
    filled = stage(fill_gaps(series, keys, fill))
    with_counts = filled.selectExpr(
        *keys,
        "month_start",
        "value",
        f"count_if(NOT is_filled) {over(keys)} AS n_observed",
    )
    eligible = with_counts.filter(f"n_observed >= {MIN_MONTHS}").drop("n_observed")
    join_keys = [*keys, "month_start"]

    def fit_and_forecast(method: str) -> DataFrame:
        return forecasts.generate_forecasts(
            forecasts.fit_models(eligible, keys, {method: HAS_SEASONAL_HISTORY}),
            horizon,
            level,
        )

    components = decomposition.decompose_stl(eligible, keys).select(
        *join_keys, "trend", "seasonal"
    )
    history = filled.selectExpr(
        *join_keys, "if(is_filled, 'filled', 'observed') AS kind", "value"
    )
    damped_columns = (
        f"{name} AS damped_{name}" for name in ("forecast", "season", "model")
    )
    forecast_df = fit_and_forecast("holt_winters").select(
        *join_keys, "forecast", "lower_bound", "upper_bound", "model"
    )
    forecast_df = forecast_df.join(
        fit_and_forecast("damped").selectExpr(*join_keys, *damped_columns), join_keys
    ).withColumn("kind", lit("forecast"))
    return history.join(components, join_keys, "left").unionByName(
        forecast_df, allowMissingColumns=True
    )
