"""Totals, trends and forecasts of monthly member spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tillwise.functions.dates import format_month_label
from tillwise.operators import drop_null_months, forecasts
from tillwise.operators.facts import SOURCES
from tillwise.operators.series import (
    SERIES_KEYS,
    moving_average,
    unpivot_to_series,
    percent_change,
)
from tillwise.operators.trend import fit_linear_trend

# Combine the overall and per-source forecast policies so that both are applied in one pass.
SPEND_FORECAST_POLICY: forecasts.MethodPolicy = {
    method: f"if(series = 'overall', {forecasts.OVERALL_POLICY.get(method, False)}, {forecasts.BY_SOURCE_POLICY.get(method, False)})"
    for method in ("holt_winters", "damped", "seasonal_regression", "drift", "linear")
}

MEMBER_SERIES = {"member": "member_sales", "non_member": "non_member_sales"}


def aggregate_monthly_spend(facts: DataFrame) -> DataFrame:
    """Aggregate facts by month: total and mean amount, distinct receipt count, and amount per source (null if none)."""
    txn_count_expr = (
        "count(DISTINCT receipt_no)"
        if "receipt_no" in facts.columns
        else "count(amount)"
    )
    source_expr = "campaign_source" if "campaign_source" in facts.columns else "NULL"
    by_month = drop_null_months(facts.filter("amount IS NOT NULL")).groupBy(
        "month_start"
    )
    return by_month.agg(
        format_month_label("month_start").alias("month_year"),
        expr("sum(amount) AS total_amount"),
        expr("avg(amount) AS avg_amount"),
        expr(f"{txn_count_expr} AS txn_count"),
        *(
            expr(f"sum(if({source_expr} = '{name}', amount, NULL)) AS {name}_amount")
            for name in SOURCES
        ),
    )


def build_overall_series(monthly: DataFrame) -> DataFrame:
    return unpivot_to_series(monthly, {"overall": "total_amount"})


def amount_by_source(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "month_start", "month_year", *(f"{source}_amount" for source in SOURCES)
    ).fillna(0.0)


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """Return each month's percent change and moving average with the overall trend. Empty if there are too few months."""
    trend = fit_linear_trend(build_overall_series(monthly), SERIES_KEYS).drop(
        "series", "n_months", "significant"
    )
    monthly_metrics = monthly.select(
        "month_start",
        "month_year",
        "total_amount",
        "avg_amount",
        "txn_count",
        percent_change("total_amount").alias("mom_pct_change"),
        moving_average("total_amount").alias("ma3"),
    )
    with_trend = monthly_metrics.withColumn("trend", trend.select(struct("*")).scalar())
    return with_trend.filter("trend IS NOT NULL").select("*", "trend.*").drop("trend")


def fit_spend_models(monthly: DataFrame) -> DataFrame:
    """Fit one forecast model for overall spend and one per source."""
    series = unpivot_to_series(
        monthly,
        {"overall": "total_amount"}
        | {source: f"{source}_amount" for source in SOURCES},
    )
    return forecasts.fit_models(series, SERIES_KEYS, SPEND_FORECAST_POLICY)


def spend_forecast(
    models: DataFrame,
    horizon: int = forecasts.HORIZON,
    level: float = forecasts.CONFIDENCE_LEVEL,
) -> DataFrame:
    return forecasts.generate_forecasts(models, horizon, level).selectExpr(
        "series",
        "step",
        "month_start",
        "method",
        "forecast",
        "lower_bound",
        "upper_bound",
        "if(method = 'damped', season, NULL) AS season",
        "model",
    )


def forecast_member_sales(
    sales_split: DataFrame, horizon: int = forecasts.HORIZON
) -> DataFrame:
    """Forecast the `member` and `non_member` series from the monthly sales split."""
    models = forecasts.fit_models(
        unpivot_to_series(sales_split, MEMBER_SERIES),
        SERIES_KEYS,
        forecasts.MEMBER_POLICY,
    )
    return forecasts.generate_forecasts(models, horizon).select(
        "series", "month_start", "method", "forecast", "model"
    )


def combine_actuals_and_forecasts(
    sales_split: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Union the monthly actuals with their forecasts, pivoted into member and non-member columns."""
    actuals = sales_split.selectExpr(
        "month_start",
        *(f"{column} AS {name}_actual" for name, column in MEMBER_SERIES.items()),
    )
    pivot_exprs = (
        expr(f"first({field}) FILTER (WHERE series = '{name}') AS {name}_{field}")
        for field in ("forecast", "model")
        for name in MEMBER_SERIES
    )
    return actuals.unionByName(
        forecast.groupBy("month_start", "method").agg(*pivot_exprs),
        allowMissingColumns=True,
    )
