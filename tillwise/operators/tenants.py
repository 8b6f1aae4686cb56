"""Shop metrics derived from rent statements and tenant leases, independent of campaign data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    trunc,
)

from tillwise.functions.numbers import finite_or_null, round_half_even, total
from tillwise.functions.text import normalise_name, trimmed
from tillwise.operators import filter_without_pushdown
from tillwise.operators.ordering import first_per_key, with_position
from tillwise.operators.series import percent_change
from tillwise.operators.skew import skew_join
from tillwise.session import stage

SHOP_KEYS = ("shop_name",)

# Lowercase lease statuses that mark a tenant as exited.
EXIT_STATUSES = ("expired", "terminated", "exited")


def prepare_rents(statements: DataFrame) -> DataFrame:
    """Normalise shop names, derive `month_start`, and replace non-finite amounts with null."""
    return statements.withColumns(
        {
            "shop_name": normalise_name("shop_name"),
            "month_start": trunc("gto_reporting_month", "month"),
            "gto_amount": finite_or_null("gto_amount"),
            "gto_rent": finite_or_null("gto_rent"),
        }
    ).drop("gto_reporting_month")


def build_shop_sales_series(rents: DataFrame) -> DataFrame:
    """Return each shop's monthly sales as a time series keyed by `SHOP_KEYS`."""
    valid_rents = filter_without_pushdown(
        rents, "shop_name != '' AND month_start IS NOT NULL AND gto_amount IS NOT NULL"
    )
    return valid_rents.groupBy("shop_name", "month_start").agg(
        F.sum("gto_amount").alias("value")
    )


def aggregate_monthly_sales(rents: DataFrame) -> DataFrame:
    """Return total tenant sales and rent per month, with the month-over-month percent change in sales."""
    by_month = rents.filter("month_start IS NOT NULL").groupBy("month_start")
    totals = by_month.agg(
        total("gto_amount").alias("total_gto_amount"),
        total("gto_rent").alias("total_gto_rent"),
    )
    return totals.withColumn("gto_mom_pct", percent_change("total_gto_amount"))


def _has_exited() -> Column:
    return coalesce(normalise_name("lease_status").isin(*EXIT_STATUSES), lit(False))


def _get_first_leases(leases: DataFrame) -> DataFrame:
    return first_per_key(
        leases.withColumn("shop_name", normalise_name("shop_name")).filter(
            "shop_name != ''"
        ),
        SHOP_KEYS,
    )


def join_trade_type(rents: DataFrame, leases: DataFrame) -> DataFrame:
    """Join rent statements to the `trade_type` of each shop's first lease, dropping shops without one."""
    trade_types = _get_first_leases(leases).select(
        "shop_name", trimmed("trade_type").alias("trade_type")
    )
    return skew_join(rents, stage(trade_types.filter("trade_type != ''")), "shop_name")


def compute_tenant_turnover(leases: DataFrame) -> DataFrame:
    """Compute ended leases as a percentage of tenants per trade type. Without `lease_status`, return tenant counts only."""
    normalised = leases.withColumns(
        {"trade_type": trimmed("trade_type"), "shop_name": normalise_name("shop_name")}
    )
    by_trade = normalised.filter("trade_type != ''").groupBy("trade_type")
    tenant_count = expr("count(DISTINCT nullif(shop_name, '')) AS total_tenants")
    if "lease_status" not in leases.columns:
        return by_trade.agg(tenant_count)
    counts = by_trade.agg(tenant_count, count_if(_has_exited()).alias("exited_count"))
    rates = counts.withColumn(
        "turnover_rate_pct",
        round_half_even(expr("try_divide(100 * exited_count, total_tenants)")),
    )
    ranked = with_position(rates, desc_nulls_last("turnover_rate_pct"), "trade_type")
    return ranked.withColumn("position", col("position").cast("int"))


def compare_retained_and_exited(rents: DataFrame, leases: DataFrame) -> DataFrame:
    """Compare mean sales and rent of shops whose first lease has ended with all other shops. Always returns two rows."""
    metrics = ("gto_amount", "gto_rent")
    agg_exprs = (
        expr(f"{agg_func}({metric}) AS {agg_func}_{metric}")
        for metric in metrics
        for agg_func in ("sum", "count")
    )
    exited_shops = (
        _get_first_leases(leases)
        .filter(_has_exited())
        .selectExpr("shop_name", "true AS exited")
    )
    shop_totals = (
        rents.groupBy("shop_name")
        .agg(*agg_exprs)
        .join(exited_shops, "shop_name", "left")
    )

    def build_summary_expr(group: str, condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        mean_exprs = (
            f"try_divide(sum(sum_{name}) {filter_clause}, sum(count_{name}) {filter_clause}) AS avg_{name}"
            for name in metrics
        )
        return f"('{group}' AS tenant_group, count_if(shop_name != '' AND {condition}) AS n_shops, {', '.join(mean_exprs)})"

    summaries_expr = f"array({build_summary_expr('stayed', 'exited IS NULL')}, {build_summary_expr('exited', 'exited')}) AS both"
    return shop_totals.selectExpr(summaries_expr).selectExpr("inline(both)")
