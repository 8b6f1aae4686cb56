"""Queries that compare voucher activity with tenant sales and leases."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import loyalty, returns, tenants
from tillwise.operators.facts import FACT_COLUMNS
from tillwise.operators.resolution import filter_matched_facts
from tillwise.plans.tenant_reports import publish_tenant_report
from tillwise.queries import (
    get_facts_and_mapping,
    facts_in,
    resolve_output_folder,
    read_rents,
    get_reusable_facts,
)
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import TENANT_LEASES

ACTIVITY_COLUMNS = (
    "campaign_source",
    "outlet_name",
    "month_start",
    "receipt_no",
    "amount",
    "points_earned",
)


def _get_matched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_matched_facts(
        *get_facts_and_mapping(spark, data_dir, *ACTIVITY_COLUMNS)
    )


def _get_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.aggregate_monthly_activity(facts_in(spark, data_dir))


def tenant_insights_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the tenant report for matched shops and return the monthly campaign ROI."""
    raw = RawTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    rents = read_rents(spark, data_dir)
    facts, mapping = get_facts_and_mapping(spark, data_dir, *FACT_COLUMNS)
    return publish_tenant_report(
        facts, rents, raw.optional(TENANT_LEASES), mapping, output_dir
    )["monthly_return"]


def activity_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly redemptions, points and spend with their month-on-month changes."""
    return loyalty.activity_changes(_get_monthly_activity(spark, data_dir))


def gto_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tenant sales and rent by month, with the month-on-month change in sales."""
    return tenants.aggregate_monthly_sales(read_rents(spark, data_dir))


def roi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly campaign ROI with its mean, median and totals."""
    activity = returns.aggregate_monthly_activity(_get_matched_facts(spark, data_dir))
    return returns.summarise_roi(
        returns.compute_monthly_roi(activity, gto_mom(spark, data_dir))
    )


def shop_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by reported sales per unit of loyalty-point cost."""
    return returns.compute_shop_roi(
        returns.aggregate_shop_activity(_get_matched_facts(spark, data_dir)),
        read_rents(spark, data_dir),
    )


def top_shops_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 shops by loyalty points issued on voucher receipts."""
    return returns.top_shops_by_points(
        returns.aggregate_shop_activity(_get_matched_facts(spark, data_dir))
    )


def funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mall-funded and brand-funded campaigns on activity, point cost and tenant sales per unit of cost."""
    facts = get_reusable_facts(spark, data_dir, *ACTIVITY_COLUMNS)
    return returns.funding_summary(facts, read_rents(spark, data_dir))


def funding_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redemptions, spend and points by funding source and month."""
    return returns.funding_monthly(facts_in(spark, data_dir))


def outlet_month_gto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reported sales and rent to each outlet and month with voucher redemptions."""
    return returns.outlet_month_sales(
        facts_in(spark, data_dir), read_rents(spark, data_dir)
    )


def tenant_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of ended leases to tenants for each trade type."""
    return tenants.compute_tenant_turnover(
        RawTables(spark, data_dir).required(TENANT_LEASES)
    )


def stayed_vs_exited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average sales and rent between retained and exited tenants."""
    return tenants.compare_retained_and_exited(
        read_rents(spark, data_dir), RawTables(spark, data_dir).required(TENANT_LEASES)
    )


def loyalty_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly loyalty points and member spend with total tenant sales."""
    return loyalty.correlations(
        _get_monthly_activity(spark, data_dir), gto_mom(spark, data_dir)
    )


def loyalty_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total monthly tenant sales on loyalty points and member spend."""
    return loyalty.sales_regression(
        _get_monthly_activity(spark, data_dir), gto_mom(spark, data_dir)
    )


def activity_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of months by which voucher activity leads sales, chain-wide and per shop."""
    return loyalty.shop_lead_lag(facts_in(spark, data_dir), read_rents(spark, data_dir))


def tenant_short_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total tenant sales and voucher activity for the next three months."""
    return loyalty.short_forecast(
        loyalty.sales_and_activity(
            _get_monthly_activity(spark, data_dir), gto_mom(spark, data_dir)
        )
    )
