"""Split tenants' reported sales (GTO, gross turnover) into member and non-member sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tillwise.functions.dates import format_month_label, parse_reporting_month
from tillwise.functions.numbers import parse_decimal
from tillwise.functions.text import normalise_name
from tillwise.operators import drop_null_months, filter_without_pushdown
from tillwise.operators.resolution import attach_shops
from tillwise.session import checkpoint

SHOP_MONTH_KEYS = ["shop_name", "month_start"]

# Spreadsheets convert empty dates to 1900, so months up to and including this year are excluded from totals.
LAST_PLACEHOLDER_YEAR = 2000


def prepare_sales(reports: DataFrame) -> DataFrame:
    """Parse manually entered sales reports, dropping rows without a valid shop, month and amount."""
    non_null = reports.filter(
        "shop_name IS NOT NULL AND gto_reporting_month IS NOT NULL AND gto_amount IS NOT NULL"
    )
    parsed = non_null.select(
        "row_no",
        normalise_name("shop_name").alias("shop_name"),
        parse_reporting_month("gto_reporting_month").alias("month_start"),
        parse_decimal("gto_amount").alias("gto_amount"),
    )
    return filter_valid_sales(parsed)


def filter_valid_sales(parsed: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        parsed, "shop_name != '' AND month_start IS NOT NULL AND gto_amount IS NOT NULL"
    )


def aggregate_reported_sales(sales: DataFrame) -> DataFrame:
    """Sum prepared sales by shop and month. Also supports streaming DataFrames."""
    return sales.groupBy(*SHOP_MONTH_KEYS).agg(F.sum("gto_amount").alias("gto_amount"))


def aggregate_member_spend(facts: DataFrame) -> DataFrame:
    """Sum voucher-linked spend by outlet and month, using the normalised outlet name as the shop name."""
    shop_name = normalise_name("outlet_name").alias("shop_name")
    return (
        drop_null_months(facts)
        .groupBy(shop_name, "month_start")
        .agg(F.sum("amount").alias("member_sales"))
    )


def split_by_shop(reported: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute member and non-member sales per reported shop and month. Both inputs must be unique on the join key."""
    return reported.join(spend, SHOP_MONTH_KEYS, "left").selectExpr(
        *SHOP_MONTH_KEYS,
        "gto_amount",
        "coalesce(member_sales, 0d) AS member_sales",
        "greatest(gto_amount - coalesce(member_sales, 0d), 0d) AS non_member_sales",
    )


def split_by_month(shop_split: DataFrame) -> DataFrame:
    """Aggregate the per-shop split into monthly totals."""
    metrics = ("gto_amount", "member_sales", "non_member_sales")
    by_month = shop_split.filter(year("month_start") > LAST_PLACEHOLDER_YEAR).groupBy(
        "month_start"
    )
    totals = by_month.agg(*(F.sum(metric).alias(metric) for metric in metrics))
    return totals.select(
        "month_start", format_month_label("month_start").alias("month_year"), *metrics
    )


def compute_monthly_split(facts: DataFrame, sales: DataFrame) -> DataFrame:
    return split_by_month(
        split_by_shop(aggregate_reported_sales(sales), aggregate_member_spend(facts))
    )


def compute_resolved_split(
    facts: DataFrame, sales: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute the monthly split with outlets resolved to shops, plus baseline member sales and unmatched spend."""
    reported = checkpoint(aggregate_reported_sales(sales))
    spend = checkpoint(aggregate_member_spend(facts))
    resolved = attach_shops(spend, mapping, outlet="shop_name")
    resolved = resolved.groupBy(
        col("final_gto_name").alias("shop_name"), "month_start"
    ).agg(F.sum("member_sales").alias("member_sales"))
    baseline = split_by_month(split_by_shop(reported, spend))
    unassigned = resolved.join(reported, SHOP_MONTH_KEYS, "left_anti").groupBy(
        "month_start"
    )
    return (
        split_by_month(split_by_shop(reported, resolved))
        .join(
            baseline.selectExpr("month_start", "member_sales AS plain_member_sales"),
            "month_start",
        )
        .join(
            unassigned.agg(F.sum("member_sales").alias("unassigned_sales")),
            "month_start",
            "left",
        )
        .select(
            "month_start",
            "plain_member_sales",
            "member_sales",
            "non_member_sales",
            "unassigned_sales",
        )
        .fillna(0.0, ["unassigned_sales"])
    )
