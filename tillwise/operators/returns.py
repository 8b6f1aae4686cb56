"""Campaign ROI: loyalty point costs compared with tenant-reported sales.

Facts and rent statements are each aggregated to the join key before joining, so a tenant's sales
never fan out across its redemptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    median,
)

from tillwise.functions.numbers import round_half_even, total
from tillwise.functions.text import normalise_name
from tillwise.operators import drop_null_months, filter_without_pushdown
from tillwise.operators.ordering import first_per_key, top_k_rows, with_position

POINT_COST = 0.20

SHOP_MONTH_KEYS = ["shop_name", "month_start"]


def aggregate_activity(
    facts: DataFrame, *keys: Column | str, further: tuple[Column, ...] = ()
) -> DataFrame:
    """Aggregate points issued, spend, redemptions (distinct receipts) and any `further` aggregates per key."""
    return facts.groupBy(*keys).agg(
        total("points_earned").alias("points_issued"),
        total("amount").alias("txn_revenue"),
        count_distinct("receipt_no").alias("redemptions"),
        *further,
    )


def aggregate_monthly_activity(facts: DataFrame) -> DataFrame:
    return aggregate_activity(drop_null_months(facts), "month_start")


def aggregate_shop_activity(matched_facts: DataFrame) -> DataFrame:
    """Aggregate activity per resolved shop, ignoring facts with a null `final_gto_name`."""
    return aggregate_activity(
        matched_facts.dropna(subset="final_gto_name"),
        col("final_gto_name").alias("shop_name"),
    )


def _with_roi(
    costs: DataFrame, revenues: DataFrame, join_key: str, revenue_col: str
) -> DataFrame:
    joined = costs.join(revenues, join_key, "left").fillna(0.0, [revenue_col])
    return joined.withColumn(
        "roi_ratio",
        round_half_even(
            expr(f"if(campaign_cost > 0, {revenue_col} / campaign_cost, NULL)")
        ),
    )


def compute_monthly_roi(
    activity: DataFrame, sales: DataFrame, cost_sql: str = "txn_revenue"
) -> DataFrame:
    """Compute monthly tenant sales per unit of cost. `cost_sql` is evaluated on `activity` (default: voucher spend)."""
    revenues = sales.selectExpr("month_start", "total_gto_amount AS gto_revenue")
    return _with_roi(
        activity.selectExpr("*", f"{cost_sql} AS campaign_cost"),
        revenues,
        "month_start",
        "gto_revenue",
    )


def summarise_roi(monthly_roi: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_monthly_roi` into a single summary row."""
    return monthly_roi.agg(
        avg("roi_ratio").alias("avg_roi_ratio"),
        median("roi_ratio").alias("median_roi_ratio"),
        total("txn_revenue").alias("total_voucher_redeemed"),
        total("gto_revenue").alias("total_gto_revenue"),
        total("campaign_cost").alias("total_campaign_cost"),
    )


def compute_shop_roi(
    activity: DataFrame, rents: DataFrame, point_cost: float = POINT_COST
) -> DataFrame:
    """Compute each shop's sales per unit of point cost, and rank shops with a non-null ratio in `position`."""
    costs = activity.withColumn("campaign_cost", col("points_issued") * point_cost)
    revenues = rents.groupBy("shop_name").agg(F.sum("gto_amount").alias("gto_revenue"))
    shop_roi = _with_roi(costs, revenues, "shop_name", "gto_revenue")
    ranked = with_position(shop_roi, desc_nulls_last("roi_ratio"), "shop_name")
    return ranked.withColumn("position", expr("if(roi_ratio IS NULL, NULL, position)"))


def top_shops_by_points(activity: DataFrame, k: int = 10) -> DataFrame:
    return top_k_rows(activity, k, desc("points_issued"), "shop_name").selectExpr(
        "position",
        "shop_name",
        "points_issued AS total_points",
        "txn_revenue AS total_spend",
        "redemptions",
    )


def funding_summary(
    facts: DataFrame,
    rents: DataFrame,
    shop_col: str = "outlet_name",
    point_cost: float = POINT_COST,
) -> DataFrame:
    """Summarise each funding source's activity, point cost, and sales in the shop-months where it was active."""
    funding_facts = facts.withColumnRenamed("campaign_source", "funding_type")
    avg_aggs = (
        avg("points_earned").alias("avg_points"),
        avg("amount").alias("avg_spend"),
    )
    costs = aggregate_activity(
        funding_facts, "funding_type", further=avg_aggs
    ).selectExpr(
        "funding_type",
        "redemptions",
        "points_issued",
        "avg_points",
        "txn_revenue",
        "avg_spend",
        f"points_issued * {point_cost}d AS campaign_cost",
    )
    active_months = funding_facts.select(
        "funding_type", normalise_name(shop_col).alias("shop_name"), "month_start"
    ).distinct()
    shop_sales = (
        rents.filter("shop_name != ''")
        .groupBy(*SHOP_MONTH_KEYS)
        .agg(F.sum("gto_amount").alias("gto_amount"))
    )
    revenues = (
        active_months.join(shop_sales, SHOP_MONTH_KEYS)
        .groupBy("funding_type")
        .agg(F.sum("gto_amount").alias("total_gto_revenue"))
    )
    return _with_roi(costs, revenues, "funding_type", "total_gto_revenue")


def funding_monthly(facts: DataFrame) -> DataFrame:
    monthly_activity = aggregate_activity(
        drop_null_months(facts), "campaign_source", "month_start"
    )
    return monthly_activity.selectExpr(
        "campaign_source AS funding_type",
        "month_start",
        "redemptions",
        "txn_revenue",
        "points_issued",
    )


def outlet_month_sales(
    facts: DataFrame, rents: DataFrame, shop_col: str = "outlet_name"
) -> DataFrame:
    """Join each outlet-month that has redemptions to the sales and rent from its first rent statement."""
    active_months = facts.select(
        normalise_name(shop_col).alias("shop_name"), "month_start"
    )
    active_months = filter_without_pushdown(
        active_months.distinct(), "shop_name != '' AND month_start IS NOT NULL"
    )
    statements = first_per_key(
        rents.select(*SHOP_MONTH_KEYS, "row_no", "gto_amount", "gto_rent"),
        SHOP_MONTH_KEYS,
    )
    joined = active_months.join(
        statements.drop("row_no"), SHOP_MONTH_KEYS, "left"
    ).fillna(0.0)
    return joined.withColumnRenamed("shop_name", "outlet_name")
