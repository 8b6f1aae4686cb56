"""Queries that split tenants' reported sales into member and non-member sales."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import member_sales
from tillwise.plans import fact_load
from tillwise.queries import facts_in, get_shop_mapping, resolve_output_folder
from tillwise.session import checkpoint
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import GTO_SALES


def prepare_gto_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tenants' manually entered sales reports into rows of shop, month and amount."""
    return member_sales.prepare_sales(RawTables(spark, data_dir).required(GTO_SALES))


def shop_month_member_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member and non-member sales per shop and month."""
    reported_sales = member_sales.aggregate_reported_sales(
        prepare_gto_sales(spark, data_dir)
    )
    return member_sales.split_by_shop(
        reported_sales, member_sales.aggregate_member_spend(facts_in(spark, data_dir))
    )


def member_sales_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish member and non-member sales per month. The result is empty if there are no sales reports."""
    raw = RawTables(spark, data_dir)
    facts = facts_in(spark, data_dir)
    monthly_split = fact_load.write_member_split(
        facts, fact_load.read_raw_sales(raw), resolve_output_folder(spark, out_dir)
    )
    if monthly_split is None:
        return member_sales.compute_monthly_split(
            facts, member_sales.prepare_sales(spark.createDataFrame([], GTO_SALES.ddl))
        )
    return monthly_split


def member_sales_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish two-year member and non-member sales forecasts, and return them appended to the actuals."""
    monthly_split = member_sales.compute_monthly_split(
        facts_in(spark, data_dir), prepare_gto_sales(spark, data_dir)
    )
    return fact_load.write_member_forecast(
        checkpoint(monthly_split), resolve_output_folder(spark, out_dir)
    )


def resolved_member_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly split with resolved shop names, showing the member spend that exact name matching misses."""
    sales = prepare_gto_sales(spark, data_dir)
    return member_sales.compute_resolved_split(
        facts_in(spark, data_dir), sales, get_shop_mapping(spark, data_dir)
    )
