"""Queries that rerun an analysis on filtered facts. They write to separate paths, so unfiltered results are kept."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import selection
from tillwise.operators.campaign_model import MAX_CAMPAIGNS
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.forecasts import CONFIDENCE_LEVEL
from tillwise.operators.selection import FactFilter
from tillwise.plans.campaign_reports import (
    regression_report,
    significance_report,
    spend_report,
    build_subset_report,
)
from tillwise.queries import facts_in, resolve_output_folder
from tillwise.sources.reports import publish

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Default filters for the queries below.
ANCHOR_STORE_PERKS = FactFilter(
    outlets=("Quorvale Market",), campaigns=("MEMBERPERK-10_min40", "JOINT-15_MIN300")
)
MALL_FUNDED_2024 = FactFilter(
    sources=("mall",), months=tuple(f"{month}-2024" for month in _MONTHS)
)
BRAND_FUNDED_EARLY_2025 = FactFilter(
    sources=("brand",), months=tuple(f"{month}-2025" for month in _MONTHS[:6])
)
ANCHOR_STORE_2024 = FactFilter(
    MALL_FUNDED_2024.sources, ANCHOR_STORE_PERKS.outlets, MALL_FUNDED_2024.months
)


def _publish_subset_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    fact_filter: FactFilter,
    report_fn,
    name: str,
) -> dict:
    report = build_subset_report(facts_in(spark, data_dir), fact_filter, report_fn)
    return publish(
        spark, report, f"{resolve_output_folder(spark, out_dir)}/selected_{name}"
    )


def filter_options(
    spark: SparkSession, data_dir: str, fact_filter: FactFilter = ANCHOR_STORE_2024
) -> DataFrame:
    """List the available sources, outlets and months, and the campaigns that match the current selection of those."""
    return selection.get_filter_options(facts_in(spark, data_dir), fact_filter)


def filtered_time_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fact_filter: FactFilter = ANCHOR_STORE_PERKS,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Publish the monthly spend report for the filtered facts and return its trends."""
    report_fn = partial(spend_report, level=level)
    return _publish_subset_report(
        spark, data_dir, out_dir, fact_filter, report_fn, "time_series"
    )["monthly_trends"]


def filtered_campaign_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fact_filter: FactFilter = MALL_FUNDED_2024,
    max_campaigns: int | None = MAX_CAMPAIGNS,
) -> DataFrame:
    """Publish the campaign regression refitted on the filtered facts and return its coefficients."""
    report_fn = partial(regression_report, max_campaigns=max_campaigns)
    return _publish_subset_report(
        spark, data_dir, out_dir, fact_filter, report_fn, "regression"
    )["coefficients"]


def filtered_campaign_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fact_filter: FactFilter = BRAND_FUNDED_EARLY_2025,
    largest_tested: int = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Publish t-tests, normality tests and ROI per campaign for the filtered facts, and return the ranked t-tests."""
    report_fn = partial(significance_report, largest_tested=largest_tested)
    return _publish_subset_report(
        spark, data_dir, out_dir, fact_filter, report_fn, "tests"
    )["t_tests"]
