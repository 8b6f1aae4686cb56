"""Queries for campaign revenue, ROI and statistical significance.

Campaigns with more than `largest_tested` fact rows skip the normality test and are assumed to be normally
distributed. Pass `largest_tested=None` to remove the limit.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaign_tests, campaigns
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.shapiro import MAX_CALIBRATED_N
from tillwise.plans.campaign_reports import publish_significance_report
from tillwise.queries import facts_in, resolve_output_folder, get_reusable_facts
from tillwise.session import run_concurrently
from tillwise.sources.formats import read_json, write_json

OptionalLimit = int | None

RESULT_RECORD_SCHEMA = """
    voucher_code string,
    ttest struct<n: bigint, campaign_mean: double, t_stat: double, p_value: double, significant: boolean>,
    roi struct<voucher_value: double, roi: double, roi_label: string>"""
TEST_INPUT_COLUMNS = ("voucher_code", "campaign_source", "voucher_value", "amount")


def _run_t_tests_and_normality(
    spark: SparkSession, data_dir: str, largest_tested: OptionalLimit
) -> tuple[DataFrame, DataFrame]:
    facts = get_reusable_facts(
        spark, data_dir, "voucher_code", "campaign_source", "amount"
    )
    moments = campaign_tests.compute_campaign_moments(facts)
    return campaign_tests.t_tests(moments), campaign_tests.run_normality_tests(
        moments, facts, largest_tested
    )


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics: the mean and spread of spend, and the fact and campaign counts."""
    profile = campaigns.build_spend_profile(
        facts_in(spark, data_dir), campaigns.BY_CODE, campaigns.OVERALL
    )
    return campaigns.overall_summary(profile)


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's ROI: mean spend per unit of typical voucher value."""
    return campaigns.campaign_roi(
        campaigns.compute_voucher_totals(facts_in(spark, data_dir))
    )


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by ROI and the top ten by revenue."""
    return campaigns.top_campaigns(
        campaigns.compute_voucher_totals(facts_in(spark, data_dir))
    )


def campaign_test_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    largest_tested: OptionalLimit = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Publish each campaign's t-test against overall mean spend, along with its normality result and ROI."""
    facts = get_reusable_facts(spark, data_dir, *TEST_INPUT_COLUMNS)
    return publish_significance_report(
        facts, resolve_output_folder(spark, out_dir), largest_tested
    )["t_tests"]


def campaign_normality(
    spark: SparkSession,
    data_dir: str,
    largest_tested: OptionalLimit = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Test whether each campaign's spend can be treated as normally distributed."""
    _, normality = _run_t_tests_and_normality(spark, data_dir, largest_tested)
    return normality


def campaign_normality_at_any_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each campaign's spend for normality with no sample size limit. `p_from` names the test used for the p-value."""
    test_name_expr = f"CASE WHEN n > {MAX_CALIBRATED_N} THEN 'jarque_bera' WHEN n >= 3 THEN 'shapiro_wilk' END AS p_from"
    return campaign_normality(spark, data_dir, largest_tested=None).selectExpr(
        "*", test_name_expr
    )


def reliable_campaigns(
    spark: SparkSession,
    data_dir: str,
    largest_tested: OptionalLimit = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Return campaigns whose spend differs significantly from the overall mean and passes the normality check."""
    return campaign_tests.filter_reliable_campaigns(
        *_run_t_tests_and_normality(spark, data_dir, largest_tested)
    )


def verdict_counts(
    spark: SparkSession,
    data_dir: str,
    largest_tested: OptionalLimit = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Count campaigns per verdict and list the names of the reliable ones."""
    return campaign_tests.count_verdicts(
        *_run_t_tests_and_normality(spark, data_dir, largest_tested)
    )


def results_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each campaign's t-test and ROI as a nested JSON record, then read them back as a dashboard would."""
    facts = get_reusable_facts(spark, data_dir, *TEST_INPUT_COLUMNS)
    t_tests, roi = run_concurrently(
        spark,
        lambda: campaign_tests.t_tests(campaign_tests.compute_campaign_moments(facts)),
        lambda: campaigns.campaign_roi(campaigns.compute_voucher_totals(facts)),
    )
    records = t_tests.join(roi, "voucher_code").selectExpr(
        "voucher_code",
        "struct(n, campaign_mean, t_stat, p_value, significant) AS ttest",
        "struct(voucher_value, roi, roi_label) AS roi",
    )
    path = f"{resolve_output_folder(spark, out_dir)}/campaign_results.json"
    write_json(records, path, decimals=4)
    return read_json(spark, path, RESULT_RECORD_SCHEMA).select(
        "voucher_code", "ttest.*", "roi.*"
    )
