"""Queries for the regression of spend on campaigns.

In every query, the `max_campaigns` most frequent campaigns each get their own coefficient and the rest are pooled.
Pass None to fit a coefficient for every campaign.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaign_model, campaigns
from tillwise.operators.campaign_model import (
    MAX_CAMPAIGNS,
    MODEL_COLUMNS,
    CampaignModel,
)
from tillwise.operators.model_checks import histogram
from tillwise.plans.campaign_reports import publish_regression_report, regression_report
from tillwise.queries import facts_in, resolve_output_folder, get_reusable_facts

OptionalLimit = int | None


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_reusable_facts(spark, data_dir, *MODEL_COLUMNS)


def campaign_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_campaigns: OptionalLimit = MAX_CAMPAIGNS,
) -> DataFrame:
    """Publish the effect of each top campaign on spend per receipt, with its statistical significance."""
    tables = publish_regression_report(
        _facts(spark, data_dir), resolve_output_folder(spark, out_dir), max_campaigns
    )
    return tables["coefficients"]


def campaign_regression_fit(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Return goodness-of-fit metrics, information criteria and a residual autocorrelation check."""
    return CampaignModel(_facts(spark, data_dir), max_campaigns).fit()


def campaign_regression_cv(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Run three-fold cross-validation and return each fact row with its out-of-fold prediction and errors."""
    return campaign_model.cross_validate(facts_in(spark, data_dir), max_campaigns)


def campaign_model_summary(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Summarise the regression in one row: fit metrics, held-out errors and a description of significant predictors."""
    return regression_report(_facts(spark, data_dir), max_campaigns)["model_summary"]


def campaign_residuals(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Return each fact row with its residual from the campaign's predicted spend."""
    return CampaignModel(_facts(spark, data_dir), max_campaigns).residuals()


def residual_histogram(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Compute a 15-bin histogram of the standardised residuals."""
    residuals = campaign_residuals(spark, data_dir, max_campaigns)
    return histogram(residuals, "std_resid").withColumnRenamed("n_rows", "n_facts")


def top_coefficients(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Return the top 20 campaigns by effect size, both overall and among significant campaigns."""
    return campaign_model.top_coefficients(
        CampaignModel(facts_in(spark, data_dir), max_campaigns).coefficients()
    )


def campaign_revenue_summary(
    spark: SparkSession,
    data_dir: str,
    max_campaigns: OptionalLimit = MAX_CAMPAIGNS,
    match: str = "equal",
) -> DataFrame:
    """Aggregate revenue by campaign and funding source, flagging campaigns that are significant in the regression.

    `match="substring"` also flags codes that contain, or are a substring of, a significant code.
    """
    model = CampaignModel(_facts(spark, data_dir), max_campaigns)
    return campaigns.build_revenue_summary(model.facts, model.coefficients(), match)


def flag_related_campaigns(
    spark: SparkSession, data_dir: str, max_campaigns: OptionalLimit = MAX_CAMPAIGNS
) -> DataFrame:
    """Match each campaign to significant codes by substring in either direction, e.g. to find campaign variants."""
    facts = get_reusable_facts(spark, data_dir, "voucher_code", "amount")
    return campaigns.find_related_campaigns(
        facts, CampaignModel(facts, max_campaigns).coefficients()
    )
