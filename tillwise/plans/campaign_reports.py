"""Reports on the fact table: spend time series, campaign regression, and significance tests with ROI."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from tillwise.errors import MissingColumnsError
from tillwise.functions.numbers import round_for_display
from tillwise.operators import (
    campaign_model,
    campaign_tests,
    campaigns,
    decomposition,
    diagnostics,
    forecasts,
    spend,
    trend,
)
from tillwise.operators.campaign_model import MAX_CAMPAIGNS
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.model_checks import MIN_OBSERVATIONS, compute_cv_errors
from tillwise.operators.ordering import top_k_rows, with_position
from tillwise.operators.selection import FactFilter
from tillwise.operators.series import MIN_MONTHS, SERIES_KEYS
from tillwise.session import checkpoint, stage
from tillwise.sources.reports import Report, publish, lazy_checkpoint
from tillwise.sources.schemas import require_columns

log = logging.getLogger(__name__)

TablesByName = dict[str, DataFrame]


def spend_report(
    facts: DataFrame,
    level: float = forecasts.CONFIDENCE_LEVEL,
    horizon: int = forecasts.HORIZON,
) -> Report:
    """Report the trend, seasonality, forecasts, diagnostics and anomalies of monthly spend. Scans the facts once."""
    require_columns(facts, ("amount", "month_start"), "the fact table")
    monthly = checkpoint(spend.aggregate_monthly_spend(facts))
    series = spend.build_overall_series(monthly)
    models = lazy_checkpoint(lambda: spend.fit_spend_models(monthly))
    components = lazy_checkpoint(
        lambda: decomposition.decompose_stl(series, SERIES_KEYS)
    )

    def build_autocorrelation_section() -> DataFrame:
        residuals = forecasts.with_residuals(series, models(), SERIES_KEYS)
        return diagnostics.run_autocorrelation_tests(
            trend.with_month_means(residuals, SERIES_KEYS), SERIES_KEYS
        )

    sections = {
        "models": lambda: models().drop("residuals", "support"),
        "decomposition": components,
        "forecasts": lambda: spend.spend_forecast(models(), horizon, level),
        "autocorrelation": build_autocorrelation_section,
        "anomalies": lambda: decomposition.detect_anomalies(
            series, SERIES_KEYS, components()
        ),
        "monthly_trends": lambda: spend.monthly_trends(monthly),
        "month_effects": lambda: top_k_rows(
            trend.month_effects(series, SERIES_KEYS).drop(*SERIES_KEYS),
            12,
            desc("coef"),
            "month_no",
        ),
        "stationarity": lambda: diagnostics.run_adf_test(series, SERIES_KEYS),
        "amount_by_source": lambda: spend.amount_by_source(monthly),
    }
    n_months = monthly.count()
    insufficient_data_msg = f"only {n_months} months of data; {MIN_MONTHS} are needed"
    return Report(sections, insufficient_data_msg if n_months < MIN_MONTHS else None)


def regression_report(
    facts: DataFrame, max_campaigns: int | None = MAX_CAMPAIGNS
) -> Report:
    """Report the campaign regression with its fit statistics, cross-validation, residuals and revenue per campaign."""
    try:
        require_columns(facts, campaign_model.MODEL_COLUMNS, "the fact table")
    except MissingColumnsError as error:
        return Report(error=str(error))
    model = campaign_model.CampaignModel(facts, max_campaigns)
    coefficients = lazy_checkpoint(model.coefficients)
    fit_stats = lazy_checkpoint(model.fit)
    cv_errors = lazy_checkpoint(
        lambda: compute_cv_errors(
            model.held_out_predictions(campaign_model.stage_cv_folds(facts)), "amount"
        )
    )
    sections = {
        "cross_validation": cv_errors,
        "fit": fit_stats,
        "coefficients": coefficients,
        "residuals": model.residuals,
        "pooling": model.pooling,
        "campaign_summary": lambda: campaigns.build_revenue_summary(
            facts, coefficients()
        ),
        "model_summary": lambda: campaign_model.build_model_summary(
            fit_stats(), cv_errors(), coefficients()
        ),
    }
    insufficient_data_msg = f"the model needs {MIN_OBSERVATIONS} facts with an amount"
    return Report(
        sections, insufficient_data_msg if model.n_obs < MIN_OBSERVATIONS else None
    )


def significance_report(
    facts: DataFrame, largest_tested: int | None = MAX_NORMALITY_TEST_SIZE
) -> Report:
    """Report summary metrics and each campaign's t-test, normality test and ROI.

    All sections share one aggregation. Only the amounts of small campaigns need a second scan of the facts.
    """
    profile = stage(
        campaigns.build_spend_profile(
            facts, campaigns.BY_VOUCHER, campaigns.BY_CODE, campaigns.OVERALL
        )
    )
    moments = campaign_tests.extract_campaign_moments(profile)
    t_tests = lazy_checkpoint(lambda: campaign_tests.t_tests(moments))
    normality = lazy_checkpoint(
        lambda: campaign_tests.run_normality_tests(moments, facts, largest_tested)
    )
    roi = lazy_checkpoint(
        lambda: campaigns.campaign_roi(campaigns.extract_voucher_totals(profile))
    )
    return Report(
        {
            "t_tests": lambda: campaign_tests.build_ranked_report(
                t_tests(), normality(), roi()
            ),
            "normality": lambda: with_position(normality(), desc("n"), "voucher_code"),
            "roi": lambda: with_position(
                roi(),
                coalesce(round_for_display("roi"), lit(0.0)).desc(),
                "voucher_code",
            ),
            "summary": lambda: campaigns.overall_summary(profile),
            "verdicts": lambda: campaign_tests.count_verdicts(
                t_tests(), normality(), name_reliable=False
            ),
        }
    )


def build_subset_report(
    facts: DataFrame,
    fact_filter: FactFilter,
    build_report: Callable[[DataFrame], Report],
) -> Report:
    """Build a report on the filtered facts. Baselines such as the overall mean are computed from the subset."""
    subset = stage(fact_filter.apply(facts))
    report = build_report(subset)
    if subset.isEmpty():
        report.error = "no fact passes the selected filters"
    return report


def publish_spend_report(
    facts: DataFrame, combined_dir: str, member_series: DataFrame | None = None
) -> TablesByName:
    report = spend_report(facts)
    if member_series is not None:
        report.sections["member_sales"] = lambda: member_series
    return publish(facts.sparkSession, report, f"{combined_dir}/time_series")


def publish_regression_report(
    facts: DataFrame, combined_dir: str, max_campaigns: int | None = MAX_CAMPAIGNS
) -> TablesByName:
    return publish(
        facts.sparkSession,
        regression_report(facts, max_campaigns),
        f"{combined_dir}/regression",
    )


def publish_significance_report(
    facts: DataFrame,
    combined_dir: str,
    largest_tested: int | None = MAX_NORMALITY_TEST_SIZE,
) -> TablesByName:
    tables = publish(
        facts.sparkSession,
        significance_report(facts, largest_tested),
        f"{combined_dir}/tests",
    )
    verdict_counts = {
        row.verdict: row.n_campaigns for row in tables["verdicts"].collect()
    }
    log.info(
        "campaigns significantly above mean spend: %(significant_above)d, below: %(significant_below)d",
        verdict_counts,
    )
    return tables
