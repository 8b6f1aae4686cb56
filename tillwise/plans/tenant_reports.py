"""Build and publish the tenant report for matched shops, and the rent models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillwise.operators import decomposition, loyalty, returns, tenants
from tillwise.operators.model_checks import MIN_OBSERVATIONS
from tillwise.operators.rent_lasso import fit_rent_lasso
from tillwise.operators.rent_regression import fit_rent_regression
from tillwise.operators.resolution import filter_matched_facts
from tillwise.operators.series import SERIES_KEYS, moving_average
from tillwise.operators.trend import fit_linear_trend
from tillwise.session import checkpoint
from tillwise.sources.reports import Report, publish, lazy_checkpoint, write_tables

log = logging.getLogger(__name__)

RESOLVED_SHOP_COLUMN = "final_gto_name"

# The report's main sections, keyed by the name of the query that computes the same metrics.
SECTION_BY_QUERY = {
    "tenant_insights_report": "monthly_return",
    "roi_summary": "return_summary",
    "shop_roi": "shop_return",
    "top_shops_by_points": "top_shops_by_points",
    "funding_summary": "funding_summary",
    "gto_mom": "sales_changes",
    "tenant_turnover": "tenant_turnover",
    "stayed_vs_exited": "stayed_vs_exited",
}


def build_tenant_report(
    matched_facts: DataFrame, rents: DataFrame, leases: DataFrame | None
) -> Report:
    """Build the ROI, funding, loyalty, tenant turnover and short-term forecast sections from facts with resolved shops."""
    activity = lazy_checkpoint(
        lambda: returns.aggregate_monthly_activity(matched_facts)
    )
    sales = lazy_checkpoint(lambda: tenants.aggregate_monthly_sales(rents))
    shop_activity = lazy_checkpoint(
        lambda: returns.aggregate_shop_activity(matched_facts)
    )
    shop_roi = lazy_checkpoint(lambda: returns.compute_shop_roi(shop_activity(), rents))

    def build_monthly_roi() -> DataFrame:
        return returns.compute_monthly_roi(activity(), sales())

    def build_series() -> DataFrame:
        return loyalty.sales_and_activity(activity(), sales())

    def build_lead_lag() -> DataFrame:
        redemptions = activity().selectExpr("month_start", "redemptions AS value")
        return loyalty.lead_lag(
            redemptions,
            sales().selectExpr("month_start", "total_gto_amount AS value"),
            keys=(),
        )

    sections = {
        "shop_return": shop_roi,
        "sales_changes": sales,
        "forecast": lambda: loyalty.short_forecast(build_series()),
        "funding_summary": lambda: returns.funding_summary(
            matched_facts, rents, RESOLVED_SHOP_COLUMN
        ),
        "funding_monthly": lambda: returns.funding_monthly(matched_facts),
        "monthly_return": build_monthly_roi,
        "return_summary": lambda: returns.summarise_roi(build_monthly_roi()),
        "activity_changes": lambda: loyalty.activity_changes(activity()),
        "loyalty_correlation": lambda: loyalty.correlations(activity(), sales()),
        "loyalty_regression": lambda: loyalty.sales_regression(activity(), sales()),
        "trends": lambda: fit_linear_trend(build_series(), SERIES_KEYS),
        "moving_averages": lambda: build_series().withColumn(
            "ma3", moving_average("value", SERIES_KEYS)
        ),
        "decomposition": lambda: decomposition.decompose_classical(
            build_series(), SERIES_KEYS
        ),
        "anomalies": lambda: decomposition.detect_anomalies(
            build_series(),
            SERIES_KEYS,
            decomposition.decompose_classical(build_series(), SERIES_KEYS),
        ),
        "lead_lag": build_lead_lag,
        "top_shops_by_points": lambda: returns.top_shops_by_points(shop_activity()),
        "top_shops_by_return": lambda: shop_roi().filter("position <= 10"),
    }
    if leases is not None:
        sections["tenant_turnover"] = lambda: tenants.compute_tenant_turnover(leases)
    if leases is not None and "lease_status" in leases.columns:
        sections["stayed_vs_exited"] = lambda: tenants.compare_retained_and_exited(
            rents, leases
        )
    return Report(sections)


def publish_tenant_report(
    facts: DataFrame,
    rents: DataFrame,
    leases: DataFrame | None,
    mapping: DataFrame | None,
    combined_dir: str,
) -> dict[str, DataFrame]:
    """Filter facts to matched shops, write them and the prepared rent statements, and publish the report on both."""
    spark = facts.sparkSession
    inputs = {
        "kept_facts": lambda: filter_matched_facts(facts, mapping),
        "rent_statements": lambda: rents,
    }
    matched_facts, rents = write_tables(spark, inputs, combined_dir).values()
    n_facts = facts.agg(count("*")).scalar()

    report = build_tenant_report(matched_facts, rents, leases)
    report.sections["outlet_month_sales"] = lambda: returns.outlet_month_sales(
        matched_facts, rents, RESOLVED_SHOP_COLUMN
    )
    report.sections["fact_counts"] = (
        lambda: matched_facts.groupBy()
        .count()
        .select(col("count").alias("kept"), (n_facts - col("count")).alias("unmatched"))
    )
    tables = publish(spark, report, f"{combined_dir}/insights", keep_empty=False)
    log.info(
        "facts kept: %d, excluded as unmatched: %d", *tables["fact_counts"].first()
    )
    return tables


def publish_rent_model(
    facts: DataFrame, rents: DataFrame, combined_dir: str
) -> DataFrame:
    """Fit the Lasso rent model and write its feature coefficients and fit statistics."""
    model = lazy_checkpoint(lambda: fit_rent_lasso(rents, facts))

    def build_fit_summary() -> DataFrame:
        return (
            model()
            .groupBy("alpha", "r_squared")
            .agg(
                expr("count(*) AS n_features"),
                expr("count_if(coef != 0) AS n_selected"),
            )
        )

    report = Report({"coefficients": model, "fit": build_fit_summary})
    return publish(facts.sparkSession, report, f"{combined_dir}/rent_model")[
        "coefficients"
    ]


def publish_rent_regression(
    facts: DataFrame, rents: DataFrame, combined_dir: str
) -> DataFrame:
    """Regress rent on all campaigns by least squares and write the coefficients, or the reason there are none."""
    model = checkpoint(fit_rent_regression(rents, facts))
    insufficient_data_message = (
        f"the model needs {MIN_OBSERVATIONS} dated rent statements"
    )
    report = Report(
        {"coefficients": lambda: model},
        insufficient_data_message if model.isEmpty() else None,
    )
    return publish(facts.sparkSession, report, f"{combined_dir}/rent_regression")[
        "coefficients"
    ]
