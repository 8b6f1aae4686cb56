"""Time series queries on member spend."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import decomposition, sketches, spend, trend
from tillwise.operators.series import SERIES_KEYS
from tillwise.plans.campaign_reports import publish_spend_report, spend_report
from tillwise.plans.fact_load import read_stored_member_series
from tillwise.queries import Folders, facts_in, resolve_output_folder
from tillwise.sources.storage import write_table


def _get_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.aggregate_monthly_spend(facts_in(spark, data_dir))


def time_series_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish trends, seasonality, forecasts, diagnostics and anomalies of monthly spend, and return the trends."""
    output_dir = resolve_output_folder(spark, out_dir)
    member_series = read_stored_member_series(
        spark, Folders.of(data_dir).cleaned or output_dir
    )
    return publish_spend_report(facts_in(spark, data_dir), output_dir, member_series)[
        "monthly_trends"
    ]


def amount_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend with one column per funding source."""
    return spend.amount_by_source(_get_monthly_spend(spark, data_dir))


def month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calendar-month effects on spend and their significance, relative to the baseline month."""
    return trend.month_effects(
        spend.build_overall_series(_get_monthly_spend(spark, data_dir)), SERIES_KEYS
    ).drop(*SERIES_KEYS)


def spend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run STL decomposition and seasonal adjustment on monthly spend, flagging anomalous months."""
    components = decomposition.decompose_stl(
        spend.build_overall_series(_get_monthly_spend(spark, data_dir)), SERIES_KEYS
    )
    return components.withColumn(
        "anomaly", decomposition.anomaly_direction(SERIES_KEYS)
    ).drop(*SERIES_KEYS)


def spend_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test monthly spend for stationarity and its forecast model's residuals for autocorrelation."""
    report = spend_report(facts_in(spark, data_dir))
    return (
        report["stationarity"]
        .join(report["autocorrelation"], [*SERIES_KEYS, "n_months"])
        .drop(*SERIES_KEYS)
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two years of spend with 80% intervals, overall and per funding source."""
    return spend.spend_forecast(
        spend.fit_spend_models(_get_monthly_spend(spark, data_dir))
    )


def approx_monthly_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write receipt sketches per outlet and month, and use them to estimate distinct receipts at each rollup level."""
    receipt_sketches = write_table(
        sketches.build_receipt_sketches(facts_in(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/receipt_sketches",
    )
    return sketches.estimate_distinct_receipts(receipt_sketches)
