"""Load the fact table and the derived member sales tables into the cleaned folder."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillwise.errors import MissingInputError
from tillwise.functions.dates import format_month_label, with_month_and_year
from tillwise.operators import member_sales, spend
from tillwise.operators.facts import (
    OUTCOMES,
    SOURCES,
    campaign_facts,
    classify_redemption_pairs,
    union_sources,
)
from tillwise.operators.skew import with_row_id
from tillwise.session import checkpoint, run_concurrently
from tillwise.sources.formats import write_csv
from tillwise.sources.inbox import InboxRules
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import (
    BRAND_REDEMPTIONS,
    CAMPAIGN_FACT,
    GTO_SALES,
    MALL_REDEMPTIONS,
    MEMBER_TRANSACTIONS,
)
from tillwise.sources.storage import is_complete, read_table, retire, write_table
from tillwise.sources.workbooks import SHEET_LAYOUTS, WorkbookLoader

log = logging.getLogger(__name__)

FACT_TABLE = "campaign_fact"
MEMBER_SPLIT_TABLE = "member_split"
MEMBER_FORECAST_TABLE = "member_forecast"


@dataclass(frozen=True)
class LoadInputs:
    """Inputs to the fact load: unioned redemptions, plus optional transactions and prepared sales reports."""

    redemptions: DataFrame
    transactions: DataFrame | None
    sales: DataFrame | None


def read_raw_redemptions(raw_tables: RawTables) -> DataFrame:
    tables = raw_tables.several(MALL_REDEMPTIONS, BRAND_REDEMPTIONS)
    return union_sources(
        *(None if table is None else with_row_id(table) for table in tables)
    )


def build_facts_from_raw(raw_tables: RawTables) -> DataFrame:
    """Build the facts lazily from the raw tables, for analyses that do not need a persisted copy."""
    *_, transactions = raw_tables.several(
        MALL_REDEMPTIONS, BRAND_REDEMPTIONS, MEMBER_TRANSACTIONS
    )
    return campaign_facts(read_raw_redemptions(raw_tables), transactions)


def read_raw_sales(raw_tables: RawTables) -> DataFrame | None:
    sales_reports = raw_tables.optional(GTO_SALES)
    return None if sales_reports is None else member_sales.prepare_sales(sales_reports)


def read_table_inputs(raw_tables: RawTables) -> LoadInputs:
    return LoadInputs(
        read_raw_redemptions(raw_tables),
        raw_tables.optional(MEMBER_TRANSACTIONS),
        read_raw_sales(raw_tables),
    )


def _write_file_ledger(loader: WorkbookLoader, cleaned_dir: str) -> set[str]:
    """Write each workbook's load status to the ledger and return the roles that have at least one file."""
    ledger = write_table(loader.ledger(), f"{cleaned_dir}/workbook_ledger")
    status_counts = ledger.groupBy("role", "status").count().collect()
    for role, status, n_files in status_counts:
        log.log(
            logging.INFO if status == "loaded" else logging.WARNING,
            "%s workbooks %s: %d",
            role,
            status,
            n_files,
        )
    return {row.role for row in status_counts}


def read_workbook_inputs(
    files: DataFrame,
    cleaned_dir: str,
    roles: Sequence[str] = tuple(SHEET_LAYOUTS),
    rules: InboxRules = InboxRules(),
) -> LoadInputs:
    """Read the load inputs from a workbook inbox. Unusable files are recorded in the ledger and skipped."""
    loader = WorkbookLoader(files, {role: SHEET_LAYOUTS[role] for role in roles}, rules)
    found_roles = _write_file_ledger(loader, cleaned_dir)
    if found_roles.isdisjoint(SOURCES):
        raise MissingInputError("the inbox holds no redemption workbook")
    return LoadInputs(
        union_sources(
            *(
                loader.redemptions(source) if source in found_roles else None
                for source in SOURCES
            )
        ),
        loader.transactions() if "transactions" in found_roles else None,
        (
            member_sales.filter_valid_sales(loader.sales())
            if "gto" in found_roles
            else None
        ),
    )


def read_workbook_sales(
    files: DataFrame,
    cleaned_dir: str,
    header_row: int = SHEET_LAYOUTS["gto"].header_row,
) -> DataFrame:
    """Read the valid sales reports from a workbook inbox."""
    loader = WorkbookLoader(
        files, {"gto": replace(SHEET_LAYOUTS["gto"], header_row=header_row)}
    )
    _write_file_ledger(loader, cleaned_dir)
    return member_sales.filter_valid_sales(loader.sales())


def write_facts(facts: DataFrame, cleaned_dir: str) -> DataFrame:
    """Overwrite the fact table, partitioned by month so that month filters benefit from partition pruning."""
    return write_table(
        _rebalance_by_month(facts),
        f"{cleaned_dir}/{FACT_TABLE}",
        partition_by="month_year",
    ).select(*facts.columns)


def _rebalance_by_month(facts: DataFrame) -> DataFrame:
    return with_month_and_year(facts, "month_start").hint("rebalance", "month_year")


def read_stored_facts(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    stored_facts = read_table(spark, f"{cleaned_dir}/{FACT_TABLE}")
    return replace(CAMPAIGN_FACT, optional=tuple(CAMPAIGN_FACT.columns)).conform(
        stored_facts
    )


def load_facts(
    redemptions: DataFrame, transactions: DataFrame | None, cleaned_dir: str
) -> DataFrame:
    """Write the fact table, its CSV export and a report of rows dropped per rule, all from a single join.

    Rows are counted and filtered in the stage that writes the facts. Spark records that stage's metrics once per
    partition, whereas an upstream stage would double-count if it were recomputed after an executor loss.
    """
    spark = redemptions.sparkSession
    observation = Observation()
    pairs = classify_redemption_pairs(redemptions, transactions)
    observed = _rebalance_by_month(pairs).observe(
        observation, *(expr(f"count_if(outcome = '{o}') AS {o}") for o in OUTCOMES)
    )
    facts = observed.filter("outcome = 'fact'").drop("outcome")
    stored_facts, rows_read = run_concurrently(
        spark,
        lambda: write_table(
            facts, f"{cleaned_dir}/{FACT_TABLE}", partition_by="month_year"
        ),
        redemptions.count,
    )
    outcome_counts = {
        f"{outcome}_rows": n_rows for outcome, n_rows in observation.get.items()
    }
    report = {
        "rows_read": rows_read,
        "blank_rows": outcome_counts.pop("blank_rows"),
        "joined_rows": sum(outcome_counts.values()),
    }
    log.info("fact load: %s", report := report | outcome_counts)
    report_df = spark.range(1, numPartitions=1).selectExpr(
        *(f"{n}L AS {name}" for name, n in report.items())
    )
    run_concurrently(
        spark,
        lambda: write_csv(stored_facts, f"{cleaned_dir}/{FACT_TABLE}.csv"),
        lambda: write_table(report_df, f"{cleaned_dir}/load_report"),
    )
    return stored_facts.select(*pairs.drop("outcome").columns)


def write_member_split(
    facts: DataFrame, sales: DataFrame | None, cleaned_dir: str
) -> DataFrame | None:
    """Write the monthly split table, plus one CSV each for member and non-member sales.

    If there are no sales reports, write nothing and retire any member outputs left by a previous run.
    """
    if sales is None:
        log.warning(
            "there are no sales reports, so member and non-member sales are not written"
        )
        csv_names = (
            f"{column}{suffix}.csv"
            for column in spend.MEMBER_SERIES.values()
            for suffix in ("", "_forecast")
        )
        for name in (MEMBER_SPLIT_TABLE, MEMBER_FORECAST_TABLE, *csv_names):
            retire(facts.sparkSession, f"{cleaned_dir}/{name}")
        return None
    split = write_table(
        member_sales.compute_monthly_split(facts, sales),
        f"{cleaned_dir}/{MEMBER_SPLIT_TABLE}",
    )
    _write_monthly_csvs(
        {
            column: split.select("month_start", "month_year", column)
            for column in spend.MEMBER_SERIES.values()
        },
        cleaned_dir,
    )
    return split


def write_member_forecast(split: DataFrame, cleaned_dir: str) -> DataFrame:
    """Write the member and non-member forecasts as CSVs, plus a table combining them with the actuals."""
    forecast = checkpoint(spend.forecast_member_sales(split))
    csv_columns = (
        "month_start",
        format_month_label("month_start").alias("month_year"),
        "forecast",
        "method",
    )
    series = spend.MEMBER_SERIES.items()
    _write_monthly_csvs(
        {
            f"{column}_forecast": forecast.filter(f"series = '{name}'").select(
                *csv_columns
            )
            for name, column in series
        },
        cleaned_dir,
    )
    return write_table(
        spend.combine_actuals_and_forecasts(split, forecast),
        f"{cleaned_dir}/{MEMBER_FORECAST_TABLE}",
    )


def _write_monthly_csvs(monthly_tables: dict[str, DataFrame], cleaned_dir: str) -> None:
    """Write each table (one row per month) to a single CSV file, sorted by month."""
    write_tasks = [
        partial(
            write_csv,
            table.coalesce(1).sortWithinPartitions("month_start"),
            f"{cleaned_dir}/{name}.csv",
        )
        for name, table in monthly_tables.items()
    ]
    run_concurrently(next(iter(monthly_tables.values())).sparkSession, *write_tasks)


def read_stored_member_series(
    spark: SparkSession, cleaned_dir: str
) -> DataFrame | None:
    path = f"{cleaned_dir}/{MEMBER_FORECAST_TABLE}"
    return read_table(spark, path) if is_complete(spark, path) else None
