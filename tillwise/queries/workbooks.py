"""Queries over the inbox: the `workbook_files` table in `data_dir` if present, otherwise the files under it."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.campaign_model import MAX_CAMPAIGNS
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.facts import SOURCES, campaign_facts
from tillwise.plans import fact_load
from tillwise.plans.runs import CampaignRun
from tillwise.queries import resolve_output_folder
from tillwise.sources import inbox, workbooks
from tillwise.sources.inbox import InboxRules
from tillwise.sources.raw import RawTables
from tillwise.sources.reports import unpivot_section
from tillwise.sources.storage import write_table

log = logging.getLogger(__name__)

# Sections included in `workbook_campaign_report`, each mapped to its row key column.
SUMMARY_SECTION_KEYS = {
    "member_sales_split": "month_start",
    "time_series_report": "month_start",
    "month_effects": "month_no",
    "amount_by_source": "month_start",
    "campaign_regression": "feature",
    "overall_summary": None,
    "campaign_test_report": "voucher_code",
    "campaign_normality": "voucher_code",
    "campaign_roi": "voucher_code",
}


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).inbox("*")


def discover_input_files(
    spark: SparkSession, data_dir: str, rules: InboxRules = InboxRules()
) -> DataFrame:
    """List the input files and classify each by the role keywords in its name."""
    return inbox.build_file_manifest(_files(spark, data_dir), rules)


def read_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: str = "Sheet1",
) -> DataFrame:
    """Return the typed cells of each workbook's named sheet, falling back to its first sheet.

    Unreadable files are written to `unreadable_files` with the reason.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    files = _files(spark, data_dir).filter(InboxRules().is_workbook())
    rows = write_table(
        workbooks.read_sheet_rows(files, sheet), f"{output_folder}/sheet_rows"
    )
    if n_unreadable := write_table(
        workbooks.get_unreadable_files(rows), f"{output_folder}/unreadable_files"
    ).count():
        log.warning(
            "%d workbooks are unreadable; see %s/unreadable_files",
            n_unreadable,
            output_folder,
        )
    return workbooks.explode_cells(rows)


def load_workbook_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table from redemption and transaction workbooks.

    Each returned fact includes the source file and row of its redemption.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    inputs = fact_load.read_workbook_inputs(
        _files(spark, data_dir), output_folder, (*SOURCES, "transactions")
    )
    facts = fact_load.write_facts(
        campaign_facts(inputs.redemptions, inputs.transactions), output_folder
    )
    fact_columns = facts.drop(
        "file_path", "sheet_row", "sr_no", "month_year", "points_earned"
    ).columns
    return facts.select("file_path", "sheet_row", *fact_columns)


def load_gto_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, header_row: int = 7
) -> DataFrame:
    """Load shop, month and amount from tenant sales workbooks, whose header row follows a title block."""
    return fact_load.read_workbook_sales(
        _files(spark, data_dir), resolve_output_folder(spark, out_dir), header_row
    )


def workbook_campaign_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_campaigns: int | None = MAX_CAMPAIGNS,
    largest_tested: int | None = MAX_NORMALITY_TEST_SIZE,
) -> DataFrame:
    """Publish the member split and the three campaign analyses from workbooks only, and return the key metrics."""
    output_folder = resolve_output_folder(spark, out_dir)
    limits = {"max_campaigns": max_campaigns, "largest_tested": largest_tested}
    run = CampaignRun(
        spark,
        data_dir,
        f"{output_folder}/cleaned",
        f"{output_folder}/combined",
        workbooks_only=True,
        **limits,
    )
    # `position` is a metric only in the test report, where it is the rank. Elsewhere it is just the display order.
    sections = {
        name: df if name == "campaign_test_report" else df.drop("position")
        for outputs in run.publish().values()
        for name, df in outputs.items()
    }
    unpivoted_dfs = (
        unpivot_section(name, sections[name], key)
        for name, key in SUMMARY_SECTION_KEYS.items()
        if name in sections
    )
    return reduce(DataFrame.union, unpivoted_dfs)
