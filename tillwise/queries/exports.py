"""Queries over the archive of yearly exports.

`header_rows` overrides the zero-based header row index for the given GTO datasets. `date_witnesses` is the number
of leading values sampled to infer a column's date order; None uses all values.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from tillwise.operators.cleaning import CleaningRules
from tillwise.operators.resolution import SHOP_COLUMNS
from tillwise.plans import export_facts, export_load
from tillwise.plans.runs import CorrectedExportRun, ExportRun
from tillwise.plans.shop_mapping import TILL_TABLES, MappingStore, get_all_outlets
from tillwise.queries import Folders, resolve_output_folder
from tillwise.session import run_concurrently
from tillwise.sources.datasets import CAMPAIGN_TABLE, ConformedExports
from tillwise.sources.exports import DATE_ORDER_WITNESSES, ExportArchive, catalogue
from tillwise.sources.outlet_lists import OutletLists
from tillwise.sources.raw import RawTables
from tillwise.sources.reports import unpivot_section
from tillwise.sources.schema_maps import load_schema_maps
from tillwise.sources.schemas import EXPORT_ROWS, REDEMPTION_HEADERS
from tillwise.sources.storage import write_table

HeaderRows = Mapping[str, int] | None

# Report sections returned by `export_tenant_report`, mapped to their key columns.
SUMMARY_SECTION_KEYS = {
    "tenant_insights_report": "month_start",
    "roi_summary": None,
    "shop_roi": "shop_name",
    "funding_summary": "funding_type",
    "gto_mom": "month_start",
    "tenant_turnover": "trade_type",
    "stayed_vs_exited": "tenant_group",
}


def _open_export_archive(
    spark: SparkSession, data_dir: str, *archive_args
) -> ExportArchive:
    return export_load.open_archive(RawTables(spark, data_dir), *archive_args)


def _conform_exports(archive: ExportArchive, data_dir: str) -> ConformedExports:
    return ConformedExports(
        archive, load_schema_maps(archive.rows.sparkSession, str(data_dir))
    )


def classify_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export with the dataset and year parsed from its file name."""
    return catalogue(_open_export_archive(spark, data_dir).rows)


def detect_header_rows(
    spark: SparkSession, data_dir: str, header_rows: HeaderRows = None
) -> DataFrame:
    """Detect each export's header row, skipping title rows, and report the table dimensions."""
    return _open_export_archive(spark, data_dir, header_rows).header_summary()


def export_column_profile(
    spark: SparkSession, data_dir: str, header_rows: HeaderRows = None
) -> DataFrame:
    """Report which columns of each export are renamed, dropped as empty or added as missing."""
    return _open_export_archive(spark, data_dir, header_rows).column_profile(
        load_schema_maps(spark, str(data_dir))
    )


def infer_export_dates(
    spark: SparkSession,
    data_dir: str,
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Parse date cells, inferring day-first or month-first order from each column's leading values."""
    return _open_export_archive(spark, data_dir, header_rows, date_witnesses).dates()


def convert_campaign_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert wide-format campaign exports to the standard seven-column schema."""
    return export_load.convert_exports(
        _open_export_archive(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def load_yearly_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Write one conformed and cleaned table per dataset, and return the campaign table."""
    exports = _conform_exports(
        _open_export_archive(spark, data_dir, header_rows, date_witnesses), data_dir
    )
    tables = export_load.load_exports(
        exports, resolve_output_folder(spark, out_dir), rules
    )
    *detail_cols, receipt_col = REDEMPTION_HEADERS
    return tables[CAMPAIGN_TABLE].select(
        "file_path",
        "sheet_row",
        "campaign_source",
        *detail_cols,
        "month_year",
        receipt_col,
    )


def export_rent_statements(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = CleaningRules(),
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Return the rent statements from all yearly exports as one conformed and cleaned table."""
    exports = _conform_exports(
        _open_export_archive(spark, data_dir, header_rows, date_witnesses), data_dir
    )
    return exports.table("gto_monthly_rent", rules).drop("unmapped", "month", "year")


def resolve_export_outlets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Rewrite the exported campaign table, enriched with each outlet's shop, owner and lease."""
    raw = RawTables(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    exports = _conform_exports(
        export_load.open_archive(raw, date_witnesses=date_witnesses), data_dir
    )
    write_table(exports.table(CAMPAIGN_TABLE), f"{output_dir}/{CAMPAIGN_TABLE}")
    campaigns = export_load.resolve_export_outlets(raw, output_dir)
    shop_cols = (column for column in SHOP_COLUMNS if column in campaigns.columns)
    return campaigns.select(
        "file_path",
        "sheet_row",
        lower("outlet_name").alias("campaign_name"),
        *shop_cols,
    )


def load_outlet_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lookup table from brands to shops, owners and leases, built from archive and inbox files."""
    raw = RawTables(spark, data_dir)
    outlet_lists = OutletLists(raw.optional(EXPORT_ROWS), raw.inbox())
    return export_facts.load_outlet_codes(
        outlet_lists, resolve_output_folder(spark, out_dir)
    ).drop("row_no")


def load_combined_outlets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the outlet names from the combined redemption and transaction workbooks for shop resolution."""
    return export_facts.load_combined_outlets(
        RawTables(spark, data_dir).inbox(), resolve_output_folder(spark, out_dir)
    )


def _load_known_outlets(till_tables: RawTables, cleaned_dir: str) -> DataFrame:
    if till_tables.present(*TILL_TABLES):
        return get_all_outlets(till_tables)
    return export_facts.load_combined_outlets(till_tables.inbox(), cleaned_dir)


def export_campaign_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    till_dir: str | None = None,
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Write the exported campaign rows joined to their exported transactions and resolved shops.

    Known outlet names come from the till tables in `till_dir`, falling back to its combined workbooks. Confirmed
    matches in a stored mapping are preserved.
    """
    archive = _open_export_archive(spark, data_dir, header_rows, date_witnesses)
    output_dir = resolve_output_folder(spark, out_dir)
    tables, outlet_codes = run_concurrently(
        spark,
        lambda: export_load.load_exports(
            _conform_exports(archive, data_dir), output_dir
        ),
        lambda: export_facts.load_outlet_codes(
            OutletLists(archive.rows, None), output_dir
        ),
    )
    mapping_dir = Folders.of(data_dir).mapping
    confirmed_matches = (
        MappingStore(spark, mapping_dir).confirmations.read() if mapping_dir else None
    )
    known_outlets = (
        _load_known_outlets(RawTables(spark, till_dir), output_dir)
        if till_dir
        else None
    )
    return export_facts.load_export_facts(
        tables, outlet_codes, output_dir, confirmed_matches, known_outlets
    )


def export_tenant_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schemas: str | None = None,
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Publish the tenant report and rent model using only the yearly exports, and return the key metrics.

    `schemas` is the path to the schema workbook or schema map directory. It defaults to `data_dir`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    paths = (
        data_dir,
        f"{output_dir}/cleaned",
        f"{output_dir}/combined",
        schemas or data_dir,
    )
    run = ExportRun(
        spark, *paths, header_rows=header_rows, date_witnesses=date_witnesses
    )
    with run.committing():
        run.load()
        sections, _ = run_concurrently(spark, run.insights, run.rent_model)
    unpivoted_dfs = (
        unpivot_section(name, sections[name], key)
        for name, key in SUMMARY_SECTION_KEYS.items()
        if name in sections
    )
    return reduce(DataFrame.union, unpivoted_dfs)


def correct_export_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schemas: str | None = None,
    header_rows: HeaderRows = None,
    date_witnesses: int | None = DATE_ORDER_WITNESSES,
) -> DataFrame:
    """Publish the exports' tenant report with manual matches applied, and return each outlet's shop before and after.

    The corrected mapping is persisted, so later runs on the same directories keep its confirmed matches.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    mapping_dir = Folders.of(data_dir).mapping or f"{output_dir}/mapping"
    paths = (
        data_dir,
        f"{output_dir}/cleaned",
        f"{output_dir}/combined",
        schemas or data_dir,
        mapping_dir,
    )
    run = CorrectedExportRun(
        spark, *paths, header_rows=header_rows, date_witnesses=date_witnesses
    )
    with run.committing():
        run.load()
        sections, _ = run_concurrently(spark, run.insights, run.rent_model)
        return run.changes(sections["shop_roi"])
