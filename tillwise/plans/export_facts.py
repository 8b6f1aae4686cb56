"""Build facts, rent statements and leases using only the cleaned yearly exports."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, trunc

from tillwise.functions.numbers import total
from tillwise.functions.text import normalise_name
from tillwise.operators import resolution
from tillwise.operators.ordering import with_position
from tillwise.operators.skew import skew_join
from tillwise.operators.tenants import prepare_rents
from tillwise.session import run_concurrently, stage
from tillwise.sources.combined_outlets import CombinedOutlets
from tillwise.sources.datasets import CAMPAIGN_TABLE, REPORTING_MONTH
from tillwise.sources.exports import FILE_YEAR, FIXED_HEADER_ROWS
from tillwise.sources.outlet_lists import OutletLists
from tillwise.sources.reports import write_tables
from tillwise.sources.schemas import GTO_RENTS, TENANT_LEASES, TableSchema
from tillwise.sources.storage import write_table

log = logging.getLogger(__name__)

EXPORT_FACTS_TABLE = "export_facts"
PAYMENT_DEFAULTS = {"transaction_type": "", "amount": 0.0, "points_earned": 0.0}
EXPORT_REDEMPTION_COLUMNS = (
    "file_path",
    "sheet_row",
    "campaign_source",
    "voucher_code",
    "outlet_code",
    "outlet_name",
    "redeem_date",
)

# Cleaned tables keyed by name, as returned by `export_load.load_exports`.
CleanedTables = Mapping[str, DataFrame]


def load_outlet_codes(outlet_lists: OutletLists, cleaned_dir: str) -> DataFrame:
    """Write the outlet lists to the `outlet_codes` table, along with a per-file load report."""
    entries = outlet_lists.entries()
    tables = {
        "outlet_codes.parquet": lambda: entries,
        "outlet_code_report": outlet_lists.file_report,
    }
    outlet_codes, report = write_tables(
        entries.sparkSession, tables, cleaned_dir
    ).values()
    n_files, n_failed = report.agg(count("*"), count("reason")).first()
    if not n_files:
        log.warning("there is no outlet-code file, so the list of brands is empty")
    elif n_failed:
        log.warning(
            "%d outlet-code files give no rows; %s/outlet_code_report says why",
            n_failed,
            cleaned_dir,
        )
    return outlet_codes


def load_combined_outlets(files: DataFrame, cleaned_dir: str) -> DataFrame:
    """Write the outlet names from the combined workbooks in `files`, along with a per-workbook load report."""
    outlets = CombinedOutlets(files)
    tables = {
        "combined_outlets": outlets.names,
        "combined_outlet_report": outlets.file_report,
    }
    outlet_names, report = write_tables(
        files.sparkSession, tables, cleaned_dir
    ).values()
    n_files, n_failed = report.agg(count("*"), count("reason")).first()
    if not n_files:
        log.warning("there is no combined workbook, so no outlet name counts as known")
    elif n_failed:
        log.warning(
            "%d combined workbooks give no names; %s/combined_outlet_report says why",
            n_failed,
            cleaned_dir,
        )
    return outlet_names


def with_transactions(campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Left join campaign rows to their transactions on `receipt_no`."""
    payments = _columns(transactions, {"receipt_no": ""} | PAYMENT_DEFAULTS).filter(
        "receipt_no != ''"
    )
    return skew_join(campaigns, payments, "receipt_no", "left")


def load_export_facts(
    tables: CleanedTables,
    outlet_codes: DataFrame | None,
    cleaned_dir: str,
    confirmed_matches: DataFrame | None = None,
    known_outlets: DataFrame | None = None,
    revise_mapping: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write the facts enriched with shops, the outlet-to-shop mapping, and the matched and unmatched counts.

    No voucher, amount or outlet is filtered out. `confirmed_matches` holds stored manual matches, and `known_outlets`
    the outlet names from the combined till data. `revise_mapping` can correct the resolved mapping before it is applied.
    """
    campaigns = tables[CAMPAIGN_TABLE]
    transactions = tables["mall_member"]
    if transactions.isEmpty():
        log.warning(
            "there are no member exports, so no campaign row gets a transaction"
        )
    outlets = resolution.flag_known(
        resolution.distinct_outlet_names([campaigns]), known_outlets
    )
    shops = resolution.distinct_shop_names(
        [_columns(tables[name], {"shop_name": ""}) for name in FIXED_HEADER_ROWS]
    )
    joined, mapping = run_concurrently(
        campaigns.sparkSession,
        lambda: stage(
            with_transactions(
                campaigns.select(
                    *EXPORT_REDEMPTION_COLUMNS, "month_year", "receipt_no"
                ),
                transactions,
            )
        ),
        lambda: resolution.build_shop_mapping(
            outlets, shops, confirmed_matches, outlet_codes
        ),
    )
    mapping = revise_mapping(mapping) if revise_mapping else mapping
    month_start = trunc("redeem_date", "month").alias("month_start")
    enriched = resolution.attach_shops(
        joined, write_table(mapping, f"{cleaned_dir}/export_mapping")
    )
    facts = enriched.select(
        *EXPORT_REDEMPTION_COLUMNS,
        month_start,
        "month_year",
        "receipt_no",
        *PAYMENT_DEFAULTS,
        *resolution.SHOP_COLUMNS,
    )
    facts = write_table(facts, f"{cleaned_dir}/{EXPORT_FACTS_TABLE}")
    match_counts = facts.selectExpr(
        "count(final_gto_name) AS matched",
        "count_if(final_gto_name IS NULL) AS unmatched",
    )
    match_counts = write_table(match_counts, f"{cleaned_dir}/export_fact_counts")
    log.info("facts matched to a shop: %d, unmatched: %d", *match_counts.first())
    return facts


def summarize_match_changes(
    resolved_mapping: DataFrame, facts: DataFrame, shop_returns: DataFrame
) -> DataFrame:
    """Compare each outlet's shop in `resolved_mapping` with its final shop in `facts`, including outlet and shop totals."""
    outlet_totals = facts.groupBy(
        normalise_name("outlet_name").alias("campaign_name"), "final_gto_name"
    ).agg(count("*").alias("n_facts"), total("amount").alias("amount"))
    outlet_matches = resolved_mapping.filter("method != 'gto_only'").join(
        outlet_totals, "campaign_name"
    )
    return outlet_matches.join(
        shop_returns, col("final_gto_name") == col("shop_name"), "left"
    ).selectExpr(
        "campaign_name",
        "method",
        "customer_group",
        "lease_no",
        "nullif(gto_name, '') AS previous_gto_name",
        "final_gto_name",
        "nullif(gto_name, '') IS DISTINCT FROM final_gto_name AS changed",
        "n_facts",
        "amount",
        "redemptions AS shop_redemptions",
        "gto_revenue AS shop_gto_revenue",
    )


def nullify_empty_keys(facts: DataFrame) -> DataFrame:
    """Replace empty receipt numbers and voucher codes with null so that they are excluded from counts."""
    return facts.replace("", None, ["receipt_no", "voucher_code"])


def extract_rent_statements(tables: CleanedTables) -> DataFrame:
    defaults = {
        "shop_name": "",
        REPORTING_MONTH: None,
        "gto_amount": 0.0,
        "gto_rent": 0.0,
    }
    return prepare_rents(
        _conform_to_raw_schema(tables["gto_monthly_rent"], GTO_RENTS, defaults)
    )


def extract_leases(tables: CleanedTables) -> DataFrame | None:
    export_df = tables["gto_tenant_turnover"]
    return (
        None
        if export_df.isEmpty()
        else _conform_to_raw_schema(
            export_df, TENANT_LEASES, {"shop_name": "", "trade_type": ""}
        )
    )


def _fill_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. A column is missing if no schema mapping defines it."""
    return df.withColumns(
        {
            name: lit(default)
            for name, default in defaults.items()
            if name not in df.columns
        }
    )


def _columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return _fill_missing_columns(df, defaults).select(*defaults)


def _conform_to_raw_schema(
    export_df: DataFrame, schema: TableSchema, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform to `schema`, numbering rows by file name year, file path and sheet row. Empty strings become null."""
    numbered = with_position(
        export_df.drop("unmapped"),
        expr(FILE_YEAR).asc_nulls_last(),
        "file_path",
        "sheet_row",
    )
    return schema.conform(
        _fill_missing_columns(numbered, defaults).withColumn("row_no", col("position"))
    ).replace("", None)
