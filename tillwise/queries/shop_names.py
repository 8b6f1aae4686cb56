"""Queries that match outlet names to tenant shops."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import resolution
from tillwise.plans.shop_mapping import (
    TILL_TABLES,
    MappingStore,
    get_all_outlets,
    get_tenant_shops,
)
from tillwise.queries import (
    get_facts_and_mapping,
    get_shop_mapping,
    resolve_output_folder,
)
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import MAPPING_EDITS, OUTLET_CODES
from tillwise.sources.storage import write_table


def outlet_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per outlet name across redemptions and transactions."""
    return resolution.count_names(
        RawTables(spark, data_dir).some_of(*TILL_TABLES), "outlet_name"
    )


def match_outlet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each outlet name to the most similar shop name."""
    raw = RawTables(spark, data_dir)
    return resolution.match_outlets(get_all_outlets(raw), get_tenant_shops(raw))


def approx_outlet_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `match_outlet_names` at much lower cost. A best match scoring below 0.8 may be missed."""
    raw = RawTables(spark, data_dir)
    return resolution.match_outlets(
        get_all_outlets(raw), get_tenant_shops(raw), exact=False
    )


def brand_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand in the manually maintained outlet list to its shop."""
    raw = RawTables(spark, data_dir)
    return resolution.build_brand_bridge(
        raw.required(OUTLET_CODES), get_tenant_shops(raw)
    )


def outlet_brand_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each outlet's owner and lease from the most similar brand in the outlet list."""
    raw = RawTables(spark, data_dir)
    return resolution.match_brand_attributes(
        get_all_outlets(raw), raw.required(OUTLET_CODES)
    )


def resolve_shop_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the outlet-to-shop mapping, applying confirmed matches and the brand list."""
    store = MappingStore(spark, resolve_output_folder(spark, out_dir))
    return store.publish(store.resolve(RawTables(spark, data_dir))).drop(
        "confirmed_gto_name"
    )


def apply_mapping_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge pending manual matches into the stored mapping, building the mapping first if it does not exist."""
    raw = RawTables(spark, data_dir)
    store = MappingStore(spark, resolve_output_folder(spark, out_dir))
    if not store.mapping.version():
        store.mapping.replace(store.resolve(raw))
    updated_mapping, _ = store.apply_edits(raw.required(MAPPING_EDITS))
    return updated_mapping


def resolution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the manual review list and return outlet name counts per match method."""
    mapping = get_shop_mapping(spark, data_dir)
    write_table(
        resolution.build_review_list(mapping),
        f"{resolve_output_folder(spark, out_dir)}/review_list",
    )
    return resolution.count_by_method(mapping)


def mapping_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet names with their final match, sorted for manual review with unmatched names first."""
    return resolution.build_review_list(get_shop_mapping(spark, data_dir))


def attach_shop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact row with its resolved shop, owner and lease."""
    voucher_cols = ("campaign_source", "sr_no", "voucher_code")
    purchase_cols = ("receipt_no", "amount", "points_earned")
    facts, mapping = get_facts_and_mapping(
        spark, data_dir, *voucher_cols, "outlet_name", "month_start", *purchase_cols
    )
    return resolution.attach_shops(facts, mapping)
