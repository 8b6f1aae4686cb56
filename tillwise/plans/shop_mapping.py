"""Maintain the stored outlet-to-shop mapping and the matches that staff have manually confirmed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.errors import MissingInputError
from tillwise.operators import resolution, similarity
from tillwise.session import run_concurrently
from tillwise.sources import schemas
from tillwise.sources.raw import RawTables
from tillwise.sources.reports import write_tables
from tillwise.sources.storage import VersionedTable

log = logging.getLogger(__name__)

REDEMPTION_TABLES = (schemas.MALL_REDEMPTIONS, schemas.BRAND_REDEMPTIONS)
TILL_TABLES = (*REDEMPTION_TABLES, schemas.MEMBER_TRANSACTIONS)
TENANT_TABLES = (schemas.GTO_SALES, schemas.GTO_RENTS, schemas.TENANT_LEASES)


def get_redemption_outlets(raw_tables: RawTables) -> DataFrame:
    return resolution.distinct_outlet_names(raw_tables.some_of(*REDEMPTION_TABLES))


def get_all_outlets(raw_tables: RawTables) -> DataFrame:
    return resolution.distinct_outlet_names(raw_tables.some_of(*TILL_TABLES))


def get_tenant_shops(raw_tables: RawTables) -> DataFrame:
    return resolution.distinct_shop_names(raw_tables.some_of(*TENANT_TABLES))


def resolve_outlets(
    raw_tables: RawTables,
    outlets: DataFrame | None = None,
    stored_confirmations: DataFrame | None = None,
    search_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the shop mapping for the given outlet names, defaulting to outlets with voucher redemptions."""
    edits, outlet_codes, *_ = raw_tables.several(
        schemas.MAPPING_EDITS, schemas.OUTLET_CODES, *TENANT_TABLES
    )
    outlets = get_redemption_outlets(raw_tables) if outlets is None else outlets
    return resolution.build_shop_mapping(
        outlets,
        get_tenant_shops(raw_tables),
        resolution.confirmations(edits, stored_confirmations),
        outlet_codes,
        search_fn,
    )


class MappingStore:
    """Versioned tables for the shop mapping, the confirmations and the latest similarity search results.

    Confirmations are stored separately and written first, so they survive an interrupted write as well as runs
    whose input does not contain their outlet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        mapping_schema = ", ".join(
            f"{column} string" for column in resolution.MAPPING_COLUMNS
        )
        self.mapping = VersionedTable(spark, f"{folder}/mapping", mapping_schema)
        self.confirmations = VersionedTable(
            spark,
            f"{folder}/confirmations",
            "campaign_name string, confirmed_gto_name string, row_no bigint",
        )
        self._last_search = VersionedTable(
            spark, f"{folder}/last_search", similarity.SEARCH_SCHEMA
        )

    def current(self) -> DataFrame:
        mapping = self.mapping.read()
        if mapping is None:
            raise MissingInputError(f"there is no stored mapping in {self._folder}")
        return mapping

    def _search(self, names: DataFrame) -> DataFrame:
        """Run an incremental similarity search, comparing only name pairs that the previous search did not cover."""
        best_matches = self._last_search.replace(
            similarity.update_best_matches(names, self._last_search.read())
        )
        return best_matches.filter("cutoff > 0").drop("is_candidate", "cutoff")

    def resolve(
        self, raw_tables: RawTables, outlets: DataFrame | None = None
    ) -> DataFrame:
        """Build a new mapping that applies all confirmations to date, and persist those found in the edit log."""
        stored_confirmations = self.confirmations.read()
        edits = raw_tables.optional(schemas.MAPPING_EDITS)
        tasks = [
            lambda: resolve_outlets(
                raw_tables, outlets, stored_confirmations, self._search
            )
        ]
        if edits is not None:
            tasks.append(
                lambda: self.confirmations.replace(
                    resolution.confirmations(edits, stored_confirmations)
                )
            )
        return run_concurrently(self._spark, *tasks)[0]

    def publish(self, mapping: DataFrame) -> DataFrame:
        """Overwrite the stored mapping and write reports of its per-method counts and unmatched names."""
        stored_mapping = self.mapping.replace(mapping)
        reports = {
            "method_counts": lambda: resolution.count_by_method(stored_mapping),
            "unmatched_names": lambda: stored_mapping.filter(
                "method = 'unmatched'"
            ).select("campaign_name"),
        }
        write_tables(self._spark, reports, self._folder)
        return stored_mapping

    def confirmed(self, edits: DataFrame | None) -> DataFrame | None:
        """Persist the confirmations saved in the edit log and return all confirmations to date."""
        stored_confirmations = self.confirmations.read()
        return (
            stored_confirmations
            if edits is None
            else self.confirmations.replace(
                resolution.confirmations(edits, stored_confirmations)
            )
        )

    def corrected(self, mapping: DataFrame, edits: DataFrame) -> DataFrame:
        """Merge pending edits into the mapping, upserting its confirmations into the store before returning it."""
        edited_mapping = resolution.apply_edits(mapping, edits)
        confirmations = resolution.extract_confirmations(edited_mapping, edits)
        stored_confirmations = self.confirmations.read()
        if stored_confirmations is not None:
            confirmations = confirmations.unionByName(
                stored_confirmations.join(confirmations, "campaign_name", "left_anti")
            )
        self.confirmations.replace(confirmations)
        return edited_mapping

    def apply_edits(self, edits: DataFrame) -> tuple[DataFrame, int]:
        """Merge pending edits into the stored mapping. Return the reloaded mapping and the count of shop-only rows removed."""
        before = self.current()
        after = self.mapping.replace(self.corrected(before, edits))
        is_shop_only = col("method") == "gto_only"
        n_removed = (
            before.filter(is_shop_only).count() - after.filter(is_shop_only).count()
        )
        log.info("shop-only rows removed from the mapping: %d", n_removed)
        return after, n_removed
