"""End-to-end pipeline runs. Each stage reads the persisted outputs of earlier stages, so it can be run on its own."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import KW_ONLY, dataclass, fields
from functools import cached_property, reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.errors import MissingInputError, StageFailedError
from tillwise.operators import resolution
from tillwise.operators.campaign_model import MAX_CAMPAIGNS
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.cleaning import CleaningRules
from tillwise.operators.tenants import prepare_rents
from tillwise.plans import (
    campaign_reports,
    export_facts,
    export_load,
    fact_load,
    shop_mapping,
    tenant_reports,
)
from tillwise.session import checkpoint, run_concurrently
from tillwise.sources import schemas
from tillwise.sources.datasets import CAMPAIGN_TABLE, ConformedExports
from tillwise.sources.exports import DATE_ORDER_WITNESSES, ExportArchive
from tillwise.sources.outlet_lists import OutletLists
from tillwise.sources.raw import RawTables
from tillwise.sources.schema_maps import load_schema_maps
from tillwise.sources.storage import (
    committing,
    is_complete,
    read_table,
    retire,
    write_table,
)

log = logging.getLogger(__name__)

# A stage's main persisted outputs, keyed by the name of the query that returns the same table.
Outputs = dict[str, DataFrame]


@dataclass
class PipelineRun:
    """Base class for pipelines whose stages are the methods named in `STAGES`.

    Every stage fully overwrites its outputs, so reruns are idempotent. Outputs in both folders are committed
    atomically through a single manifest once the last stage succeeds. With `atomic=False`, each output is instead
    renamed to its final path as soon as it is complete.
    """

    STAGES: ClassVar[tuple[str, ...]]

    spark: SparkSession
    raw: str
    cleaned: str
    combined: str
    _: KW_ONLY
    atomic: bool = True

    def __post_init__(self):
        for field in fields(self):
            if field.type is str and not str(getattr(self, field.name) or "").strip():
                raise MissingInputError(f"no {field.name} location is given")
        self.tables = RawTables(self.spark, self.raw)

    def facts(self) -> DataFrame:
        return fact_load.read_stored_facts(self.spark, self.cleaned)

    def committing(self) -> AbstractContextManager:
        """Return a context manager that commits the enclosed stages together, or a no-op if `atomic` is off."""
        return (
            committing(self.spark, self.cleaned, self.combined)
            if self.atomic
            else nullcontext()
        )

    def publish(self, stages: Sequence[str] = ()) -> dict[str, Outputs]:
        """Run the given stages (default: all) in pipeline order and return their outputs. Stops at the first failure."""
        if unknown_stages := set(stages).difference(self.STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
        outputs_by_stage = {}
        with self.committing():
            for stage in (
                stage for stage in self.STAGES if stage in (stages or self.STAGES)
            ):
                log.info("stage %d: %s", self.STAGES.index(stage) + 1, stage)
                try:
                    outputs_by_stage[stage] = getattr(self, stage)()
                except Exception as error:
                    raise StageFailedError(stage, error) from error
        return outputs_by_stage

    def run(self, stages: Sequence[str] = ()) -> DataFrame:
        """Run the stages with `publish` and return the row count of each output."""
        row_counts = []
        for stage, outputs in self.publish(stages).items():
            exprs = (
                f"{self.STAGES.index(stage) + 1} AS stage_no",
                f"'{stage}' AS stage",
                "count(*) AS row_count",
            )
            row_counts += [
                table.selectExpr(f"'{name}' AS output", *exprs)
                for name, table in outputs.items()
            ]
        return reduce(DataFrame.union, row_counts)


@dataclass
class CampaignRun(PipelineRun):
    """Pipeline that builds the spend and campaign reports from raw tables or a raw folder of workbooks."""

    STAGES = ("load", "time_series", "regression", "tests")

    _: KW_ONLY
    workbooks_only: bool = False
    max_campaigns: int | None = MAX_CAMPAIGNS
    largest_tested: int | None = MAX_NORMALITY_TEST_SIZE

    def load(self) -> Outputs:
        if self.workbooks_only or not self.tables.present(
            *shop_mapping.REDEMPTION_TABLES
        ):
            inputs = fact_load.read_workbook_inputs(self.tables.inbox(), self.cleaned)
        else:
            inputs = fact_load.read_table_inputs(self.tables)
        facts = fact_load.load_facts(
            inputs.redemptions, inputs.transactions, self.cleaned
        )
        split = fact_load.write_member_split(facts, inputs.sales, self.cleaned)
        if split is None:
            return {"build_campaign_fact": facts}
        forecast = fact_load.write_member_forecast(split, self.cleaned)
        return {
            "build_campaign_fact": facts,
            "member_sales_split": split,
            "member_sales_forecast": forecast,
        }

    def time_series(self) -> Outputs:
        member_series = fact_load.read_stored_member_series(self.spark, self.cleaned)
        tables = campaign_reports.publish_spend_report(
            self.facts(), self.combined, member_series
        )
        return {
            "time_series_report": tables["monthly_trends"],
            "month_effects": tables["month_effects"],
            "amount_by_source": tables["amount_by_source"],
            "spend_forecast": tables["forecasts"],
        }

    def regression(self) -> Outputs:
        tables = campaign_reports.publish_regression_report(
            self.facts(), self.combined, self.max_campaigns
        )
        if not tables:
            raise MissingInputError(
                "the stored facts lack columns; the regression's result names them"
            )
        return {
            "campaign_regression": tables["coefficients"],
            "campaign_regression_fit": tables["fit"],
            "campaign_revenue_summary": tables["campaign_summary"],
        }

    def tests(self) -> Outputs:
        tables = campaign_reports.publish_significance_report(
            self.facts(), self.combined, self.largest_tested
        )
        return {
            "overall_summary": tables["summary"],
            "campaign_test_report": tables["t_tests"],
            "campaign_normality": tables["normality"],
            "campaign_roi": tables["roi"],
        }


@dataclass
class _TenantStages(PipelineRun):
    """Shared stages that run after facts, rent statements and leases have been loaded.

    `schemas` is the path to the schema workbook, or to the folder containing the `schema_maps` table.
    """

    schemas: str
    _: KW_ONLY
    cleaning: CleaningRules = CleaningRules()
    header_rows: Mapping[str, int] | None = None
    date_witnesses: int | None = DATE_ORDER_WITNESSES

    @cached_property
    def archive(self) -> ExportArchive:
        return export_load.open_archive(
            self.tables, self.header_rows, self.date_witnesses
        )

    def stored_mapping(self) -> DataFrame | None:
        """Return the shop mapping to join to the facts, or None if the facts already have shop columns."""
        return None

    def store_tenants(self, rents: DataFrame, leases: DataFrame | None) -> None:
        write_table(rents, f"{self.cleaned}/rents")
        if leases is None:
            retire(self.spark, f"{self.cleaned}/leases")
        else:
            write_table(leases, f"{self.cleaned}/leases")

    def insights(self) -> Outputs:
        leases_path = f"{self.cleaned}/leases"
        tables = tenant_reports.publish_tenant_report(
            self.facts(),
            read_table(self.spark, f"{self.cleaned}/rents"),
            (
                read_table(self.spark, leases_path)
                if is_complete(self.spark, leases_path)
                else None
            ),
            self.stored_mapping(),
            self.combined,
        )
        return {
            name: tables[section]
            for name, section in tenant_reports.SECTION_BY_QUERY.items()
            if section in tables
        }

    def rent_model(self) -> Outputs:
        rents = read_table(self.spark, f"{self.cleaned}/rents")
        return {
            "rent_lasso": tenant_reports.publish_rent_model(
                self.facts(), rents, self.combined
            )
        }


@dataclass
class ExportRun(_TenantStages):
    """Pipeline that builds the tenant report and rent model using only the yearly exports and their schema maps."""

    STAGES = ("load", "insights", "rent_model")

    def load(self) -> Outputs:
        exports = ConformedExports(
            self.archive, load_schema_maps(self.spark, str(self.schemas))
        )
        tables, outlet_codes = run_concurrently(
            self.spark,
            lambda: export_load.load_exports(exports, self.cleaned, self.cleaning),
            lambda: export_facts.load_outlet_codes(self.outlet_lists(), self.cleaned),
        )
        for name, export_type in (
            (CAMPAIGN_TABLE, "campaign"),
            ("gto_monthly_rent", "rent"),
        ):
            if tables[name].isEmpty():
                raise MissingInputError(
                    f"there are no {export_type} exports in {self.raw}"
                )
        facts, _ = run_concurrently(
            self.spark,
            lambda: self.load_facts(tables, outlet_codes),
            lambda: self.store_tenants(
                export_facts.extract_rent_statements(tables),
                export_facts.extract_leases(tables),
            ),
        )
        return {
            "load_yearly_exports": tables[CAMPAIGN_TABLE],
            "export_campaign_fact": facts,
        }

    def outlet_lists(self) -> OutletLists:
        return OutletLists(self.archive.rows, None)

    def load_facts(
        self, tables: export_facts.CleanedTables, outlet_codes: DataFrame
    ) -> DataFrame:
        return export_facts.load_export_facts(tables, outlet_codes, self.cleaned)

    def facts(self) -> DataFrame:
        return export_facts.nullify_empty_keys(
            read_table(self.spark, f"{self.cleaned}/{export_facts.EXPORT_FACTS_TABLE}")
        )


@dataclass
class CorrectedExportRun(ExportRun):
    """An `ExportRun` that also resolves shops using the raw folder's workbooks and manual matches (saved and pending).

    `mapping` is the folder of the stored shop mapping. Its confirmations persist even if the run later fails.
    """

    mapping: str

    @cached_property
    def inbox(self) -> DataFrame:
        return self.tables.inbox()

    def outlet_lists(self) -> OutletLists:
        return OutletLists(self.tables.optional(schemas.EXPORT_ROWS), self.inbox)

    def load_facts(
        self, tables: export_facts.CleanedTables, outlet_codes: DataFrame
    ) -> DataFrame:
        store = shop_mapping.MappingStore(self.spark, self.mapping)
        edits = self.tables.optional(schemas.MAPPING_EDITS)

        def apply_corrections(resolved: DataFrame) -> DataFrame:
            resolved = write_table(resolved, f"{self.cleaned}/uncorrected_mapping")
            return store.publish(
                resolved if edits is None else store.corrected(resolved, edits)
            )

        known_outlets, confirmations = run_concurrently(
            self.spark,
            lambda: export_facts.load_combined_outlets(self.inbox, self.cleaned),
            lambda: store.confirmed(edits),
        )
        return export_facts.load_export_facts(
            tables,
            outlet_codes,
            self.cleaned,
            confirmations,
            known_outlets,
            apply_corrections,
        )

    def changes(self, shop_roi: DataFrame) -> DataFrame:
        """Summarise how the last load's corrections changed the match for each outlet name."""
        uncorrected_mapping = read_table(
            self.spark, f"{self.cleaned}/uncorrected_mapping"
        )
        return export_facts.summarize_match_changes(
            uncorrected_mapping, self.facts(), shop_roi
        )


@dataclass
class TenantRun(_TenantStages):
    """Pipeline that builds the tenant report and rent model from the yearly exports, till tables and tenant tables.

    `mapping` is the folder of the stored shop mapping.
    """

    STAGES = ("convert", "load", "insights", "rent_model")

    mapping: str

    def convert(self) -> Outputs:
        return {
            "convert_campaign_exports": export_load.convert_exports(
                self.archive, self.cleaned
            )
        }

    def load(self) -> Outputs:
        (campaigns, mapping), facts = run_concurrently(
            self.spark, self._load_exports, self._load_tables
        )
        facts_with_shops = write_table(
            resolution.attach_shops(facts, mapping), f"{self.cleaned}/facts_with_shops"
        )
        return {
            "load_yearly_exports": campaigns.drop(*resolution.SHOP_COLUMNS),
            "resolve_export_outlets": campaigns,
            "resolve_shop_names": mapping,
            "attach_shop_names": facts_with_shops,
        }

    def _load_tables(self) -> DataFrame:
        rents = prepare_rents(self.tables.required(schemas.GTO_RENTS))
        self.store_tenants(rents, self.tables.optional(schemas.TENANT_LEASES))
        return fact_load.write_facts(
            fact_load.build_facts_from_raw(self.tables), self.cleaned
        )

    def _load_exports(self) -> list[DataFrame]:
        """Load the exports, then resolve both export and redemption outlets in a single similarity join."""
        schema_maps = load_schema_maps(self.spark, str(self.schemas))
        exports = ConformedExports(
            self.archive,
            schema_maps,
            export_load.stored_conversion(self.spark, self.cleaned),
        )
        campaigns, redemption_outlets, shops = run_concurrently(
            self.spark,
            lambda: export_load.load_exports(exports, self.cleaned, self.cleaning)[
                CAMPAIGN_TABLE
            ],
            lambda: checkpoint(shop_mapping.get_redemption_outlets(self.tables)),
            lambda: checkpoint(shop_mapping.get_tenant_shops(self.tables)),
        )

        store = shop_mapping.MappingStore(self.spark, self.mapping)
        export_outlets = resolution.distinct_outlet_names([campaigns])
        resolved = store.resolve(
            self.tables,
            export_load.flag_known(
                export_outlets.union(redemption_outlets).distinct(), self.tables
            ),
        )

        def build_mapping(outlets: DataFrame) -> DataFrame:
            outlet_mapping = resolved.join(
                outlets, col("campaign_name") == col("outlet_name"), "left_semi"
            )
            return resolution.append_unmatched_shops(outlet_mapping, shops)

        return run_concurrently(
            self.spark,
            lambda: export_load.attach_export_shops(
                build_mapping(export_outlets), self.cleaned
            ),
            lambda: store.publish(build_mapping(redemption_outlets)),
        )

    def stored_mapping(self) -> DataFrame | None:
        return shop_mapping.MappingStore(self.spark, self.mapping).mapping.read()

    def insights(self) -> Outputs:
        # The report's funding table covers only matched shops, so it differs from the `funding_summary` query.
        return {
            name: table
            for name, table in super().insights().items()
            if name != "funding_summary"
        }
