"""Command-line interface: `python -m tillwise <command>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillwise.errors import TillwiseError
from tillwise.operators import cleaning, forecasts
from tillwise.operators.campaign_model import MAX_CAMPAIGNS
from tillwise.operators.campaign_tests import MAX_NORMALITY_TEST_SIZE
from tillwise.operators.selection import FactFilter
from tillwise.plans import campaign_reports
from tillwise.plans.fact_load import read_stored_facts
from tillwise.plans.runs import CampaignRun, CorrectedExportRun, ExportRun, TenantRun
from tillwise.plans.shop_mapping import MappingStore
from tillwise.queries import Folders
from tillwise.queries.catalogue import all_queries
from tillwise.session import build_session
from tillwise.sources.exports import DATE_ORDER_WITNESSES
from tillwise.sources.formats import write_csv, write_json
from tillwise.sources.raw import RawTables
from tillwise.sources.reports import publish
from tillwise.sources.schemas import MAPPING_EDITS
from tillwise.sources.storage import write_table

log = logging.getLogger("tillwise")

LOCATION_HELP = {
    "raw": "folder of raw tables or workbooks",
    "cleaned": "folder of the cleaned tables",
    "combined": "folder of the reports",
    "schemas": "schema workbook, or folder that holds the schema_maps table",
    "mapping": "folder of the stored shop mapping",
    "out": "folder to write to",
}
WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}


def run_campaigns(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the facts, then analyse spend over time, the campaign regression, and tests with returns."""
    locations = options.raw, options.cleaned, options.combined
    option_names = ("atomic", "workbooks_only", "max_campaigns", "largest_tested")
    run = CampaignRun(
        spark, *locations, **{name: getattr(options, name) for name in option_names}
    )
    run.run(options.stage).show(truncate=False)


def _build_export_settings(options: argparse.Namespace) -> dict:
    outliers = options.outliers and cleaning.OutlierRule(
        options.outliers, options.threshold, options.outlier_action
    )
    return {
        "atomic": options.atomic,
        "cleaning": cleaning.CleaningRules(
            options.blank_numbers, options.blank_text, outliers
        ),
        "header_rows": dict(options.header_row),
        "date_witnesses": options.date_witnesses,
    }


def run_tenants(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert and load the yearly exports, resolve shops, then publish the tenant report and the rent model."""
    locations = (
        options.raw,
        options.cleaned,
        options.combined,
        options.schemas,
        options.mapping,
    )
    TenantRun(spark, *locations, **_build_export_settings(options)).run(
        options.stage
    ).show(truncate=False)


def run_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the tenant report and the rent model from the yearly exports. With a mapping, staff's matches count."""
    locations = options.raw, options.cleaned, options.combined, options.schemas
    run_factory = (
        partial(CorrectedExportRun, mapping=options.mapping)
        if options.mapping
        else ExportRun
    )
    run_factory(spark, *locations, **_build_export_settings(options)).run(
        options.stage
    ).show(truncate=False)


def apply_edits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge staff's pending matches into the stored shop mapping."""
    MappingStore(spark, options.mapping).apply_edits(
        RawTables(spark, options.raw).required(MAPPING_EDITS)
    )


def analyse_subset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rerun one analysis on a selection of the stored facts."""
    analyses = {
        "time_series": partial(campaign_reports.spend_report, level=options.level),
        "regression": campaign_reports.regression_report,
        "tests": campaign_reports.significance_report,
    }
    fact_filter = FactFilter(
        options.source, options.outlet, options.month, options.campaign
    )
    report = campaign_reports.build_subset_report(
        read_stored_facts(spark, options.cleaned),
        fact_filter,
        analyses[options.analysis],
    )
    publish(spark, report, f"{options.out}/selected_{options.analysis}")
    if report.error:
        raise TillwiseError(report.error)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query on the raw tables and write its result."""
    query = all_queries()[options.name]
    query_kwargs = dict(options.set)
    accepted_params = inspect.signature(query).parameters
    if unknown_params := query_kwargs.keys() - accepted_params.keys():
        raise TillwiseError(
            f"{options.name} has no parameter {', '.join(sorted(unknown_params))}"
        )
    if "out_dir" in accepted_params:
        query_kwargs["out_dir"] = options.out
    result_df = query(
        spark, Folders(options.raw, options.cleaned, options.mapping), **query_kwargs
    )
    WRITERS[options.format](result_df, f"{options.out}/{options.name}.{options.format}")


def setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Voucher campaign and tenant sales analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action, *locations: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        return subparser

    campaigns = add_command("campaigns", run_campaigns, "raw", "cleaned", "combined")
    tenants = add_command(
        "tenants", run_tenants, "raw", "cleaned", "combined", "schemas", "mapping"
    )
    exports = add_command(
        "exports", run_exports, "raw", "cleaned", "combined", "schemas"
    )
    for subparser, run_cls in (
        (campaigns, CampaignRun),
        (tenants, TenantRun),
        (exports, ExportRun),
    ):
        subparser.add_argument(
            "--stage",
            action="append",
            default=[],
            choices=run_cls.STAGES,
            help="run only this stage",
        )
        plain_help = "rename each output to its plain path instead of committing all of them by a manifest"
        subparser.add_argument(
            "--plain-folders", dest="atomic", action="store_false", help=plain_help
        )
    campaigns.add_argument(
        "--workbooks-only",
        action="store_true",
        help="ignore raw tables beside the workbooks",
    )
    campaigns.add_argument(
        "--max-campaigns", type=json.loads, default=MAX_CAMPAIGNS, help="null for all"
    )
    campaigns.add_argument(
        "--largest-tested",
        type=json.loads,
        default=MAX_NORMALITY_TEST_SIZE,
        help="null for all",
    )
    exports.add_argument("--mapping", help=LOCATION_HELP["mapping"])
    for subparser in (tenants, exports):
        subparser.add_argument(
            "--blank-numbers", choices=cleaning.NUMBER_RULES, default="zero"
        )
        subparser.add_argument(
            "--blank-text", choices=cleaning.TEXT_RULES, default="empty"
        )
        subparser.add_argument("--outliers", choices=cleaning.OUTLIER_METHODS)
        subparser.add_argument(
            "--outlier-action", choices=cleaning.OUTLIER_ACTIONS, default="cap"
        )
        subparser.add_argument("--threshold", type=float, default=1.5)
        subparser.add_argument(
            "--header-row",
            type=setting,
            action="append",
            default=[],
            metavar="DATASET=ROW",
        )
        date_sample_help = (
            "how many of a column's first values decide its date order; null for all"
        )
        subparser.add_argument(
            "--date-witnesses",
            type=json.loads,
            default=DATE_ORDER_WITNESSES,
            help=date_sample_help,
        )

    add_command("apply-edits", apply_edits, "raw", "mapping")

    subset = add_command("subset", analyse_subset, "cleaned", "out")
    subset.add_argument("analysis", choices=CampaignRun.STAGES[1:])
    for dimension in ("source", "outlet", "month", "campaign"):
        subset.add_argument(
            f"--{dimension}",
            action="append",
            default=[],
            help="may be given several times",
        )
    subset.add_argument(
        "--level",
        type=float,
        choices=(0.8, 0.9, 0.95),
        default=forecasts.CONFIDENCE_LEVEL,
    )

    query = add_command("query", run_query, "raw", "out")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--cleaned", help="read the facts stored in this folder")
    query.add_argument("--mapping", help="read the shop mapping stored in this folder")
    query.add_argument("--format", choices=WRITERS, default="parquet")
    query.add_argument(
        "--set",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter",
    )

    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except TillwiseError as error:
        log.error("%s", error)
        return 1
    return 0
