"""Entry points for all jobs and analyses. `query(spark, data_dir)` reads the raw tables and returns a DataFrame.

Pass a `Folders` instance as `data_dir` to reuse the facts and shop mapping stored by a pipeline run instead of
rebuilding them. Queries that write outputs also accept `out_dir`, which defaults to a new folder under
`spark.checkpoint.dir`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.tenants import prepare_rents
from tillwise.plans.fact_load import build_facts_from_raw, read_stored_facts
from tillwise.plans.shop_mapping import MappingStore, resolve_outlets
from tillwise.session import apply_defaults, run_concurrently, new_scratch_path, stage
from tillwise.sources.raw import RawTables
from tillwise.sources.schemas import GTO_RENTS


@dataclass(frozen=True)
class Folders:
    """Locations of the raw tables, stored facts and stored shop mapping. `str()` returns the raw folder."""

    raw: str
    cleaned: str | None = None
    mapping: str | None = None

    def __str__(self) -> str:
        return str(self.raw)

    @classmethod
    def of(cls, data_dir: "str | Folders") -> "Folders":
        return data_dir if isinstance(data_dir, cls) else cls(data_dir)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def facts_in(spark: SparkSession, data_dir: str | Folders) -> DataFrame:
    cleaned_dir = Folders.of(data_dir).cleaned
    return (
        read_stored_facts(apply_defaults(spark), cleaned_dir)
        if cleaned_dir
        else build_facts_from_raw(RawTables(spark, data_dir))
    )


def get_reusable_facts(
    spark: SparkSession, data_dir: str | Folders, *columns: str
) -> DataFrame:
    """Return the given fact columns, materialised if needed so that the receipt join runs at most once."""
    facts = facts_in(spark, data_dir)
    return (
        facts.select(*columns)
        if Folders.of(data_dir).cleaned
        else stage(facts.select(*columns))
    )


def get_shop_mapping(spark: SparkSession, data_dir: str | Folders) -> DataFrame:
    mapping_dir = Folders.of(data_dir).mapping
    return (
        MappingStore(spark, mapping_dir).current()
        if mapping_dir
        else resolve_outlets(RawTables(spark, data_dir))
    )


def read_rents(spark: SparkSession, data_dir: str | Folders) -> DataFrame:
    return prepare_rents(RawTables(spark, data_dir).required(GTO_RENTS))


def get_facts_and_mapping(
    spark: SparkSession, data_dir: str | Folders, *columns: str
) -> list[DataFrame]:
    """Run `get_reusable_facts` and `get_shop_mapping` concurrently and return both results."""
    return run_concurrently(
        spark,
        lambda: get_reusable_facts(spark, data_dir, *columns),
        lambda: get_shop_mapping(spark, data_dir),
    )
