"""Publish an analysis report as one table per section plus a combined JSON result."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import BooleanType, NumericType, StructType

from tillwise.session import checkpoint, run_concurrently, exists, resolve_hadoop_path
from tillwise.sources.formats import KEEP_NULL_FIELDS_OPTIONS, to_json_safe_struct
from tillwise.sources.manifests import current
from tillwise.sources.storage import replacing, write_table

log = logging.getLogger(__name__)

RESULT_FILENAME = "result.json"


@dataclass
class Report:
    """Lazily built report sections by name, plus an error message if the analysis could not run on the data."""

    sections: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)
    error: str | None = None

    def __getitem__(self, section: str) -> DataFrame:
        return self.sections[section]()


def lazy_checkpoint(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoise a DataFrame shared by several sections. The first caller builds and checkpoints it while others block."""
    lock = threading.Lock()
    compute = cache(lambda: checkpoint(build()))

    def get_or_compute() -> DataFrame:
        with lock:
            return compute()

    return get_or_compute


def write_tables(
    spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, each to `<folder>/<name>`, and return them read back from storage."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_and_write, name) for name in builders)
            ),
        )
    )


def publish(
    spark: SparkSession, report: Report, folder: str, keep_empty: bool = True
) -> dict[str, DataFrame]:
    """Write a report, fully replacing the previous one, and return its tables read back from storage.

    The result is JSON Lines, one `{"section": ..., "record": {...}}` per row, because sections such as
    residuals are as large as the fact table. An error is written as a single record in the `error` section.
    If `keep_empty` is False, no table is stored for empty sections.
    """
    with replacing(spark, folder) as draft_path:
        sections = report.sections.items()
        write_tasks = (
            partial(_write_section, build, f"{draft_path}/{name}", keep_empty)
            for name, build in sections
        )
        schemas = dict(zip(report.sections, run_concurrently(spark, *write_tasks)))
        section_dfs = _read_sections(spark, schemas, draft_path)
        if report.error:
            log.error("%s: %s", folder, report.error)
            section_dfs["error"] = spark.range(1, numPartitions=1).select(
                lit(report.error).alias("message")
            )
        json_dfs = (_json_lines(name, df) for name, df in section_dfs.items())
        reduce(DataFrame.union, json_dfs).write.text(f"{draft_path}/{RESULT_FILENAME}")
    return _read_sections(spark, schemas, current(spark, folder))


def _write_section(
    build: Callable[[], DataFrame], path: str, keep_empty: bool
) -> StructType:
    df = build()
    df.write.parquet(path)
    if (
        not keep_empty
        and df.sparkSession.read.schema(df.schema).parquet(path).isEmpty()
    ):
        file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return df.schema


def _read_sections(
    spark: SparkSession, schemas: dict[str, StructType], folder: str
) -> dict[str, DataFrame]:
    def read_or_empty(path: str, schema: StructType) -> DataFrame:
        reader = spark.read.schema(schema)
        return reader.parquet(path) if exists(spark, path) else reader.parquet()

    return {
        name: read_or_empty(f"{folder}/{name}", schema)
        for name, schema in schemas.items()
    }


def _json_lines(section: str, df: DataFrame) -> DataFrame:
    line = struct(
        lit(section).alias("section"), to_json_safe_struct(df).alias("record")
    )
    return df.select(to_json(line, KEEP_NULL_FIELDS_OPTIONS).alias("line"))


def unpivot_section(section: str, df: DataFrame, key: str | None) -> DataFrame:
    """Unpivot a section to one row per `row_key` (`key` cast to string) and measure. Booleans become 1 or 0."""
    measure_fields = (
        column
        for column in df.schema
        if isinstance(column.dataType, NumericType | BooleanType)
    )
    measures = [column.name for column in measure_fields if column.name != key]
    row_key = col(key).cast("string") if key else lit("")
    value_cols = (col(name).cast("double") for name in measures)
    wide_df = df.select(
        lit(section).alias("section"), row_key.alias("row_key"), *value_cols
    )
    return wide_df.unpivot(["section", "row_key"], measures, "measure", "value")


def read_section(
    spark: SparkSession, folder: str, section: str, schema: str
) -> DataFrame:
    """Read one section of a published JSON result using the given schema."""
    lines_df = spark.read.schema("section string, record string").json(
        f"{current(spark, folder)}/{RESULT_FILENAME}"
    )
    records_df = lines_df.filter(col("section") == section).select(
        from_json("record", schema).alias("record")
    )
    return records_df.select("record.*")
