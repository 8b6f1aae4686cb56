"""Read the inbox of files sent by sites, and classify each file by its role in the load."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, lower, when

from tillwise.errors import MissingInputError
from tillwise.functions.text import contains_all, file_name
from tillwise.session import exists
from tillwise.sources.listing import FileTree

log = logging.getLogger(__name__)

# A file matches a role if its lower-cased name contains all of the role's keywords. The first match wins.
ROLE_KEYWORDS = {
    "mall": ("combined_mall_campaign",),
    "brand": ("combined_brand_campaign",),
    "transactions": ("combined_mall_trans",),
    "gto": ("gto", "08"),
}
LOCK_FILE_PREFIX = "~$"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_COLUMNS = ("path AS file_path", "length AS size_bytes", "content")


@dataclass(frozen=True)
class InboxRules:
    keywords: Mapping[str, tuple[str, ...]] = field(default_factory=ROLE_KEYWORDS.copy)
    extension: str = ".xlsx"

    def is_workbook(self) -> Column:
        name = file_name("file_path")
        return name.endswith(self.extension) & ~name.startswith(LOCK_FILE_PREFIX)

    def role(self) -> Column:
        name = lower(file_name("file_path"))
        role = when(~self.is_workbook(), "skipped")
        for candidate, keywords in self.keywords.items():
            role = role.when(
                contains_all(name, tuple(keyword.lower() for keyword in keywords)),
                candidate,
            )
        return role.otherwise("skipped")


def _list_empty_files_in_scan(scan: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but produces no rows for. The listing stays in the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path_sql = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]+)///', '$1/') AS path"
    empty_files = (
        DataFrame(listing_jdf, spark)
        .selectExpr(path_sql)
        .join(scan, "path", "left_anti")
    )
    return empty_files.selectExpr(
        "path AS file_path", "0L AS size_bytes", "X'' AS content"
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files under a folder recursively, including empty ones.

    Listing runs on executors where possible. File contents are read only if `content` is used.
    """
    if not exists(spark, folder):
        raise MissingInputError(f"there is no folder {folder}")
    if tree := FileTree.open(spark, folder):
        return tree.files(pattern)
    log.warning(
        "tasks cannot open %s themselves, so Spark's driver holds its listing", folder
    )
    scan = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return scan.selectExpr(*_FILE_COLUMNS).union(_list_empty_files_in_scan(scan))


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte files under a folder, which `read_folder_stream` skips."""
    return (
        read_folder(spark, folder)
        .filter("size_bytes = 0")
        .withColumn("content", lit(b""))
    )


def build_file_stream_options(files_per_batch: int | None) -> dict:
    """Build file stream options that process every new file, however old its modification time."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files under a folder recursively as a stream."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, **build_file_stream_options(files_per_batch)
    )
    return reader.load(folder).selectExpr(*_FILE_COLUMNS)


def build_file_manifest(
    files: DataFrame, rules: InboxRules = InboxRules()
) -> DataFrame:
    """Return the path, name, role and size of each file."""
    size = (
        col("size_bytes")
        if "size_bytes" in files.columns
        else length("content").cast("bigint")
    )
    return files.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        rules.role().alias("role"),
        size.alias("size_bytes"),
    )
