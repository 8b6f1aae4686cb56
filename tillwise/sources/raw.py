"""Batch and streaming readers for the raw input tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from tillwise.errors import MissingInputError
from tillwise.session import apply_defaults, run_concurrently, exists
from tillwise.sources.formats import CSV_OPTIONS, read_csv, cast_csv_columns
from tillwise.sources.inbox import build_file_stream_options, read_folder
from tillwise.sources.schemas import WORKBOOK_FILES, TableSchema

# Session config declaring that the raw CSV tables contain no multiline values, so their files can be split.
SPLITTABLE_CSV_CONF = "spark.tillwise.csv.splittable"

# One sentinel value per streamed data type, chosen so that it never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'<this column is absent from the file>'",
    "binary": "X'00AB5E4700AB5E47'",
    "bigint": "-9223372036854775801L",
    "double": "-1.2345678E300D",
    "date": "DATE '1601-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.789'",
}


class RawTables:
    """Read tables from a folder where each is a file or subfolder named `<table>.parquet` or `<table>.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[TableSchema, DataFrame | None] = {}

    def optional(self, table: TableSchema) -> DataFrame | None:
        """Return the table conformed to its declared schema, or None if it does not exist."""
        return self.several(table)[0]

    def several(self, *tables: TableSchema) -> list[DataFrame | None]:
        """Like `optional` for multiple tables, listing their files and validating their columns concurrently."""
        unopened = [table for table in tables if table not in self._opened]
        self._opened.update(
            zip(
                unopened,
                run_concurrently(
                    self.spark, *(partial(self._open, table) for table in unopened)
                ),
            )
        )
        return [self._opened[table] for table in tables]

    def required(self, table: TableSchema) -> DataFrame:
        df = self.optional(table)
        if df is None:
            raise MissingInputError(f"there is no {table.name} table in {self.folder}")
        return df

    def present(self, *tables: TableSchema) -> list[DataFrame]:
        """Return the requested tables, skipping any that do not exist."""
        return [df for df in self.several(*tables) if df is not None]

    def some_of(self, *tables: TableSchema) -> list[DataFrame]:
        """Like `present`, but raise `MissingInputError` if none of the tables exist."""
        dfs = self.present(*tables)
        if not dfs:
            raise MissingInputError(
                f"there is none of {', '.join(table.name for table in tables)} in {self.folder}"
            )
        return dfs

    def inbox(self, pattern: str = "*.xlsx") -> DataFrame:
        """Return the `workbook_files` table, falling back to the files under the folder that match `pattern`."""
        files_df = self.optional(WORKBOOK_FILES)
        return (
            read_folder(self.spark, self.folder, pattern)
            if files_df is None
            else files_df
        )

    def stream(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive.

        A micro-batch fails if a Parquet file is missing a required column or a CSV file's header differs from
        the others. Nothing from the failed batch is committed, so the file is picked up once it has been fixed.
        """
        reader = self.spark.readStream.options(
            **build_file_stream_options(files_per_batch)
        )
        path = f"{self.folder}/{table.name}"
        # Use a glob so the path can match a single file, a folder, or a folder that does not exist yet.
        if exists(self.spark, f"{path}.csv") and not exists(
            self.spark, f"{path}.parquet"
        ):
            options = CSV_OPTIONS | {
                "multiLine": not self._splittable_csv(),
                "enforceSchema": False,
            }
            header_schema = self.spark.read.options(**options).csv(f"{path}.csv").schema
            return cast_csv_columns(
                reader.schema(header_schema)
                .options(**options)
                .csv(f"{self.folder}/{{{table.name}.csv}}"),
                table,
            )
        stream_df = reader.schema(_schema_with_sentinel_defaults(table)).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )
        return table.conform(stream_df.filter(_has_required_columns(table)))

    def _splittable_csv(self) -> bool:
        return self.spark.conf.get(SPLITTABLE_CSV_CONF, "false").lower() == "true"

    def _open(self, table: TableSchema) -> DataFrame | None:
        path = f"{self.folder}/{table.name}"
        if exists(self.spark, f"{path}.parquet"):
            return table.conform(self.spark.read.parquet(f"{path}.parquet"))
        if exists(self.spark, f"{path}.csv"):
            return read_csv(self.spark, f"{path}.csv", table, self._splittable_csv())
        return None


def _get_missing_column_sentinels(table: TableSchema) -> dict[str, str]:
    return {
        name: _MISSING_COLUMN_SENTINELS[dtype]
        for name, dtype in table.columns.items()
        if name not in table.optional
    }


def _schema_with_sentinel_defaults(table: TableSchema) -> StructType:
    """Build a schema in which a required column missing from a file reads as its sentinel instead of null."""
    schema = StructType.fromDDL(table.ddl)
    for name, sentinel in _get_missing_column_sentinels(table).items():
        schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
    return schema


def _has_required_columns(table: TableSchema) -> Column:
    checks = (
        when(col(name) == expr(sentinel), name)
        for name, sentinel in _get_missing_column_sentinels(table).items()
    )
    missing_columns = concat_ws(", ", *checks)
    message = concat(
        lit(f"a file of {table.name} lacks required columns: "), missing_columns
    )
    return when(missing_columns == "", True).otherwise(raise_error(message))
