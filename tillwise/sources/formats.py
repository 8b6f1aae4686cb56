"""CSV and JSON readers and writers for exchanging tables with spreadsheets and dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from tillwise.functions import quote_identifier
from tillwise.sources.manifests import current
from tillwise.sources.schemas import TableSchema
from tillwise.sources.storage import replacing

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
BYTE_ORDER_MARK = "\ufeff"
KEEP_NULL_FIELDS_OPTIONS = {"ignoreNullFields": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV, including a header row. Arrays and structs are serialised as JSON strings."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]
    flat_df = df.withColumns(
        {name: to_json(quote_identifier(name)) for name in nested_columns}
    )
    with replacing(df.sparkSession, path) as staging_path:
        flat_df.write.options(
            **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
        ).csv(staging_path)


def read_csv(
    spark: SparkSession, path: str, table_schema: TableSchema, splittable: bool = False
) -> DataFrame:
    """Read CSV, matching columns to the schema by header name. Unparseable values become null and their rows are kept.

    Set `splittable` if no value contains a line break, so that several tasks can read one large file in parallel.
    """
    return cast_csv_columns(
        spark.read.options(**CSV_OPTIONS, multiLine=not splittable).csv(
            current(spark, path)
        ),
        table_schema,
    )


def cast_csv_columns(raw_df: DataFrame, table_schema: TableSchema) -> DataFrame:
    """Conform the string columns of a batch or streaming CSV DataFrame to the schema's names and types."""
    raw_df = raw_df.toDF(
        *(header.removeprefix(BYTE_ORDER_MARK).strip('" ') for header in raw_df.columns)
    )
    column_types = {
        column: data_type
        for column, data_type in table_schema.columns.items()
        if column in raw_df.columns
    }
    return table_schema.conform(
        raw_df.withColumns(
            {
                column: raw_df[column].try_cast(data_type)
                for column, data_type in column_types.items()
            }
        )
    )


def _json_safe_value_sql(
    value_sql: str, data_type: DataType, decimals: int | None
) -> str:
    if isinstance(data_type, DoubleType | FloatType):
        rounded_sql = (
            value_sql if decimals is None else f"round({value_sql}, {decimals})"
        )
        return f"if(abs({value_sql}) < double('inf'), {rounded_sql}, NULL)"
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, item -> {_json_safe_value_sql('item', data_type.elementType, decimals)})"
    if isinstance(data_type, StructType):
        return f"if({value_sql} IS NULL, NULL, {_json_safe_struct_sql(data_type, f'{value_sql}.', decimals)})"
    return value_sql


def _json_safe_struct_sql(schema: StructType, prefix: str, decimals: int | None) -> str:
    fields = (
        f"{_json_safe_value_sql(prefix + quote_identifier(f.name), f.dataType, decimals)} AS {quote_identifier(f.name)}"
        for f in schema
    )
    return f"struct({', '.join(fields)})"


def to_json_safe_struct(df: DataFrame, decimals: int | None = None) -> Column:
    """Return all columns as a struct that is valid in strict JSON, replacing NaN and infinity with null at any depth."""
    return expr(_json_safe_struct_sql(df.schema, "", decimals))


def write_json(df: DataFrame, path: str, decimals: int | None = None) -> None:
    """Overwrite `path` with one strict JSON record per row, keeping null fields and optionally rounding floats."""
    records = df.select(to_json_safe_struct(df, decimals).alias("record")).select(
        "record.*"
    )
    with replacing(df.sparkSession, path) as staging_path:
        records.write.options(**KEEP_NULL_FIELDS_OPTIONS).json(staging_path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read strict JSON with the given schema, failing on malformed records."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", allowNonNumericNumbers=False)
        .json(current(spark, path))
    )
