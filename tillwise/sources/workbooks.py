"""Parse binary workbook files into typed tables.

Python workers only decode cells. Header detection, validation and type casting use Spark joins and expressions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.dates import month_start, parse_reporting_month
from tillwise.functions.numbers import format_decimal, parse_decimal, parse_integer
from tillwise.functions.text import normalise_name, trimmed
from tillwise.kernels.xlsx import read_sheet
from tillwise.session import get_input_size_bytes, repartition_for_compute, stage
from tillwise.sources.inbox import InboxRules
from tillwise.sources.schemas import (
    REDEMPTION_HEADERS,
    SALES_HEADERS,
    TRANSACTION_HEADERS,
)

ROWS_PER_BATCH = 10_000

_CELL_TYPE = pa.struct(
    [
        ("text_value", pa.string()),
        ("number_value", pa.float64()),
        ("time_value", pa.timestamp("us")),
    ]
)
_SHEET_ROW_TYPE = pa.struct(
    [
        ("file_path", pa.string()),
        ("sheet_name", pa.string()),
        ("sheet_row", pa.int64()),
        ("cells", pa.list_(_CELL_TYPE)),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class SheetLayout:
    """The header row index, column-to-header mapping and required columns for a workbook role."""

    header_row: int
    headers: Mapping[str, str]
    required: tuple[str, ...]


SHEET_LAYOUTS = {
    "mall": SheetLayout(0, REDEMPTION_HEADERS, ("receipt_no",)),
    "brand": SheetLayout(0, REDEMPTION_HEADERS, ("receipt_no",)),
    "transactions": SheetLayout(0, TRANSACTION_HEADERS, ("receipt_no",)),
    "gto": SheetLayout(7, SALES_HEADERS, tuple(SALES_HEADERS)),
}


def _decode_file(
    path: str, content: bytes, preferred_sheet: str | None
) -> Iterator[tuple]:
    try:
        sheet_name, rows = read_sheet(content, preferred_sheet)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise many exception types, so treat everything except MemoryError as a bad file.
        yield path, None, None, None, f"{type(error).__name__}: {error}"
        return
    yield path, sheet_name, None, None, None
    for row_index, cells in rows.items():
        yield path, sheet_name, row_index, cells, None


def _decode_files(
    batches: Iterator[pa.RecordBatch], preferred_sheet: str | None
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns))
    rows = (
        row
        for path, content in files
        for row in _decode_file(path.as_py(), content.as_py(), preferred_sheet)
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _SHEET_ROW_TYPE))


def read_sheet_rows(files: DataFrame, preferred_sheet: str | None = None) -> DataFrame:
    """Read the rows of each file's preferred or first sheet, plus one metadata row per file with a null `sheet_row`.

    The metadata row holds the `error` if the file is unreadable. Zip archives are not splittable, so each file is
    decoded by a single task; the XLSX format limits a sheet to 1,048,576 rows.
    """
    schema = from_arrow_schema(pa.schema(_SHEET_ROW_TYPE), prefer_timestamp_ntz=True)
    decode = partial(_decode_files, preferred_sheet=preferred_sheet)
    total_bytes = (
        files.agg(F.sum("size_bytes")).first()[0]
        if "size_bytes" in files.columns
        else get_input_size_bytes(files)
    )
    contents_df = repartition_for_compute(
        files.select("file_path", "content"), "file_path", size_bytes=total_bytes or 0
    )
    return contents_df.mapInArrow(decode, schema)


def explode_cells(rows_df: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-null cell."""
    cells_df = rows_df.selectExpr(
        "file_path",
        "sheet_row",
        "posexplode(cells) AS (sheet_column, cell)",
        "sheet_name",
    )
    return cells_df.where("cell IS NOT NULL").select(
        "file_path", "sheet_row", "sheet_column", "sheet_name", "cell.*"
    )


def get_unreadable_files(rows_df: DataFrame) -> DataFrame:
    return rows_df.where("error IS NOT NULL").selectExpr("file_path", "error AS reason")


def cell_text(cell: Column) -> Column:
    """Return a text or numeric cell as a string, or null for a date cell."""
    return coalesce(cell["text_value"], format_decimal(cell["number_value"]))


def _format_cell_as_text(cell: Column) -> Column:
    """Format a cell of any type as a string, using ISO format for dates."""
    return coalesce(cell_text(cell), cell["time_value"].cast("string"))


def to_text_grid(rows_df: DataFrame) -> DataFrame:
    """Convert sheet rows to the schema of the yearly export archive. An unreadable file becomes one empty row."""
    return rows_df.where("sheet_row IS NOT NULL OR error IS NOT NULL").select(
        "file_path",
        expr("coalesce(sheet_row, 0) AS sheet_row"),
        coalesce(transform("cells", _format_cell_as_text), array()).alias("cells"),
    )


class WorkbookLoader:
    """Load the inbox workbooks whose role is in `layouts`, decoding each once and validating it against its layout."""

    def __init__(
        self,
        files: DataFrame,
        layouts: Mapping[str, SheetLayout] = SHEET_LAYOUTS,
        rules: InboxRules = InboxRules(),
    ):
        self._layouts = layouts
        role = rules.role()
        self._rows = stage(
            read_sheet_rows(files.where(role.isin(list(layouts)))).withColumn(
                "role", role
            )
        )
        self._header_row = self._by_role(lambda layout: layout.header_row)
        self._files = stage(self._check_files())

    def _by_role(self, getter) -> Column:
        return coalesce(
            *(
                when(expr(f"role = '{role}'"), lit(getter(layout)))
                for role, layout in self._layouts.items()
            )
        )

    def _check_files(self) -> DataFrame:
        header_names = transform(
            "cells", lambda cell: trimmed(cell["text_value"])
        ).alias("headers")
        headers_df = self._rows.where(col("sheet_row") == self._header_row).select(
            "file_path", header_names
        )
        files = self._rows.where("sheet_row IS NULL").join(
            headers_df, "file_path", "left"
        )
        actual_headers = expr("coalesce(headers, array())")
        expected_headers = self._by_role(lambda layout: list(layout.headers.values()))
        required_headers = self._by_role(
            lambda layout: [layout.headers[column] for column in layout.required]
        )
        checked_df = files.withColumns(
            {
                "absent": array_except(expected_headers, actual_headers),
                "vital": array_except(required_headers, actual_headers),
            }
        )
        return checked_df.selectExpr(
            "file_path",
            "role",
            "headers",
            """CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN size(vital) > 0 THEN 'missing_columns'
                    ELSE 'loaded' END AS status""",
            "coalesce(error, if(size(absent) > 0, 'no column ' || array_join(absent, ', '), NULL)) AS reason",
        )

    def ledger(self) -> DataFrame:
        """Return each file's `role`, `status`, loaded row count (`n_rows`) and any error or warning (`reason`)."""
        row_counts_df = self._body().groupBy("file_path").count()
        return self._files.join(row_counts_df, "file_path", "left").selectExpr(
            "file_path",
            "role",
            "status",
            "if(status = 'loaded', coalesce(count, 0), 0) AS n_rows",
            "reason",
        )

    def _body(self) -> DataFrame:
        return self._rows.where(col("sheet_row") > self._header_row)

    def _cells(self, role: str) -> DataFrame:
        """Map the cells of a role's loaded files to columns by header, using the leftmost if a header is duplicated."""
        headers = self._layouts[role].headers
        header_positions = (
            array_position("headers", header).alias(column)
            for column, header in headers.items()
        )
        loaded_df = self._files.where(f"role = '{role}' AND status = 'loaded'").select(
            "file_path", *header_positions
        )
        rows_df = self._body().where(f"role = '{role}'").join(loaded_df, "file_path")
        return rows_df.selectExpr(
            "file_path",
            "sheet_row",
            *(f"get(cells, int({name}) - 1) AS {name}" for name in headers),
        )

    def raw_rows(self, role: str) -> DataFrame:
        """Return a role's rows with every cell formatted as a string."""
        return self._cells(role).withColumns(
            {
                name: _format_cell_as_text(col(name))
                for name in self._layouts[role].headers
            }
        )

    def redemptions(self, source: str) -> DataFrame:
        text_cols = {name: cell_text(col(name)) for name in REDEMPTION_HEADERS}
        rows_df = self._cells(source).withColumns(
            text_cols | {"redeem_date": _format_cell_as_text(col("redeem_date"))}
        )
        return rows_df.withColumn("sr_no", parse_integer("sr_no"))

    def transactions(self) -> DataFrame:
        text_cols = (
            cell_text(col(name)).alias(name)
            for name in ("receipt_no", "outlet_name", "transaction_type")
        )
        return self._cells("transactions").select(*text_cols, self._amount("amount"))

    def sales(self) -> DataFrame:
        """Return sales report rows, with null for any shop name, month or amount that cannot be parsed."""
        month = coalesce(
            month_start(col("gto_reporting_month.time_value")),
            parse_reporting_month("gto_reporting_month.text_value"),
        )
        shop_name = normalise_name("shop_name.text_value")
        return self._cells("gto").select(
            "file_path",
            "sheet_row",
            shop_name.alias("shop_name"),
            month.alias("month_start"),
            self._amount("gto_amount"),
        )

    @staticmethod
    def _amount(column: str) -> Column:
        return coalesce(
            f"{column}.number_value", parse_decimal(f"{column}.text_value")
        ).alias(column)
