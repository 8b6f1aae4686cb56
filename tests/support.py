"""Test helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tillwise.functions.text import WHITE_SPACE
from tillwise.queries import duckdb_sql
from tillwise.session import get_scratch_folder
from tillwise.sources.schemas import TableSchema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(
    folder: Path,
    table: TableSchema,
    rows: Iterable[tuple | dict],
    part: str | None = None,
) -> None:
    """Write a raw table as a single Parquet file, or add a named part file to its folder."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    path = folder / f"{table.name}.parquet" / (f"{part}.parquet" if part else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def link_tables(source: str, folder: Path, *tables: TableSchema) -> str:
    """Symlink the given tables from `source` into a raw data folder and return its path."""
    folder.mkdir(exist_ok=True)
    for table in tables:
        (folder / f"{table.name}.parquet").symlink_to(f"{source}/{table.name}.parquet")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def list_staged_tables(spark: SparkSession) -> set[Path]:
    return set(Path(get_scratch_folder(spark).removeprefix("file:")).glob("staged-*"))


def read_rows(folder: str, table: TableSchema) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


@cache
def stated(folder: str, name: str) -> list[Row]:
    """Run the named DuckDB query on the Parquet tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = connection.sql(duckdb_sql.build_statement(name))
        return [Row(*result.columns)(*row) for row in result.fetchall()]


def normalise_key(name: str | None) -> str:
    return (name or "").strip(WHITE_SPACE).lower()


def month(offset: int, start: date = date(2021, 1, 1)) -> date:
    years, month_index = divmod(start.month - 1 + offset, 12)
    return date(start.year + years, month_index + 1, 1)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def _sort_key(row) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [float(f"{value:.7g}") for value in floats], floats


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within `tolerance`."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


class RawCell(str):
    """Raw XML attributes and content for a cell that cannot be expressed as a plain value."""


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format with date letters only in literals.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def build_workbook(from_1904: bool = False, **sheets: list[list]) -> bytes:
    """Build an .xlsx file from the given sheets, using shared strings and omitting None cells and empty rows."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        return f"><v>{value}</v>"

    def render_row(row_number: int, values: list) -> str:
        cells = (
            f'<c r="{chr(65 + i)}{row_number}" {render_cell(v)}</c>'
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    def render_sheet(rows: list[list]) -> tuple[str, str]:
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        return (
            "worksheet",
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        )

    parts = {
        f"worksheets/tab{len(sheets) - index}.xml": render_sheet(rows)
        for index, rows in enumerate(sheets.values())
    }
    parts["styles.xml"] = "styles", _STYLES_XML
    parts["sharedStrings.xml"] = (
        "sharedStrings",
        f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="rId{index}"/>' for index, name in enumerate(sheets)
    )
    workbook_xml = (
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    relationships_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for index, (path, (part_type, _)) in enumerate(parts.items())
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for path, (_, part_xml) in parts.items():
            archive.writestr(f"xl/{path}", part_xml)
    return buffer.getvalue()
