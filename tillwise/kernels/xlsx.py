"""Parse one worksheet of an Office Open XML workbook (ECMA-376) into typed cells."""

import io
import math
import posixpath
import re
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import ZipFile

# (text, number, timestamp); exactly one is set.
Cell = tuple[str | None, float | None, datetime | None]

# IDs of the standard's built-in date and time number formats.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F)_")


def read_sheet(
    content: bytes, preferred_sheet: str | None
) -> tuple[str, dict[int, list[Cell | None]]]:
    """Read the preferred sheet, falling back to the first. Return its name and non-empty rows by 0-based index."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _parts_by_kind(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        sheets = workbook.findall("{*}sheets/{*}sheet")
        sheet = next(
            (sheet for sheet in sheets if sheet.get("name") == preferred_sheet),
            sheets[0],
        )
        rel_id = next(
            value for attribute, value in sheet.items() if attribute.endswith("}id")
        )
        decoder = _CellDecoder(
            archive, _parts_by_kind(archive, workbook_path), workbook
        )
        rows, row_idx = {}, -1
        with archive.open(
            _read_relationships(archive, workbook_path)[rel_id][1]
        ) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == f"{decoder.namespace}row":
                    row_idx = int(element.get("r", row_idx + 2)) - 1
                    if cells := decoder.row(element):
                        rows[row_idx] = cells
                    element.clear()
    return sheet.get("name"), rows


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    relationships = (
        ElementTree.fromstring(archive.read(rels_path))
        if rels_path in archive.namelist()
        else ()
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _parts_by_kind(archive: ZipFile, part_path: str) -> dict[str, str]:
    return dict(_read_relationships(archive, part_path).values())


class _CellDecoder:
    """Decode cells using the workbook's shared strings, date styles and date epoch."""

    def __init__(
        self,
        archive: ZipFile,
        part_paths: dict[str, str],
        workbook: ElementTree.Element,
    ):
        def read_part(part_type: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(part_paths[part_type])
                if part_type in part_paths
                else "<absent/>"
            )

        self.namespace = workbook.tag.removesuffix("workbook")
        self.strings = [
            self._text(item) for item in read_part("sharedStrings").findall("{*}si")
        ]
        styles = read_part("styles")
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode"))
            is_date_format[int(custom_format.get("numFmtId"))] = (
                re.search("[dmyhs]", symbols, re.IGNORECASE) is not None
            )
        self.date_styles = {
            index
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self.first_day = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def row(self, element: ElementTree.Element) -> list[Cell | None]:
        values, col_idx = {}, -1
        for cell in element.findall(f"{self.namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            col_idx = _column_index(letters) if letters else col_idx + 1
            if value := self._value(cell):
                values[col_idx] = value
        return [values.get(col_idx) for col_idx in range(max(values, default=-1) + 1)]

    def _value(self, cell: ElementTree.Element) -> Cell | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(self._text, cell.findall(f"{self.namespace}is")))
        elif not raw_value or cell_type == "e":
            return None
        elif cell_type == "n":
            return self._number(float(raw_value), int(cell.get("s", 0)))
        elif cell_type == "d":
            return None, None, datetime.fromisoformat(raw_value.rstrip("Z"))
        elif cell_type == "b":
            text = "TRUE" if raw_value in ("1", "true") else "FALSE"
        else:
            text = (
                self.strings[int(raw_value)]
                if cell_type == "s"
                else _unescape(raw_value)
            )
        return (text, None, None) if text else None

    def _number(self, number: float, style_idx: int) -> Cell | None:
        if not math.isfinite(number):
            return None
        if style_idx not in self.date_styles:
            return None, number, None
        try:
            return None, None, self.first_day + timedelta(seconds=round(number * 86400))
        except OverflowError:
            # Spreadsheets display out-of-range dates as errors.
            return None

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate plain text and rich-text runs, ignoring phonetic hints."""
        fragments = (
            node.findtext(f"{self.namespace}t", "")
            for node in (item, *item.findall(f"{self.namespace}r"))
        )
        return _unescape("".join(fragments))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    if len(letters) > 3:
        raise ValueError(f"there is no column {letters}")
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
