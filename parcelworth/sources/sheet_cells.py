"""Read cell values as strings from a workbook's first sheet (Office Open XML, ECMA-376)."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

SheetRow = tuple[int, list[str | None]]

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Sheet size limits and built-in date and time number format IDs, as defined by the standard.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_first_sheet_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield each non-empty row's number and cells, from column A to its last non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        links = _read_relationships(archive, workbook_path)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        relationship_id = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ][0]
        reader = _CellReader(archive, workbook, links)

        row_no = 0
        for row in _iter_elements(archive, links[relationship_id], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= _MAX_ROWS:
                raise ValueError(f"Row {row_no} lies outside the sheet.")
            if cells := reader.cells(row):
                yield row_no, cells


class _CellReader:
    def __init__(
        self, archive: zipfile.ZipFile, workbook: Element, links: dict[str, str]
    ):
        strings_path = links.get("sharedStrings")
        styles_path = links.get("styles")
        self.shared = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_path, "si")
            ]
            if strings_path
            else []
        )
        self.date_styles = (
            _find_date_styles(archive.read(styles_path)) if styles_path else set()
        )
        self.counts_from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.findall("{*}workbookPr")
        )

    def cells(self, row: Element) -> list[str | None]:
        text_by_column, column_no = {}, 0
        for cell in row:
            column_no = (
                _column_number(cell.get("r")) if cell.get("r") else column_no + 1
            )
            if text := self._cell_text(cell):
                text_by_column[column_no] = text
        return [
            text_by_column.get(column_no)
            for column_no in range(1, max(text_by_column, default=0) + 1)
        ]

    def _cell_text(self, cell: Element) -> str | None:
        namespace = cell.tag.removesuffix("c")
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _extract_text(item) for item in cell.findall(f"{namespace}is")
            )
        value = cell.findtext(f"{namespace}v")
        if not value or cell_type in ("str", "e"):
            return value
        if cell_type == "s":
            return self.shared[int(value)]
        if cell_type == "b":
            return "true" if value == "1" else "false"
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if int(cell.get("s", 0)) in self.date_styles:
            return self._date_text(value)
        return _format_number(value)

    def _date_text(self, value: str) -> str:
        days = float(value)
        if self.counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel wrongly treats 1900 as a leap year: serial 60 is the nonexistent 1900-02-29.
            epoch = datetime(1899, 12, 31 if days < 60 else 30)
        try:
            return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return _format_number(value)


def _format_number(value: str) -> str:
    if value.isdigit():
        return value.lstrip("0") or "0"
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")


def _extract_text(item: Element) -> str:
    """Extract the plain or rich text of a string item, excluding phonetic hints."""
    runs = [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(content: bytes) -> set[int]:
    styles = ElementTree.fromstring(content)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERAL.sub("", custom_format.attrib["formatCode"]).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = not set(
            "dmyhs"
        ).isdisjoint(symbols)
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        style_index
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"Cell {cell_ref} lies outside the sheet.")
    return number


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    links = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        links[link.attrib["Id"]] = links[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return links


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's elements with the given tag, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()
