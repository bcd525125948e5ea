"""Helpers to build small XLSX workbooks and parse simple ones independently of the library."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indices shared by every generated workbook.
PLAIN, BUILT_IN_DATE, CUSTOM_DATE, MONEY = range(4)
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]#,##0&quot; dollars&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_text_workbook(rows: list[list[str | None]]) -> bytes:
    """Build a workbook of inline string cells. An empty list produces a blank row."""
    return build_workbook(
        "".join(
            f'<row r="{row_no}">{_text_cells_xml(row, row_no)}</row>'
            for row_no, row in enumerate(rows, 1)
        )
    )


def _text_cells_xml(row: list[str | None], row_no: int) -> str:
    return "".join(
        f'<c r="{chr(65 + col_idx)}{row_no}" t="inlineStr"><is><t>{html.escape(text)}</t></is></c>'
        for col_idx, text in enumerate(row)
        if text is not None
    )


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", options_xml: str = ""
) -> bytes:
    """Build a workbook with the given rows on its first tab, stored after a draft sheet."""
    draft_xml = f'<row r="1">{_text_cells_xml(["BOROUGH draft"], 1)}</row>'
    sheets_xml = '<sheets><sheet name="Sales" r:id="rId2"/><sheet name="Draft" r:id="rId1"/></sheets>'
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{options_xml}{sheets_xml}</workbook>'
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": _sheet_xml(draft_xml),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _sheet_xml(rows_xml: str) -> str:
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'


def read_workbook_with_regex(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Parse the first tab's rows with regexes. Only suitable for the test data workbooks."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_file = re.search(
        rf'Id="{rel_id}"[^>]*(sheet\d+\.xml)', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    rows: dict[int, dict[int, str]] = {}
    cell_pattern = re.compile(r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>', re.DOTALL)
    for col_letter, row_no, attributes, inner_xml in cell_pattern.findall(
        parts[f"xl/worksheets/{sheet_file}"]
    ):
        text = _strip_tags(inner_xml)
        if 't="s"' in attributes:
            text = _strip_tags(shared_strings[int(text)])
        elif attributes in (f' s="{BUILT_IN_DATE}"', f' s="{CUSTOM_DATE}"'):
            text = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(text) * 86400))
            )
        elif "inlineStr" not in attributes:
            text = f"{Decimal(text).normalize():f}"
        if text:
            rows.setdefault(int(row_no), {})[ord(col_letter) - 65] = text
    return [
        (row_no, [row.get(col_idx) for col_idx in range(max(row) + 1)])
        for row_no, row in rows.items()
    ]


def _strip_tags(xml: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", xml))
