"""Build XLSX files for tests."""

import io
import re
import zipfile
from datetime import date
from xml.sax.saxutils import escape, quoteattr

from supplyplan.sources.layouts import LAYOUTS, SheetLayout

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell style 0 is General and 1 is the built-in date format. These custom formats start at index 2.
CUSTOM_FORMATS = [r"dd\.mm\.yyyy", '0.0 "days"', "[Red]0.00", "h:mm", "[$-409]mmm"]


class RawXmlCell(str):
    """Raw cell XML, inserted verbatim after the cell reference attribute."""


def build_workbook(
    sheets: dict[str, list[list]], replace: dict[str, str | None] | None = None
) -> bytes:
    """Build a workbook with sheets stored in reverse order. ``replace`` overrides ZIP members, or drops those set to None."""
    shared_strings: dict[str, int] = {}
    sheet_ids = range(len(sheets), 0, -1)
    members = {
        f"xl/worksheets/sheet{n}.xml": _build_sheet_xml(rows, shared_strings)
        for n, rows in zip(sheet_ids, sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="tab{n}"/>'
        for n, name in zip(sheet_ids, sheets)
    )
    relationships = [
        (f"tab{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids
    ]
    relationships += [
        ("s1", "styles", "/xl/styles.xml"),
        ("s2", "sharedStrings", "sharedStrings.xml"),
    ]
    formats_by_id = dict(enumerate(CUSTOM_FORMATS, start=164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in formats_by_id.items()
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, *formats_by_id))
    shared_strings_xml = "".join(
        f"<si><t>{_escape_cell_text(text)}</t></si>" for text in shared_strings
    )
    members |= {
        "_rels/.rels": _build_relationships_xml(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": _part(
            "styleSheet",
            f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
        ),
        "xl/sharedStrings.xml": _part("sst", shared_strings_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in (members | (replace or {})).items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()


def build_sheet_from_table(
    layout: SheetLayout, rows: list[dict], periods: list = ()
) -> list[list]:
    """Arrange table rows in the given sheet layout, with their ``cells`` values under the ``periods`` headers."""
    columns = (
        {"Part": "component", **layout.headers}
        if layout.table == "supplier_grid"
        else layout.headers
    )
    left_padding = [date(2024, 10, 14)] * (layout.first_column - 1)
    banner_rows = [[*left_padding, "banner", 1.0]] * (layout.header_row - 1)
    data_rows = [
        [*map(row.get, columns.values()), *(val for _, val in row.get("cells", ()))]
        for row in rows
    ]
    return banner_rows + [
        left_padding + row for row in ([*columns, *periods], *data_rows)
    ]


def build_inbox_workbook(
    folder: str, *sheet_rows: list[dict], periods: list = ()
) -> bytes:
    """Build a workbook in an inbox folder's layout from one list of rows per sheet."""
    sheets = zip(LAYOUTS[folder], sheet_rows)
    return build_workbook(
        {
            layout.name or "Export": build_sheet_from_table(layout, rows, periods)
            for layout, rows in sheets
        }
    )


def _escape_cell_text(text: str) -> str:
    """Escape cell text, using ``_xHHHH_`` for XML-unsafe characters and underscores that would start an escape sequence."""
    unsafe_pattern = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
    return escape(re.sub(unsafe_pattern, lambda match: f"_x{ord(match[0]):04X}_", text))


def _part(tag: str, content: str) -> str:
    return f'<{tag} xmlns="{SPREADSHEETML_NS}">{content}</{tag}>'


def _build_relationships_xml(relationships: list[tuple]) -> str:
    entries = (
        f'<Relationship Id="{rel_id}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'


def _build_sheet_xml(rows: list[list], shared_strings: dict[str, int]) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        non_null_cells = (
            (index, value) for index, value in enumerate(row) if value is not None
        )
        cells_xml = "".join(
            f'<c r="{_to_column_letters(index)}{row_number}"{_cell(value, shared_strings)}</c>'
            for index, value in non_null_cells
        )
        row_elements.append(
            f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""
        )
    return _part("worksheet", f"<sheetData>{''.join(row_elements)}</sheetData>")


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _cell(value, shared_strings: dict[str, int]) -> str:
    if isinstance(value, RawXmlCell):
        return value
    if isinstance(value, str):
        return f' t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
    if isinstance(value, bool):
        return f' t="b"><v>{value:d}</v>'
    if isinstance(value, date):
        return f' s="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value!r}</v>" if value == value else ' t="e"><v>#N/A</v>'
