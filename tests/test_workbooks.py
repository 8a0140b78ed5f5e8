"""Test workbook parsing and validation. The corrupt files used here are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplyplan.plans import workbooks as jobs
from supplyplan.sinks.reports import open_report
from supplyplan.sources import xlsx
from supplyplan.sources.layouts import GRID_HEADERS, MASTER_HEADERS
from supplyplan.sources.workbooks import read_inbox
from tests.support.compare import rows
from tests.support.tables import build_month_cells, write_tables
from tests.support.workbooks import (
    SPREADSHEETML_NS,
    OFFICE_RELATIONSHIPS_NS,
    RawXmlCell,
    build_inbox_workbook,
    build_workbook,
)

MONDAY = date(2024, 10, 14)
SHEET_XML_PATH = "xl/worksheets/sheet1.xml"


@pytest.mark.parametrize(
    "cell, expected",
    [
        (" text\r\n待 ", (" text\r\n待 ", None, None)),
        ("12", ("12", None, None)),
        (False, ("False", None, None)),
        (0, (None, 0.0, None)),
        (MONDAY, (None, None, MONDAY)),
        (RawXmlCell(' s="2"><v>45579.9</v>'), (None, None, MONDAY)),
        (RawXmlCell(' s="3"><v>5</v>'), (None, 5.0, None)),
        (RawXmlCell(' s="4"><v>5</v>'), (None, 5.0, None)),
        (RawXmlCell(' s="5"><v>0.5</v>'), (None, 0.5, None)),
        (RawXmlCell(' s="6"><v>45579</v>'), (None, None, MONDAY)),
        (RawXmlCell(' s="1"><v>1e12</v>'), (None, 1e12, None)),
        (RawXmlCell(' t="d"><v>2024-10-14T08:00:00</v>'), (None, None, MONDAY)),
        (RawXmlCell("><f>1+1</f><v>2</v>"), (None, 2.0, None)),
        (RawXmlCell(' t="str"><f>A1</f><v>result</v>'), ("result", None, None)),
        (
            RawXmlCell(
                ' t="inlineStr"><is><r><t>a </t></r><r><t>b</t></r><rPh><t>x</t></rPh></is>'
            ),
            ("a b", None, None),
        ),
        (RawXmlCell(' t="e"><v>#REF!</v>'), None),
        (RawXmlCell(' t="s"><v>99</v>'), None),
        (RawXmlCell(' s="1">'), None),
        ("", None),
    ],
)
def test_parses_cell_values(cell, expected):
    ((row_no, cells),) = xlsx.Workbook(
        build_workbook({"Tab": [[], [None, cell, 1]]})
    ).rows("Tab")
    assert (row_no, cells) == (
        2,
        [None, expected and (*expected, cell is False), (None, 1.0, None, False)],
    )


CELL_TEXT_STRATEGY = st.text(min_size=1) | st.sampled_from(
    ["_x000D_", "_x005F_x0041_", "_xD83D_"]
)
CELL_VALUE_STRATEGY = (
    st.none()
    | CELL_TEXT_STRATEGY
    | st.dates()
    | st.floats(allow_nan=False, allow_infinity=False)
)


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(CELL_VALUE_STRATEGY, max_size=30), max_size=4))
def test_sheet_round_trip_preserves_values(sheet):
    actual = {
        (row_no, column_no): next(value for value in cell if value is not None)
        for row_no, cells in xlsx.Workbook(build_workbook({"Tab": sheet})).rows("Tab")
        for column_no, cell in enumerate(cells, start=1)
        if cell
    }
    written = {
        (r, c): value
        for r, row in enumerate(sheet, start=1)
        for c, value in enumerate(row, start=1)
    }
    assert actual == {
        position: value for position, value in written.items() if value is not None
    }


def test_infers_missing_cell_references_and_supports_1904_date_system():
    workbook_xml = f"""<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><workbookPr date1904="1"/>
               <sheets><sheet name="Tab" r:id="tab1"/></sheets></workbook>"""
    sheet_xml = f"""<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>
                <row r="4"/><row><c/><c s="1"><v>1</v></c></row></sheetData></worksheet>"""
    content = build_workbook(
        {"Tab": []}, {"xl/workbook.xml": workbook_xml, SHEET_XML_PATH: sheet_xml}
    )
    assert list(xlsx.Workbook(content).rows("Tab")) == [
        (5, [None, (None, None, date(1904, 1, 2), False)])
    ]


def test_reads_first_sheet_of_each_file_and_reports_corrupt_files(spark, tmp_path):
    padding = [None] * 27
    valid_workbook = build_workbook(
        {
            "First": [["Name", 7, *padding, "Far"], [], ["a", MONDAY, *padding, 1.5]],
            "Second": [[], [1]],
        }
    )
    files = {
        "good.xlsx": valid_workbook,
        "deep/er/headless.XLSX": build_workbook({"Only": [[], [], [True]]}),
        "cut.xlsx": valid_workbook[:-40],
        "text.xlsx": b"Name;Far",
        "torn.xlsx": build_workbook(
            {"First": [[], [1]], "Second": []},
            {SHEET_XML_PATH: "<worksheet><sheetData>"},
        ),
        "gap.xlsx": build_workbook(
            {"First": [[], [1]], "Second": []}, {SHEET_XML_PATH: None}
        ),
        "empty.xlsx": b"",
        "7/orders/also empty.XLSX": b"",
        "7/orders/empty.txt": b"",
        "notes.txt": b"not a workbook",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    cells_df = jobs.scan_first_sheet(spark, tmp_path / "in", tmp_path)

    assert rows(cells_df.drop("file_id")) == [
        (3, 1, "good.xlsx", "First", "Name", "a", None, None),
        (3, 1, "headless.XLSX", "Only", None, "True", None, None),
        (3, 2, "good.xlsx", "First", None, None, None, MONDAY),
        (3, 30, "good.xlsx", "First", "Far", None, 1.5, None),
    ]
    invalid_files_df = open_report(
        spark, tmp_path / "First_sheets_16102024_2000"
    ).read_table("Faulty_files")
    assert rows(invalid_files_df, "desk_id folder file_name") == [
        *(
            (0, "in", f"{name}.xlsx")
            for name in ("cut", "empty", "gap", "text", "torn")
        ),
        (7, "orders", "also empty.XLSX"),
    ]


def test_desk_directories_get_distinct_desk_ids(spark, tmp_path):
    for desk in ("7", "north", "south", "."):
        (tmp_path / "2024" / desk / "grid").mkdir(parents=True)
        (tmp_path / "2024" / desk / "grid" / f"from {desk}.xlsx").write_bytes(
            build_workbook({"Tab": []})
        )
    desk_ids = dict(
        rows(
            read_inbox(spark, tmp_path / "2024").where("folder = 'grid'"),
            "file_name desk_id",
        )
    )
    assert (
        desk_ids["from 7.xlsx"],
        desk_ids["from ..xlsx"],
        len(set(desk_ids.values())),
    ) == (7, 0, 4)


def test_reads_all_rows_of_large_sheet_across_chunks(spark, tmp_path):
    row_count = xlsx.ROWS_PER_BATCH + xlsx.ROWS_PER_PART + 1
    master = build_inbox_workbook(
        "groups", [{"usage_qty": qty} for qty in range(row_count)]
    )
    data_dir = write_tables(
        tmp_path, workbook_inbox=[{"folder": "groups", "file_bytes": master}]
    )
    assert rows(jobs.scan_named_sheet(spark, data_dir), "row_no usage_qty") == [
        (n + 2, n) for n in range(row_count)
    ]


def test_ledger_columns_are_resolved_by_header_and_typed(spark, tmp_path):
    sheet = [
        ["QTY", "GROUP", "GROUP", "ETD_DATE_WEEK", "IN_SAP", "Extra"],
        [5, " G1", "second", MONDAY, True],
        ["5", None, "second", 45579, MONDAY, "nothing of the right type"],
        [-1.5, 4711, None, "2024-10-14", 12.5],
        [None, 1e21, None, None, 1e-7],
    ]
    inbox = [
        {
            "folder": "ledger",
            "file_bytes": build_workbook({"INFO": [], "supply_requested": sheet}),
        },
        {"folder": "orders", "file_bytes": build_workbook({"supply_requested": sheet})},
    ]
    ledger_df = jobs.scan_ledger_sheets(
        spark, write_tables(tmp_path, workbook_inbox=inbox), tmp_path
    )

    assert rows(ledger_df, "row_no kind group_id supplier etd qty in_sap") == [
        (2, "requested", " G1", None, MONDAY, 5.0, "True"),
        (4, "requested", "4711", None, None, -1.5, "12.5"),
        (5, "requested", "1" + "0" * 21, None, None, None, "0.0000001"),
    ]
    (invalid_file,) = (
        open_report(spark, tmp_path / "Ledger_sheets_16102024_2000")
        .read_table("Faulty_files")
        .collect()
    )
    assert invalid_file.verdict == "missing_sheet" and {
        "supply_confirmed",
        "SUPPLIER",
    } <= set(invalid_file.missing)


def test_supplier_grid_scan_skips_leading_rows_and_columns(spark, tmp_path):
    leading_cells = ["Supplier", MONDAY, None, None]
    sheet = [
        [None] * 7 + [MONDAY],
        [None] * 7 + [9],
        [
            *leading_cells,
            MONDAY,
            "date",
            "Supplier",
            date(2024, 9, 2),
            "2024-10-21",
            MONDAY,
        ],
        ["x", 9, None, None, 4711, "Commit: C", "Acme", 0, 9, "9"],
        [*leading_cells, True, False, None, None, None, 2.5],
    ]
    inbox = [
        {
            "folder": "grid",
            "file_name": "grid.xlsx",
            "file_bytes": build_workbook({"SUPPLY": sheet}),
        }
    ]
    assert rows(
        jobs.scan_supplier_grid(spark, write_tables(tmp_path, workbook_inbox=inbox))
    ) == [
        (
            1,
            4,
            8,
            "grid.xlsx",
            "4711",
            None,
            "Commit: C",
            "Acme",
            date(2024, 9, 2),
            0.0,
        ),
        (1, 5, 10, "grid.xlsx", None, None, None, None, MONDAY, 2.5),
    ]


def test_layout_check_assigns_first_matching_verdict_to_each_file(spark, tmp_path):
    master = build_inbox_workbook("groups", [])
    months = [header for header, _ in build_month_cells(date(2024, 4, 1), *[0] * 7)]
    week_in_column_e = build_workbook(
        {"SUPPLY": [[], [], [None] * 4 + [MONDAY, *GRID_HEADERS]]}
    )
    cases = [
        ("groups", master, 1, "ok", False, None),
        ("groups", master, 2, "ok", False, None),
        ("groups", master, 2, "ok", True, None),
        ("groups", master, 0, "ok", False, None),
        (
            "groups",
            build_workbook({"Groups": [list(MASTER_HEADERS)]}),
            3,
            "missing_sheet",
            False,
            ["groups"],
        ),
        (
            "groups",
            build_workbook({"groups": [list(MASTER_HEADERS)[1:]]}),
            3,
            "missing_column",
            False,
            ["GROUP"],
        ),
        ("groups", b"", 3, "unreadable", False, ["BadZipFile: File is not a zip file"]),
        ("misc", b"", 0, "unknown_folder", False, ["misc"]),
        ("Groups", master, 0, "unknown_folder", False, ["Groups"]),
        (
            "forecast",
            build_workbook({"Empty": []}),
            0,
            "missing_column",
            False,
            ["Measure", "Product Code"],
        ),
        (
            "orders",
            build_inbox_workbook("orders", []),
            0,
            "missing_sheet",
            False,
            ["vendor_code"],
        ),
        (
            "dispo",
            build_inbox_workbook("dispo", [], periods=["W43.2024"]),
            0,
            "missing_period",
            False,
            ["W42.2024"],
        ),
        ("grid", week_in_column_e, 0, "missing_period", False, ["2024-10-14"]),
        (
            "grid",
            build_inbox_workbook("grid", [], periods=[MONDAY]),
            0,
            "ok",
            True,
            None,
        ),
        (
            "rates",
            build_inbox_workbook("rates", [], periods=months[1:]),
            0,
            "missing_period",
            False,
            ["Apr-FY24"],
        ),
        (
            "rates",
            build_inbox_workbook("rates", [], periods=months),
            0,
            "ok",
            True,
            None,
        ),
    ]
    inbox = [
        {
            "folder": folder,
            "file_bytes": content,
            "received_at": datetime(2024, 10, 14, hour),
        }
        for folder, content, hour, *_ in cases
    ]
    validation_df = jobs.workbook_layout_check(
        spark, write_tables(tmp_path, workbook_inbox=inbox), tmp_path
    )

    indexed_cases = list(enumerate(cases, start=1))
    assert rows(validation_df, "file_id verdict is_current") == [
        (n, *case[3:5]) for n, case in indexed_cases
    ]
    quarantine_df = open_report(
        spark, tmp_path / "Workbook_check_16102024_2000"
    ).read_table("Quarantine")
    assert rows(quarantine_df, "file_id file_bytes missing") == [
        (n, c[1], c[5]) for n, c in indexed_cases if c[5]
    ]
