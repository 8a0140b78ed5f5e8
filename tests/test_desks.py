"""Tests that reports built from each desk's workbooks match the reference SQL on the source tables."""

from datetime import date, datetime, timedelta

import pyarrow.compute as pc
import pytest

from supplyplan.catalog import jobs
from supplyplan.plans.overview import open_group_sheet
from supplyplan.plans.workbooks import land_desk
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sources.intake import CurrentFiles
from supplyplan.sources.workbooks import read_inbox
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_tables_equal,
    run_reference_sql,
    published,
    rows,
    run_concurrently,
)
from tests.support.tables import build_month_cells, build_week_cells, write_tables
from tests.support.workbooks import build_inbox_workbook

REPORTS = [name for name in jobs() if f"desk_{name}" in jobs()]

PERIODS = {
    "dispo_export": [heading for heading, _ in build_week_cells(*[0] * 25)] + ["Total"],
    "supplier_grid": [
        DEFAULT_SETTINGS.monday + timedelta(weeks=week) for week in range(-2, 28)
    ]
    + ["Total"],
    "attach_export": [
        heading for heading, _ in build_month_cells(date(2023, 10, 1), *[0] * 15)
    ],
    "soi_forecast": ["Prior year"]
    + [heading for heading, _ in build_month_cells(DEFAULT_SETTINGS.month, *[0] * 9)],
}


def generate_sheet_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables that fit in a worksheet: one header, no empty strings, positional row IDs."""
    tables = generate_edge_case_tables(seed)
    del tables["ledger_edits"]
    tables["shipment_ledger"] = [
        line for line in tables["shipment_ledger"] if line["kind"] != "outlook"
    ]
    for name, table in tables.items():
        for row_number, row in enumerate(
            table, start=4 if name == "supplier_grid" else 2
        ):
            row |= {column: None for column, value in row.items() if value == ""}
            row |= {
                "row_id": row_number,
                "export_date": DEFAULT_SETTINGS.monday,
                "grid_date": DEFAULT_SETTINGS.monday,
            }
            row["source_file"] = "grid.xlsx"
            if name in PERIODS:
                values = [cell and cell[1] for cell in row["cells"] or ()] + [
                    None
                ] * len(PERIODS[name])
                row["cells"] = list(
                    zip(
                        map(str, PERIODS[name]),
                        (None if val == "" else val for val in values),
                    )
                )
    return tables


def build_desk_workbooks(tables: dict[str, list[dict]]) -> dict[str, bytes]:
    ledger_sheets = (
        [r for r in tables["shipment_ledger"] if r["kind"] == kind]
        for kind in ("confirmed", "requested")
    )
    wide_tables = {
        "dispo": "dispo_export",
        "grid": "supplier_grid",
        "rates": "attach_export",
        "forecast": "soi_forecast",
    }
    return {
        **{
            folder: build_inbox_workbook(folder, tables[t], periods=PERIODS[t])
            for folder, t in wide_tables.items()
        },
        "groups": build_inbox_workbook("groups", tables["group_master"]),
        "ledger": build_inbox_workbook("ledger", *ledger_sheets),
        "orders": build_inbox_workbook(
            "orders", tables["po_lines"], tables["vendor_codes"]
        ),
    }


def build_inbox_rows(
    desk_id: int, workbooks: dict[str, bytes], hour: int
) -> list[dict]:
    metadata = {"desk_id": desk_id, "received_at": datetime(2024, 10, 14, hour)}
    return [
        {
            **metadata,
            "folder": name,
            "file_name": f"{name}.xlsx",
            "file_bytes": workbooks[name],
        }
        for name in workbooks
    ]


@pytest.fixture(scope="module")
def desks(spark, tmp_path_factory):
    """Run the desk jobs. Desks 1 and 2 share keys; 1 also has stale and corrupt files; 3 has only a group master."""
    root = tmp_path_factory.mktemp("desks")
    tables = {desk_id: generate_sheet_tables(seed=desk_id) for desk_id in (1, 2)}
    workbooks = {
        desk_id: build_desk_workbooks(desk_tables)
        for desk_id, desk_tables in tables.items()
    }
    for desk_id, desk_tables in tables.items():
        write_tables(root / str(desk_id), **desk_tables)
    inbox = [
        *build_inbox_rows(1, workbooks[1], hour=9),
        *build_inbox_rows(1, workbooks[2], hour=8),
        *build_inbox_rows(1, dict.fromkeys(workbooks[1], b""), hour=10),
        *build_inbox_rows(2, workbooks[2], hour=9),
        *build_inbox_rows(3, {"groups": workbooks[1]["groups"]}, hour=9),
    ]
    write_tables(root, workbook_inbox=inbox)
    summary = rows(jobs()["desk_planning_run"](spark, root, root))
    return (
        root,
        run_concurrently(
            lambda name: jobs()[f"desk_{name}"](spark, root, root).toArrow(), REPORTS
        ),
        summary,
    )


@pytest.mark.parametrize("report", REPORTS)
def test_each_desk_report_uses_its_own_current_files(desks, report):
    root, results, _ = desks
    result = results[report].result()
    assert set(result["desk_id"].to_pylist()) == {1, 2}
    for desk_id in (1, 2):
        actual = result.filter(pc.field("desk_id") == desk_id).drop_columns("desk_id")
        expected = run_reference_sql(report, root / str(desk_id))
        projected = expected.select(
            [name.replace("row_no", "row_id") for name in actual.column_names]
        )
        assert_tables_equal(
            actual, projected.rename_columns(actual.column_names).cast(actual.schema)
        )


def test_run_summary_has_row_counts_per_desk_and_table(desks):
    root, _, summary = desks
    assert len(summary) == 3 * 19 and {row[3:] for row in summary if row[0] == 3} == {
        ("missing_input", None)
    }
    for desk_id, table, _, status, count in (row for row in summary if row[0] < 3):
        if source_table := {
            "Groups": "group_master",
            "Raw_forecast": "soi_forecast",
        }.get(table):
            expected = len(generate_sheet_tables(seed=desk_id)[source_table])
        else:
            expected = run_reference_sql(
                table.replace("All_data", "join_dispo_groups"), root / str(desk_id)
            ).num_rows
        assert (table, status, count) == (table, "published", expected)


def test_unreadable_cells_are_reported_with_file_row_and_heading(spark, desks):
    report_dir = published(desks[0] / "desks/Report_groups_dispoview_16102024_2000")
    unreadable_df = spark.read.parquet(f"{report_dir}/Unreadable_cells")
    actual = (
        unreadable_df.where("desk_id = 2 AND file_name = 'dispo.xlsx'")
        .drop("desk_id", "file_id", "file_name")
        .toArrow()
    )
    expected = run_reference_sql("dispo_rejects", desks[0] / "2")
    assert_tables_equal(actual.cast(expected.schema), expected)


def test_open_group_sheet_requires_and_filters_by_desk_id(spark, desks):
    report_dir = desks[0] / "desks/Report_groups_overview_16102024_2000"
    expected = run_reference_sql("overview_supply", desks[0] / "2")
    group_id = expected["group_id"][0].as_py()
    sheet = open_group_sheet(spark, report_dir, group_id, desk_id=2)
    assert sheet.supply.count() == expected["group_id"].to_pylist().count(group_id)
    with pytest.raises(InputError, match="is an overview by desk_id"):
        open_group_sheet(spark, report_dir, group_id)


def test_only_current_files_are_decoded(spark, desks):
    files = CurrentFiles(read_inbox(spark, desks[0]), ["groups"], DEFAULT_SETTINGS)
    assert (
        files.assessed.count(),
        files.parts.select("file_id").distinct().count(),
    ) == (5, 3)


def test_corrected_workbook_with_nonstandard_headings_rebuilds_report(spark, tmp_path):
    master = build_inbox_workbook("groups", [{"component": "C1", "codenumber": "N1"}])
    for hour in (8, 9):
        row = {"codenumber": "N1", "figure": "NetForecast", "cells": [("KW 42", hour)]}
        workbooks = {
            "groups": master,
            "dispo": build_inbox_workbook("dispo", [row], periods=["KW 42"]),
        }
        files = [
            {**file, "file_id": 10 * hour + n}
            for n, file in enumerate(build_inbox_rows(1, workbooks, hour))
        ]
        data_dir = write_tables(tmp_path / "in", workbook_inbox=files)
        report_df = jobs()["desk_allocation"](
            spark,
            data_dir,
            tmp_path,
            Settings(first_export_week=DEFAULT_SETTINGS.monday),
        )
        assert rows(report_df, "week_start gross_demand") == [
            (DEFAULT_SETTINGS.monday, hour)
        ]


def test_faulty_files_and_missing_inputs_are_reported(spark, desks):
    report_dir = published(desks[0] / "desks/Report_DoS_16102024_2000")
    assert rows(spark.read.parquet(f"{report_dir}/Missing_inputs")) == [(3, "forecast")]
    assert rows(spark.read.parquet(f"{report_dir}/Faulty_files"), "desk_id folder") == [
        (1, "forecast"),
        (1, "groups"),
    ]


def test_land_desk_converts_workbooks_to_job_input_tables(spark, desks, tmp_path):
    workbooks = build_desk_workbooks(generate_sheet_tables(seed=1))
    for name in workbooks.keys() - {"rates"}:
        (tmp_path / "in" / "7" / name).mkdir(parents=True)
        (tmp_path / "in" / "7" / name / f"{name}.xlsx").write_bytes(workbooks[name])

    assert rows(land_desk(spark, tmp_path / "in", tmp_path, desk_id=7)) == [
        (7, "rates")
    ]

    landing_dir = tmp_path / "Desk_7_16102024_2000"
    for report in ("supply_ledger", "group_balances", "dos_groups", "purchase_orders"):
        assert_tables_equal(
            run_reference_sql(report, published(landing_dir)),
            run_reference_sql(report, desks[0] / "1"),
        )
    assert_tables_equal(
        jobs()["dos_groups"](spark, landing_dir).toArrow(),
        run_reference_sql("dos_groups", desks[0] / "1"),
    )
