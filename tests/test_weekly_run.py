"""Test weekly report publishing: output tables, input validation, failures and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from supplyplan import cli
from supplyplan.catalog import jobs
from supplyplan.plans.weekly_run import ReportsFailedError, weekly_planning_run
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_tables_equal,
    connect_duckdb,
    run_reference_sql,
    published,
    rows,
)
from tests.support.tables import to_records, build_week_cells, write_tables

EXPECTED_OUTPUTS = {
    "new_Components_supply_CW42_2024": "INFO supply_confirmed supply_requested",
    "Report_groups_dispoview_16102024_2000": (
        "All_data Groups Groups_balances Groups_balances_wide SAP_supply Supply_confirmed Supply_other Supply_requested"
    ),
    "Report_groups_overview_16102024_2000": "Bom Dispo_data Groups Supply Weeks",
    "EMS_forecast_16102024": "Allocation Raw_dispoview Raw_groups Sheet1",
    "Report_forecast_check_16102024_2000": "All_forecast Forecast_check Systems",
    "Report_DoS_16102024_2000": "DoS_SOI DoS_groups Raw_forecast",
    "Purchase_orders_16102024_2000": "Files Orders Quarantine Vendors_without_code uploads",
}


def drop_column(data_dir, table: str, column: str) -> None:
    (file,) = Path(data_dir, f"{table}.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns(column), file)


def list_entry_names(directory: Path) -> list[str]:
    return sorted(path.name for path in directory.iterdir())


def get_published_table_path(output_dir: Path, table: str) -> Path:
    return published((output_dir / table).parent) / Path(table).name


@pytest.fixture(scope="module")
def resumed(split_spark, tmp_path_factory):
    """Run with a missing input column that fails one report, then restore the column and rerun."""
    output_dir = tmp_path_factory.mktemp("published")
    data_dir = write_tables(
        tmp_path_factory.mktemp("mended"), **generate_edge_case_tables(seed=1)
    )
    (forecast_file,) = Path(data_dir, "soi_forecast.parquet").iterdir()
    original_bytes = forecast_file.read_bytes()
    drop_column(data_dir, "soi_forecast", "soi")
    with pytest.raises(ReportsFailedError) as exc_info:
        weekly_planning_run(split_spark, data_dir, output_dir)
    first_run_paths = set(output_dir.rglob("*"))
    forecast_file.write_bytes(original_bytes)
    return (
        output_dir,
        exc_info.value,
        first_run_paths,
        weekly_planning_run(split_spark, data_dir, output_dir),
    )


def test_failed_report_raises_without_blocking_other_reports(resumed):
    output_dir, error, first_run_paths, _ = resumed
    assert str(error) == "dos: soi_forecast lacks required columns: soi"
    assert {path.name for path in first_run_paths if path.parent == output_dir} == {
        n for n in EXPECTED_OUTPUTS if "DoS" not in n
    }


def test_restart_publishes_only_unfinished_report(resumed, awkward_dir):
    output_dir, _, first_run_paths, summary_df = resumed
    assert {
        path for path in output_dir.rglob("*") if "Report_DoS" not in str(path)
    } == first_run_paths
    assert_matches_reference_sql(summary_df, "weekly_planning_run", awkward_dir)


def test_each_report_has_expected_directory_and_tables(resumed):
    editions = {report.name: published(report) for report in resumed[0].iterdir()}
    tables = {
        name: sorted(table.name for table in edition.glob("*/"))
        for name, edition in editions.items()
    }
    assert tables == {
        name: table_names.split() for name, table_names in EXPECTED_OUTPUTS.items()
    }


@pytest.mark.parametrize(
    "table, kind",
    [
        ("new_Components_supply_CW42_2024/supply_confirmed", "confirmed"),
        ("new_Components_supply_CW42_2024/supply_requested", "requested"),
        ("Report_groups_dispoview_16102024_2000/Supply_requested", "requested"),
        ("Report_groups_dispoview_16102024_2000/Supply_other", "outlook"),
    ],
)
def test_each_ledger_table_contains_only_expected_kind(resumed, table, kind):
    assert pq.read_table(get_published_table_path(resumed[0], table))[
        "kind"
    ].unique().to_pylist() == [kind]


def test_pivoted_allocation_matches_long_format_with_chronological_columns(
    resumed, awkward_dir
):
    sheet = pq.read_table(
        get_published_table_path(resumed[0], "EMS_forecast_16102024/Sheet1")
    )
    weeks = [name[1:].split("_") for name in sheet.column_names[2:]]
    assert weeks == sorted(weeks, key=lambda week: (week[1], int(week[0])))
    connection = connect_duckdb(awkward_dir).register("sheet", sheet)
    unpivot_sql = """SELECT component, stock, strptime(week || '_1', 'w%V_%G_%u')::DATE AS week_start, gross_demand
              FROM (UNPIVOT sheet ON COLUMNS('^w[0-9]') INTO NAME week VALUE gross_demand)"""
    assert_tables_equal(
        connection.sql(unpivot_sql).to_arrow_table(),
        run_reference_sql("allocation", awkward_dir),
    )


@pytest.mark.parametrize(
    "table, order",
    [
        ("Report_groups_overview_16102024_2000/Dispo_data", ["group_id", "line_no"]),
        ("Report_groups_overview_16102024_2000/Supply", ["group_id", "line_id"]),
        ("Report_forecast_check_16102024_2000/Forecast_check", ["system_key", "soi"]),
    ],
)
def test_rows_are_globally_sorted_across_part_files(resumed, table, order):
    files = sorted(get_published_table_path(resumed[0], table).glob("*.parquet"))
    keys = [
        row.values()
        for file in files
        for row in pq.read_table(file, columns=order).to_pylist()
    ]
    nulls_first_keys = [[(value is not None, value) for value in key] for key in keys]
    assert len(files) > 1 and nulls_first_keys == sorted(nulls_first_keys)


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("dispo_clean", "dispo_export", "figure"),
        ("attach_rates_clean", "attach_export", "measure_name"),
        ("supply_ledger", "group_master", "component"),
        ("group_balances", "shipment_ledger", "etd"),
        ("group_overview", "group_master", "usage_qty"),
        ("allocation", "dispo_export", "cells"),
        ("forecast_check", "attach_export", "soi"),
        ("purchase_orders", "vendor_codes", "vendor_code"),
        ("stream_purchase_orders", "po_lines", "vendor"),
    ],
)
def test_missing_column_is_reported_before_writing_output(
    spark, tmp_path, job, table, column
):
    data_dir = write_tables(tmp_path / "in", **generate_edge_case_tables(seed=1))
    drop_column(data_dir, table, column)
    with pytest.raises(InputError, match=f"{table} lacks required columns: {column}"):
        jobs()[job](spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job, message",
    [
        ("supply_ledger", "supplier_grid lacks the current week: 2025-02-10"),
        ("ledger_refresh", "supplier_grid lacks the current week: 2025-02-10"),
        ("forecast_check", "attach_export lacks months: Jan-FY24, Feb-FY24"),
        ("allocation", "dispo_export lacks the current week: 2025-02-10"),
    ],
)
def test_cli_reports_missing_period(spark, awkward_dir, tmp_path, capsys, job, message):
    exit_code = cli.main(
        [job, awkward_dir, "--output-dir", str(tmp_path), "--run-at", "2025-02-12"]
    )
    assert exit_code == 1 and f"error: {message}" in capsys.readouterr().err
    assert list_entry_names(tmp_path) == []


def test_logs_missing_weekly_export(spark, awkward_dir, caplog):
    jobs()["allocation"](
        spark, awkward_dir, settings=Settings(run_at=datetime(2025, 2, 12))
    )
    assert "there is no export of 2025-02-10" in caplog.text


def test_cli_runs_selected_reports_and_saves_result(spark, awkward_dir, tmp_path):
    options = f"--output-dir {tmp_path}/out --run-at 2024-10-17T06:30 --save {tmp_path}/result --format csv"
    assert (
        cli.main(
            ["weekly_planning_run", awkward_dir, *options.split(), "--reports", "dos"]
        )
        == 0
    )
    assert list_entry_names(tmp_path / "out") == ["Report_DoS_17102024_0630"]
    assert "dos_groups,dos,17102024_0630," in "".join(
        f.read_text() for f in tmp_path.glob("result/*.csv")
    )


def test_rerun_picks_up_corrected_grid_and_late_export(spark, tmp_path):
    def write_inputs(name: str, qty: float, export: list[dict]) -> str:
        return write_tables(
            tmp_path / name,
            supplier_grid=to_records(
                "component factory row_tag cells",
                ("C1", "CZ", "Commit: C", [("2024-10-14", qty)]),
            ),
            group_master=to_records(
                "group_id component codenumber", ("G1", "C1", "N1")
            ),
            dispo_export=export,
            shipment_ledger=[],
        )

    late_export = to_records(
        "codenumber figure cells", ("N1", "NetForecast", build_week_cells(5))
    )
    stale_dir = write_inputs("stale", 10, [])
    corrected_dir = write_inputs("corrected", 99, late_export)
    output_dir = tmp_path / "out"
    for job in ("remake_reports", "ledger_refresh"):
        jobs()[job](
            spark, stale_dir, output_dir, Settings(run_at=datetime(2024, 10, 16, 7))
        )

    for _ in range(2):
        assert rows(
            jobs()["remake_reports"](spark, corrected_dir, output_dir),
            "table_name qty rows_before rows_after",
        ) == [
            ("allocation", 5, 0, 1),
            ("supply_confirmed", 10, 1, 0),
            ("supply_confirmed", 99, 0, 1),
        ]
    for job in ("supply_ledger", "ledger_refresh", "allocation"):
        assert_matches_reference_sql(
            jobs()[job](spark, corrected_dir, output_dir), job, corrected_dir
        )


def test_period_columns_can_be_resolved_by_position(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dispo_export=to_records(
            "codenumber figure cells",
            ("N1", "NetForecast", [("KW 42", "5"), (None, "7")]),
        ),
        group_master=to_records("component codenumber", ("C1", "N1")),
    )
    demand_df = jobs()["gross_demand"](
        spark, data_dir, Settings(first_export_week=DEFAULT_SETTINGS.monday)
    )
    assert rows(demand_df, "week_start gross_demand") == list(
        zip(DEFAULT_SETTINGS.horizon, (5, 7))
    )
