"""Test balances, allocation and downstream reports against hand-computed cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from supplyplan.catalog import jobs
from supplyplan.operators import allocation, balances, replenishment, shortages
from supplyplan.settings import Settings
from tests.support.compare import rows
from tests.support.tables import (
    create_dataframe,
    to_records,
    build_week_cells,
    write_tables,
)

SETTINGS = Settings(run_at=datetime(2024, 1, 3), horizon_weeks=3)
WEEK_1, WEEK_2, WEEK_3 = SETTINGS.horizon
LISTINGS = [("G1", "C1", "N1"), ("G1", "C2", "N2"), ("G2", "C3", "N3")]


@pytest.fixture(scope="module")
def export(spark):
    figures = [
        ("N1", "Stock", 100, 999, 999),
        ("N2", "Stock", 20, 0, 0),
        ("N1", "NetForecast", 30, 40, 50),
        ("N1", "CustOrders RDD", 10, 20, 30),
        ("N2", "CustOrders CDD", 5, 0, 25),
        ("N1", "Supply LP", 0, 70, 0),
        ("N3", "Safety Stock", 5, 5, 0),
        ("N9", "NetForecast", 7, 7, 7),
    ]
    export_rows = (
        (WEEK_1, material, figure, build_week_cells(*values, first=WEEK_1))
        for material, figure, *values in figures
    )
    return create_dataframe(
        spark,
        "dispo_export",
        to_records("export_date codenumber figure cells", *export_rows),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [
        ("confirmed", "G1", date(2023, 12, 25), 500),
        ("confirmed", "G1", date(2024, 1, 14), 50),
        ("requested", "G1", WEEK_3, 80),
    ]
    return create_dataframe(
        spark, "shipment_ledger", to_records("kind group_id etd qty", *lines)
    )


def master(spark, listings=LISTINGS):
    return create_dataframe(
        spark, "group_master", to_records("group_id component codenumber", *listings)
    )


def get_series_by_scenario(report_df, group_id: str) -> dict[str, tuple]:
    pivoted_df = balances.pivot_balances(
        report_df.where(report_df.group_id == group_id), SETTINGS.horizon
    )
    return {
        scenario: tuple(values)
        for scenario, *values in rows(
            pivoted_df, "scenario w1_2024 w2_2024 w3_2024 negative_balance"
        )
    }


def test_projects_five_scenarios_from_opening_stock(spark, export, ledger):
    report_df = balances.project_balances(export, master(spark), ledger, SETTINGS)
    assert get_series_by_scenario(report_df, "G1") == {
        "Forecast_confirmed": (80, 70, -10, True),
        "Forecast_requested": (80, 20, 20, False),
        "Healthy_stock_forecast": (None, None, None, False),
        "Orders_CDD_confirmed": (115, 165, 140, False),
        "Orders_RDD_confirmed": (110, 140, 110, False),
    }


def test_shortage_after_alert_horizon_is_not_flagged(spark, export, ledger):
    settings = Settings(run_at=SETTINGS.run_at, horizon_weeks=3, alert_weeks=2)
    assert (
        balances.project_scenarios(export, master(spark), ledger, settings)
        .where("negative_balance")
        .isEmpty()
    )


def test_double_counted_material_is_reported_as_distortion(spark, export, ledger):
    duplicate_master_df = master(spark, [*LISTINGS, ("G1", "C1b", "N1")])
    distinct_balances_df = balances.project_distinct_balances(
        export, duplicate_master_df, ledger, SETTINGS
    )
    forecast_df = distinct_balances_df.where(
        "group_id = 'G1' AND scenario = 'Forecast_confirmed'"
    )
    assert rows(forecast_df, "week_start balance distortion") == [
        (WEEK_1, 80, 60),
        (WEEK_2, 70, 0),
        (WEEK_3, -10, -80),
    ]


def test_scheduled_receipts_include_only_nonzero_supply(spark, export):
    receipts_df = balances.scheduled_receipts(export, master(spark))
    assert rows(receipts_df, "codenumber group_id eta_week qty") == [
        ("N1", "G1", WEEK_2, 70)
    ]


def test_allocation_repeats_demand_per_stock_figure_unless_pooled(
    spark, export, tmp_path
):
    master_df = master(spark, [("G1", "C1", "N1"), ("G1", "C1", "N2")])
    demand = [(WEEK_1, 40), (WEEK_2, 60), (WEEK_3, 80)]
    export.withColumn("export_date", lit(WEEK_1)).write.parquet(
        f"{tmp_path}/dispo_export.parquet"
    )
    master_df.write.parquet(f"{tmp_path}/group_master.parquet")
    assert rows(jobs()["allocation"](spark, tmp_path, settings=SETTINGS)) == [
        ("C1", stock, *week) for stock in (20, 100) for week in demand
    ]
    pooled_df = allocation.allocate_pooled(export, master_df, WEEK_1)
    assert rows(pooled_df, "stock week_start gross_demand") == [
        (120, *week) for week in demand
    ]


def test_negative_balance_produces_shortage_run_and_order_proposal(
    spark, export, ledger
):
    scenarios_df = balances.project_scenarios(export, master(spark), ledger, SETTINGS)
    assert rows(shortages.find_shortage_runs(scenarios_df, SETTINGS.horizon)) == [
        ("G1", "Forecast_confirmed", WEEK_3, WEEK_3, 1, -10, WEEK_3, None)
    ]
    series_df = balances.forecast_series(
        export, master(spark), ledger, SETTINGS.horizon
    )
    lead_days_df = spark.sql("SELECT 'G1' AS group_id, 13 AS lead_days")
    assert rows(replenishment.propose_orders(series_df, lead_days_df, SETTINGS)) == [
        ("G1", WEEK_3, 10, 13, date(2024, 1, 2), True)
    ]


def test_pegging_fractional_shipments_leaves_no_rounding_residue(spark, export):
    quantities = [0.1, 0.2, 59.7, float("inf")]
    ledger_df = create_dataframe(
        spark,
        "shipment_ledger",
        to_records("group_id etd qty", *(("G1", WEEK_3, q) for q in quantities)),
    )
    series_df = balances.forecast_series(
        export, master(spark), ledger_df, SETTINGS.horizon
    )
    assert rows(
        replenishment.peg_supply(series_df, ledger_df, SETTINGS.horizon),
        "demand_week line_id qty",
    ) == [
        (WEEK_1, None, 40),
        (WEEK_2, None, 60),
        (WEEK_3, None, 20),
        (WEEK_3, 1, 0.1),
        (WEEK_3, 2, 0.2),
        (WEEK_3, 3, 59.7),
    ]


def test_high_precision_shipment_is_not_pegged_to_already_covered_week(spark, export):
    shipments = [("G1", WEEK_1, 20), ("G1", WEEK_2, 1 / 3)]
    ledger_df = create_dataframe(
        spark, "shipment_ledger", to_records("group_id etd qty", *shipments)
    )
    low_stock_df = export.where("NOT (codenumber = 'N1' AND figure = 'Stock')")
    series_df = balances.forecast_series(
        low_stock_df, master(spark), ledger_df, SETTINGS.horizon
    )
    pegged_df = replenishment.peg_supply(series_df, ledger_df, SETTINGS.horizon).where(
        "line_id = 2"
    )
    assert rows(pegged_df, "demand_week qty") == [(WEEK_2, pytest.approx(1 / 3))]


def test_healthy_stock_covers_upcoming_demand_and_variability(spark, export, ledger):
    four_week_lead_df = export.withColumn("planned_deliv_days", lit(28))
    healthy_stock_df = replenishment.compute_healthy_stock(
        four_week_lead_df,
        master(spark),
        ledger,
        SETTINGS.horizon,
        cover_weeks=2,
        service_factor=1.5,
    )
    safety_stock = 1.5 * (800 / 3) ** 0.5 * 2
    covers_and_balances = [(140, 80), (140, 70), (120, -10)]
    with_demand = [
        (cover + safety_stock, cover + safety_stock - balance)
        for cover, balance in covers_and_balances
    ]
    only_safety_stock = [(5, 5), (5, 5), (0, 0)]
    actual = [
        row[2:]
        for row in rows(healthy_stock_df, "group_id week_start balance missing_stock")
    ]
    assert actual == [pytest.approx(week) for week in with_demand + only_safety_stock]


def write_week_3_shortage_data(
    data_dir, groups: list[str], **tables: list[dict]
) -> str:
    """Write input tables in which the groups share a material with no stock and a demand of 50 in week 3."""
    demand = (WEEK_1, "N1", "NetForecast", build_week_cells(0, 0, 50, first=WEEK_1))
    export_rows = to_records("export_date codenumber figure cells", demand)
    master_rows = to_records(
        "group_id codenumber", *((group, "N1") for group in groups)
    )
    return write_tables(
        data_dir, dispo_export=export_rows, group_master=master_rows, **tables
    )


def test_in_transit_shipment_counts_on_arrival_regardless_of_status(spark, tmp_path):
    departure_date = date(2023, 12, 18)
    lines = to_records(
        "group_id qty etd eta status",
        ("Blank", 100, departure_date, WEEK_2, None),
        ("Delivered", 100, departure_date, WEEK_2, "Delivered"),
        ("Forgotten", 100, departure_date, departure_date, None),
        ("Overdue", 100, departure_date, departure_date, "Shipped"),
    )
    data_dir = write_week_3_shortage_data(
        tmp_path, [line["group_id"] for line in lines], shipment_ledger=lines
    )
    min_balances = dict(
        rows(
            jobs()["shortage_by_arrival"](spark, data_dir, SETTINGS),
            "group_id lowest_by_arrival",
        )
    )
    assert min_balances == {
        "Blank": 0,
        "Delivered": -50,
        "Forgotten": -50,
        "Overdue": 50,
    }


def test_order_coverage_excludes_quarantined_lines_and_reports_shared_qty(
    spark, tmp_path
):
    order_lines = [
        (vendor, "N1", WEEK_2, qty)
        for vendor, qty in (("Acme", 20), (None, 500), ("Nobody", 7))
    ]
    data_dir = write_week_3_shortage_data(
        tmp_path,
        ["G1", "G2"],
        shipment_ledger=[],
        po_lines=to_records("vendor pr_item reqd_date order_qty", *order_lines),
        vendor_codes=to_records("vendor vendor_code", ("Acme", "1")),
    )
    coverage_df = jobs()["order_coverage"](spark, data_dir, SETTINGS)
    assert (
        rows(coverage_df, "ordered_qty uncovered_qty held_up_qty shared_qty")
        == [(20, 30, 507, 20)] * 2
    )


def test_group_bom_sheet_has_one_column_per_material(spark, tmp_path):
    master_rows = [("G1", "S1", "N1", 2), ("G1", "S2", "N2", 3), ("G2", "S1", "N3", 4)]
    statuses = {"soi_status": "New", "component_status": "EOL"}
    data_dir = write_tables(
        tmp_path,
        group_master=[
            row | statuses
            for row in to_records("group_id soi codenumber usage_qty", *master_rows)
        ],
    )
    bom_df = jobs()["group_bom_sheet"](spark, data_dir, "G1")
    assert bom_df.columns == ["soi_status", "soi", "EOL/N1", "EOL/N2"]
    assert bom_df.collect() == [("New", "S1", 2, 0), ("New", "S2", 0, 3)]


def test_balance_change_is_attributed_to_stock_supply_and_demand(spark, tmp_path):
    def build_export_rows(monday: date, stock: int, *demand: int) -> list[tuple]:
        figures = {"Stock": [stock], "NetForecast": demand}
        return [
            (monday, "N1", figure, build_week_cells(*values, first=monday))
            for figure, values in figures.items()
        ]

    commitments = [(WEEK_1, WEEK_2, 30.0), (WEEK_2, WEEK_3, 5.0)]
    grid_rows = [
        (grid_date, "C1", "CZ", "Commit: C", [(str(etd), qty)])
        for grid_date, etd, qty in commitments
    ]
    export_rows = build_export_rows(WEEK_1, 100, 10, 20, 40) + build_export_rows(
        WEEK_2, 70, 25, 60, 1
    )
    data_dir = write_tables(
        tmp_path,
        dispo_export=to_records("export_date codenumber figure cells", *export_rows),
        supplier_grid=to_records(
            "grid_date component factory row_tag cells", *grid_rows
        ),
        group_master=to_records("group_id component codenumber", LISTINGS[0]),
    )
    causes_df = jobs()["balance_change_causes"](
        spark, data_dir, Settings(run_at=datetime(2024, 1, 10), horizon_weeks=3)
    )
    assert rows(causes_df) == [
        ("G1", WEEK_2, 100, -20, -30, -5, 45, False),
        ("G1", WEEK_3, 60, -20, -25, -25, -10, True),
    ]
