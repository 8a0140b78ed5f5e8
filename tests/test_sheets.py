"""Tests for calendars, grids, attach rates, forecasts and bills of materials against hand-computed results."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, trunc

from supplyplan.functions import calendar
from supplyplan.functions.cells import is_quantity, parse_quantity
from supplyplan.operators import attach_rates, dos, overview, supply
from supplyplan.settings import Horizon, Settings
from tests.support.compare import rows
from tests.support.tables import (
    create_dataframe,
    build_month_cells,
    month_heading,
    to_records,
)

OCTOBER = date(2024, 10, 1)


def test_labels_at_calendar_and_fiscal_year_boundaries(spark):
    cases = [
        (
            date(2001, 3, 31),
            date(2001, 3, 26),
            "W13.2001",
            "W13.2001",
            "CW13_2001",
            "Mar-FY0",
        ),
        (
            date(2021, 1, 1),
            date(2020, 12, 28),
            "W53.2021",
            "W53.2020",
            "CW53_2021",
            "Jan-FY20",
        ),
        (
            date(2024, 3, 31),
            date(2024, 3, 25),
            "W13.2024",
            "W13.2024",
            "CW13_2024",
            "Mar-FY23",
        ),
        (
            date(2024, 4, 1),
            date(2024, 4, 1),
            "W14.2024",
            "W14.2024",
            "CW14_2024",
            "Apr-FY24",
        ),
        (
            date(2024, 12, 30),
            date(2024, 12, 30),
            "W1.2024",
            "W1.2025",
            "CW01_2024",
            "Dec-FY24",
        ),
    ]
    formatters = (
        calendar.week_label,
        calendar.iso_week_label,
        calendar.week_stamp,
        calendar.fiscal_month_label,
    )
    days = spark.range(1).select(
        explode(calendar.date_array(case[0] for case in cases)).alias("day")
    )
    assert (
        rows(
            days.select(
                "day",
                calendar.week_start("day"),
                *(formatter("day") for formatter in formatters),
            )
        )
        == cases
    )


def test_week_and_month_labels_round_trip_over_a_century(spark):
    days = spark.range(36_500).selectExpr("DATE'2000-04-01' + int(id) AS day")
    labels_df = days.withColumns(
        {
            "week": calendar.iso_week_label("day"),
            "month": calendar.fiscal_month_label("day"),
        }
    )
    week_matches = calendar.is_valid_week_label("week") & (
        calendar.parse_week_label("week") == calendar.week_start("day")
    )
    month_matches = calendar.parse_month_label("month") == trunc("day", "month")
    assert labels_df.where(week_matches & month_matches).count() == 36_500


def test_week_stamps_do_not_collide_at_year_boundaries():
    stamps = [
        Settings(run_at=day).week_stamp
        for day in (datetime(2024, 1, 1), datetime(2024, 12, 30))
    ]
    assert stamps == ["CW01_2024", "CW01_2025"]


def test_horizon_must_start_on_monday():
    with pytest.raises(ValueError, match="Monday"):
        Horizon(date(2024, 10, 15), 4)


def test_quantity_parsing_matches_reference_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("07'-+. ,", repeat=length)
    ]
    texts += ["9" * 12, "9" * 13, "-999'999'999'999.999", "1\n", "1\N{NO-BREAK SPACE}"]
    expected = {}
    for text in texts:
        normalized = text.replace("'", "").strip(" ") or "0"
        if re.fullmatch(r"[+-]?[0-9]{1,12}(\.[0-9]+)?", normalized):
            expected[text] = int(Decimal(normalized))
    valid_df = spark.createDataFrame(pa.table({"val": texts})).where(is_quantity("val"))
    assert dict(valid_df.select("val", parse_quantity("val")).collect()) == expected


def test_new_ledger_lines_are_filtered_by_row_tag_factory_and_known_component(spark):
    def build_grid_cells(*values):
        return list(zip(["2024-01-01", "2024-01-08", "2024-01-15"], values))

    grid = to_records(
        "component factory row_tag cells",
        ("C1", "CZ", "ETD: C", build_grid_cells(5, 10, 0)),
        ("C1", "CZ", "ETD:B", build_grid_cells(0, None, -3)),
        ("C1", "CZ", "ETD:C", build_grid_cells(1, 1, 1)),
        ("C1", "DE", "ETD: C", build_grid_cells(1, 1, 1)),
        ("C9", "CZ", "ETD: C", build_grid_cells(1, 1, 1)),
    )
    master = create_dataframe(
        spark, "group_master", to_records("component group_id", ("C1", "G1"))
    )
    lines = supply.build_new_ledger_lines(
        create_dataframe(spark, "supplier_grid", grid),
        master,
        Settings(run_at=datetime(2024, 1, 10)),
    )
    assert rows(lines, "kind group_id etd qty status") == [
        ("confirmed", "G1", date(2024, 1, 8), 10, None),
        ("requested", "G1", date(2024, 1, 15), -3, None),
    ]


def build_attach_rate_rows(spark, *export_rows, key_length=31):
    export = create_dataframe(
        spark,
        "attach_export",
        to_records("system_name soi measure_name cells", *export_rows),
    )
    return attach_rates.select_system_rows(export, key_length)


def test_statistics_treat_nulls_as_zero_and_break_ties_by_lowest_value(spark):
    observed = build_month_cells(date(2024, 4, 1), 0.5, 0.5, 0.25, 0.25, None, 1.5, 0.9)
    planned = build_month_cells(OCTOBER, 0.4)
    rates = build_attach_rate_rows(
        spark,
        ("Box 1", "S1", attach_rates.OBSERVED_MEASURE, observed),
        ("Box 1", "S1", attach_rates.PLANNED_MEASURE, planned),
        ("Box 1", "S2", attach_rates.OBSERVED_MEASURE, observed),
        ("Box CS2", "S1", attach_rates.OBSERVED_MEASURE, observed),
        ("Box CS2", "S1", attach_rates.PLANNED_MEASURE, planned),
    )
    stats_df = attach_rates.check_forecast(rates, OCTOBER).drop(
        *attach_rates.ITEM_DETAIL_COLUMNS
    )
    assert rows(stats_df) == [
        (1, 2, "Box_1", "S1", 0.4, 1.75 / 3, 0.5, 0.25, 0.375, 0, 0.25)
    ]


def test_supports_untruncated_system_keys_and_zero_padded_fiscal_years(spark):
    cells = [(month_heading("May-FY05"), 0.3), (month_heading("May-FY5"), 0.9)]
    rates = build_attach_rate_rows(
        spark, ("x " * 20, "S1", attach_rates.PLANNED_MEASURE, cells), key_length=None
    )
    assert rows(
        attach_rates.select_planned_rates(rates, date(2005, 5, 1)),
        "system_key actual_ar",
    ) == [("x_" * 20, 0.3)]


def test_deviations_tied_after_rounding_are_ranked_by_row_id(spark):
    planned_rows = [
        (
            "Box",
            "S1",
            attach_rates.PLANNED_MEASURE,
            build_month_cells(OCTOBER, 0.5 + n * 1e-9),
        )
        for n in (5, 6, *range(12))
    ]
    rates = build_attach_rate_rows(
        spark,
        *planned_rows,
        ("Box", "S1", attach_rates.OBSERVED_MEASURE, build_month_cells(OCTOBER, 0)),
    )
    outliers = attach_rates.find_largest_deviations(rates, OCTOBER, count=2)
    assert rows(outliers, "deviation_rank override_row_id deviation") == [
        (1, 1, 0.5),
        (2, 2, 0.5),
    ]


def test_forward_averages_ignore_nulls_and_round_half_to_even(spark):
    forecast_rows = [
        ("S1", 999, 10, 20, 30, 40, 52, 999),
        ("S1", 999, 2, 3, None, None, None, 999),
        ("S2", *[None] * 7),
        ("S9", 0, 3, 4, None, None, None, 0),
    ]
    forecast = create_dataframe(
        spark,
        "soi_forecast",
        [
            {"soi": soi, "cells": build_month_cells(OCTOBER, *units)}
            for soi, *units in forecast_rows
        ],
    )
    master = create_dataframe(
        spark,
        "group_master",
        to_records("soi group_id", ("S1", "G1"), ("S1", "G2"), ("S2", "G3")),
    )
    assert rows(
        dos.averages_by_group(forecast, master), "row_id group_id average_5mth"
    ) == [
        (1, "G1", 30),
        (1, "G2", 30),
        (2, "G1", 2),
        (2, "G2", 2),
        (3, "G3", None),
        (4, None, 4),
    ]
    assert rows(dos.compute_group_demand(forecast, master)) == [
        ("G1", 32),
        ("G2", 32),
        ("G3", 0),
    ]


def test_dense_matrix_is_complete_across_tiles(split_spark):
    usages = [
        ("S1", "N1", 2),
        ("S1", "N1", 2),
        ("S2", "N2", 1),
        ("S3", "N3", 3),
        ("S4", "N1", 7),
        ("S5", "N3", 0),
    ]
    master_rows = [("G1", "Active", "Active", *usage) for usage in usages] + [
        ("G1", "Active", None, "S6", "N1", 5)
    ]
    master = to_records(
        "group_id component_status soi_status soi codenumber usage_qty", *master_rows
    )
    matrix = overview.build_dense_matrix(
        overview.build_bill_of_materials(
            create_dataframe(split_spark, "group_master", master)
        ),
        tile=2,
    )
    expected = [[4, 0, 0], [0, 1, 0], [0, 0, 3], [7, 0, 0], [0, 0, 0]]
    assert rows(matrix, "row_no column_no usage_qty") == [
        (row_no, column_no, usage)
        for row_no, row in enumerate(expected, 1)
        for column_no, usage in enumerate(row, 1)
    ]
