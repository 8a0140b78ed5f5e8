"""Derive new ledger lines, commitment gaps and commitment changes from the weekly supplier grids."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from supplyplan.functions.calendar import parse_header_date
from supplyplan.operators.joins import filter_not_null, many_to_many_join
from supplyplan.operators.reshape import unpivot_cells
from supplyplan.schemas import TRACKING_SCHEMA, InputError
from supplyplan.settings import Settings

# Substrings of a grid row's tag that identify its kind. Case and spacing matter; a tag may contain both.
KIND_MARKERS = {"confirmed": ": C", "requested": ":B"}

# Number of weeks a grid covers after its issue date.
GRID_WEEKS_AHEAD = 28


def filter_by_grid_dates(grid: DataFrame, *grid_dates: date) -> DataFrame:
    """Return the rows of the grids issued on the given dates."""
    return grid.where(col("grid_date").isin(*grid_dates))


def source_files(grid: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the grid's distinct source file names."""
    return grid.select(*extra_keys, "source_file").distinct()


def validate_current_week(grid: DataFrame, monday: date) -> None:
    """Raise ``InputError`` if the grid has no column for the current week."""
    if grid.where(f"array_contains(cells.heading, '{monday}')").isEmpty():
        raise InputError(f"supplier_grid lacks the current week: {monday}")


def unpivot_grid_departures(grid: DataFrame) -> DataFrame:
    """Unpivot the grid into ``etd`` and ``qty`` rows, dropping blank cells and total columns."""
    non_blank_cells = unpivot_cells(grid).where("val IS NOT NULL AND NOT isnan(val)")
    departures = non_blank_cells.withColumns(
        {"etd": parse_header_date("heading"), "qty": col("val")}
    )
    return filter_not_null(departures, "etd").drop("heading", "val", "cell_no")


def explode_kinds(df: DataFrame, factory: str) -> DataFrame:
    """Filter grid rows or cells to one factory and emit one row per ``kind`` found in their tag."""
    kind_conditions = {
        kind: f"contains(row_tag, '{marker}')" for kind, marker in KIND_MARKERS.items()
    }
    kinds_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{kind}' END"
        for kind, condition in kind_conditions.items()
    )
    matching_rows = df.where(col("factory") == factory).where(
        " OR ".join(kind_conditions.values())
    )
    return filter_not_null(
        matching_rows.selectExpr("*", f"explode(array({kinds_sql})) AS kind"), "kind"
    )


def get_upcoming_shipments(departures: DataFrame, settings: Settings) -> DataFrame:
    """Return the factory's nonzero confirmed and requested shipments departing this week or later."""
    upcoming = departures.where(f"qty <> 0 AND etd >= DATE'{settings.monday}'")
    return explode_kinds(upcoming, settings.factory)


def build_new_ledger_lines(
    grid: DataFrame,
    master: DataFrame,
    settings: Settings,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Build one ledger line per upcoming shipment and group of its component, with null tracking columns.

    Joins before unpivoting so that the shuffle moves one record per sheet row rather than per cell.
    """
    groups = master.select(*extra_keys, "component", "group_id").distinct()
    lines = get_upcoming_shipments(
        unpivot_grid_departures(
            many_to_many_join(grid, groups, [*extra_keys, "component"])
        ),
        settings,
    )
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in TRACKING_SCHEMA.items()
    )
    return lines.selectExpr("*", *null_columns)


def compute_commit_gap(grid: DataFrame, settings: Settings) -> DataFrame:
    """Sum requested and confirmed quantities per component, supplier and date, with the cumulative gap."""
    shipments = get_upcoming_shipments(
        unpivot_grid_departures(filter_by_grid_dates(grid, settings.monday)), settings
    )
    totals_by_date = (
        filter_not_null(shipments, "component")
        .groupBy("component", "supplier", "etd")
        .agg(
            expr("sum(IF(kind = 'requested', qty, 0)) AS requested_qty"),
            expr("sum(IF(kind = 'confirmed', qty, 0)) AS confirmed_qty"),
        )
    )
    running_window = "PARTITION BY component, supplier ORDER BY etd"
    return totals_by_date.selectExpr(
        "*",
        f"sum(requested_qty - confirmed_qty) OVER ({running_window}) AS running_gap",
    )


def find_commit_changes(grid: DataFrame, settings: Settings) -> DataFrame:
    """Find confirmed quantities that changed since last week's grid, for the dates both grids cover."""
    current_week = settings.monday
    previous_week = settings.monday - timedelta(weeks=1)
    shipments = get_upcoming_shipments(
        unpivot_grid_departures(
            filter_by_grid_dates(grid, previous_week, current_week)
        ),
        settings,
    )
    overlap_end = previous_week + timedelta(weeks=GRID_WEEKS_AHEAD)
    totals_by_date = (
        filter_not_null(shipments, "component")
        .where(f"kind = 'confirmed' AND etd <= DATE'{overlap_end}'")
        .groupBy("component", "supplier", "etd")
        .agg(
            expr(f"sum(IF(grid_date = DATE'{previous_week}', qty, 0)) AS previous_qty"),
            expr(f"sum(IF(grid_date = DATE'{current_week}', qty, 0)) AS current_qty"),
        )
    )
    change_type_sql = """CASE WHEN previous_qty = 0 THEN 'added'
                          WHEN current_qty = 0 THEN 'withdrawn'
                          WHEN current_qty > previous_qty THEN 'raised'
                          ELSE 'cut' END AS change_type"""
    return totals_by_date.where("previous_qty <> current_qty").selectExpr(
        "*", change_type_sql
    )
