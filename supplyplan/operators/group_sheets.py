"""Per-group overview sheets: bill of materials, weekly key figures and supply."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from supplyplan.functions.calendar import iso_week_name
from supplyplan.operators.joins import filter_not_null, union_all
from supplyplan.operators.ordering import number_rows
from supplyplan.operators.overview import FIGURE_LINE_KEYS, build_dense_matrix
from supplyplan.operators.sheets import (
    MATERIAL_HEADING_SQL,
    get_bom_sheet,
    build_bom_sheets,
    alias_by_heading,
)


class OverviewTables(NamedTuple):
    """The long-format overview tables and the sorted weeks covered by ``figures``."""

    bom: DataFrame
    figures: DataFrame
    supply: DataFrame
    weeks: Sequence[date]


class GroupSheet(NamedTuple):
    """One group's sorted blocks: BOM pivoted by material, figures pivoted by week, and full ledger lines."""

    bom: DataFrame
    figures: DataFrame
    supply: DataFrame


def get_group_sheet(tables: OverviewTables, group_id: str) -> GroupSheet:
    """Build one group's sheet. The filter is pushed down to the scans, so other groups' files are skipped."""
    group_filter = col("group_id") == group_id
    week_columns = alias_by_heading(
        (iso_week_name(week), col("quantities")[index])
        for index, week in enumerate(tables.weeks)
    )
    return GroupSheet(
        get_bom_sheet(*build_bom_sheets(tables.bom.where(group_filter)), group_id),
        _aggregate_weekly_lines(tables.figures.where(group_filter), tables.weeks)
        .orderBy("line_no")
        .select(*FIGURE_LINE_KEYS, *week_columns),
        tables.supply.where(group_filter).orderBy("line_id", "codenumber"),
    )


def build_sheet_cells(tables: OverviewTables) -> DataFrame:
    """Build every group's sheet as one row per ``block``, ``line_no`` and ``column_no``, filling gaps with 0.

    ``item`` and ``detail`` label the line, and ``source_id`` identifies the source export row or ledger line.
    Gaps are filled after the last shuffle, and large groups are numbered and filled across multiple tasks.
    """
    bom_cells = build_dense_matrix(tables.bom).selectExpr(
        "group_id",
        "'bom' AS block",
        "row_no AS line_no",
        "column_no",
        "soi AS item",
        "soi_status AS detail",
        "bigint(NULL) AS source_id",
        f"{MATERIAL_HEADING_SQL} AS heading",
        "usage_qty AS qty",
    )
    figure_lines = _aggregate_weekly_lines(
        filter_not_null(tables.figures, "group_id"), tables.weeks
    )
    labelled_lines = figure_lines.withColumn(
        "weeks", lit(list(map(iso_week_name, tables.weeks))).cast("array<string>")
    )
    figure_cells = labelled_lines.selectExpr(
        "*", "posexplode(quantities) AS (place, qty)"
    ).selectExpr(
        "group_id",
        "'figures' AS block",
        "line_no",
        "place + 1L AS column_no",
        "codenumber AS item",
        "figure AS detail",
        "row_id AS source_id",
        "weeks[place] AS heading",
        "double(qty) AS qty",
    )
    shipments = tables.supply.selectExpr(
        "group_id",
        "codenumber AS item",
        "supplier AS detail",
        "line_id AS source_id",
        "nanvl(qty, NULL) AS qty",
    )
    numbered_shipments = number_rows(
        shipments, ["group_id"], ["source_id", "item"], "line_no"
    )
    supply_cells = numbered_shipments.selectExpr(
        "*", "'supply' AS block", "1L AS column_no", "'QTY' AS heading"
    )
    return union_all(bom_cells, figure_cells, supply_cells)


def _aggregate_weekly_lines(cells: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Aggregate weekly ``quantities`` per figure line. A line's cells are co-located, so it shuffles as one row."""
    weekly_sums_sql = ", ".join(
        f"sum(IF(week_start = DATE'{week}', qty, 0))" for week in weeks
    )
    return cells.groupBy(*FIGURE_LINE_KEYS).agg(
        expr(f"CAST(array({weekly_sums_sql}) AS ARRAY<BIGINT>) AS quantities")
    )
