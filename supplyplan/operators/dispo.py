"""The weekly planning export ("dispo"): stock, demand and receipts per material and week."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, expr, lit, when

from supplyplan.functions.calendar import (
    is_label_in_weeks,
    iso_week_label_sql,
    is_valid_week_label,
    lookup_week_start,
    parse_week_label,
)
from supplyplan.functions.cells import is_quantity, strip_apostrophes, parse_quantity
from supplyplan.operators.joins import filter_not_null, many_to_many_join
from supplyplan.operators.reshape import unpivot_cells

# The key figures of the export that the reports use.
KEY_FIGURES = ("Stock", "NetForecast", "CustOrders CDD", "CustOrders RDD", "Supply LP")

# Maps each weekly report measure to the key figures it sums.
MEASURES = {
    "stock": ("Stock",),
    "net_forecast": ("NetForecast",),
    "orders_cdd": ("CustOrders CDD",),
    "orders_rdd": ("CustOrders RDD",),
    "receipts": ("Supply LP",),
    "safety_stock": ("Safety Stock",),
    "gross_demand": ("NetForecast", "CustOrders RDD"),
}

CELL_KEYS = ("row_id", "cell_no", "export_date", "codenumber", "figure")
CLEAN_COLUMNS = (*CELL_KEYS, "week_start", "qty")


def filter_exports_by_date(exports: DataFrame, *export_dates: date) -> DataFrame:
    """Return the sheet rows for the given export dates."""
    return exports.where(col("export_date").isin(*export_dates))


def relabel_weeks_by_position(export: DataFrame, first_week: date) -> DataFrame:
    """Overwrite the cell headings with consecutive week labels starting at ``first_week``."""
    heading_sql = iso_week_label_sql(f"DATE'{first_week}' + 7 * place")
    cells_sql = f"transform(cells, (cell, place) -> struct({heading_sql} AS heading, cell.val AS val))"
    return export.withColumn("cells", expr(cells_sql))


def drop_blank_rows(export: DataFrame) -> DataFrame:
    """Drop sheet rows whose keys and values are all null."""
    return export.where(
        "coalesce(codenumber, figure, array_max(cells.val)) IS NOT NULL"
    )


def clean_rows(export: DataFrame) -> DataFrame:
    """Drop blank sheet rows and strip apostrophes from the key columns."""
    return _clean_keys(drop_blank_rows(export))


def filter_parseable_rows(rows: DataFrame) -> DataFrame:
    """Return the sheet rows with at least one parseable cell."""
    return rows.where(
        exists(
            "cells",
            lambda cell: is_valid_week_label(cell.heading) & is_quantity(cell.val),
        )
    )


def explode_parseable_cells(
    rows: DataFrame, weeks: Iterable[date] | None = None
) -> DataFrame:
    """Explode sheet rows into one row per parseable cell, adding ``cell_no``, ``week_start`` and ``qty``.

    If ``weeks`` (Mondays) is given, only those weeks are kept and headings are looked up instead of parsed.
    """
    if weeks is None:
        is_week = is_valid_week_label("heading")
        week_start = parse_week_label("heading")
    else:
        week_starts = list(weeks)
        is_week = is_label_in_weeks("heading", week_starts)
        week_start = lookup_week_start("heading", week_starts)
    cells = unpivot_cells(rows).where(is_week & is_quantity("val"))
    parsed_cells = cells.withColumns(
        {"week_start": week_start, "qty": parse_quantity("val")}
    )
    return parsed_cells.drop("heading", "val")


def clean_cells(export: DataFrame, weeks: Iterable[date] | None = None) -> DataFrame:
    """Clean the raw export and unpivot it to long format with integer quantities."""
    return explode_parseable_cells(clean_rows(export), weeks)


def join_cells_with_mapping(
    export: DataFrame, mapping: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join the cleaned cells to ``mapping`` on material.

    The join runs before the unpivot, so sheet rows are shuffled rather than individual cells. Blank
    rows are dropped after the join, so that its join key count only reads one column.
    """
    join_keys = [*scope, "codenumber"]
    rows = _clean_keys(export).select(
        *join_keys, "row_id", "export_date", "figure", "cells"
    )
    cells = explode_parseable_cells(
        drop_blank_rows(many_to_many_join(rows, mapping, join_keys, "left"))
    )
    return cells.select(
        *scope,
        *CLEAN_COLUMNS,
        *(name for name in mapping.columns if name not in join_keys),
    )


def find_rejected_cells(export: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the raw cells that ``clean_cells`` cannot parse, each with a rejection ``reason``."""
    is_week = coalesce(is_valid_week_label("heading"), lit(False))
    reason = when(is_week, "bad_quantity").otherwise("bad_heading")
    rejected_cells = unpivot_cells(drop_blank_rows(export)).where(
        ~(is_week & is_quantity("val"))
    )
    return rejected_cells.select(
        *scope, *CELL_KEYS, "heading", "val", reason.alias("reason")
    )


def filter_by_figures(df: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Return the rows or cells whose key figure exactly matches one of ``figures``."""
    return df.where(_figure_filter_sql(figures))


def measure_sums(measures: Sequence[str]) -> list[Column]:
    """Build a sum expression for each of the given ``MEASURES``; a sum is null if no cell matches."""
    return [
        expr(
            f"sum(qty) FILTER (WHERE {_figure_filter_sql(MEASURES[measure])}) AS {measure}"
        )
        for measure in measures
    ]


def aggregate_measures(
    cells: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by ``keys``, omitting groups that have no cell for any of them."""
    figures = sorted({figure for measure in measures for figure in MEASURES[measure]})
    return filter_by_figures(cells, figures).groupBy(*keys).agg(*measure_sums(measures))


def aggregate_by_material_week(
    cells: DataFrame, measures: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures by material and week.

    Reports start from this pre-aggregation to limit skew: a material with many frame contracts is
    reduced to one row per week before it is shuffled or joined.
    """
    keys = [*scope, "codenumber", "week_start"]
    return aggregate_measures(filter_not_null(cells, "codenumber"), keys, measures)


def select_opening_stock_cells(export: DataFrame, first_week: date) -> DataFrame:
    """Return the stock cells of the first week; later stock is the planning system's own projection."""
    return filter_by_figures(clean_cells(export, [first_week]), MEASURES["stock"])


def compute_lead_times(export: DataFrame) -> DataFrame:
    """Compute ``lead_days``, the maximum planned delivery time per material and export."""
    valid_rows = filter_not_null(clean_rows(export), "codenumber", "planned_deliv_days")
    max_lead_days = F.max("planned_deliv_days").alias("lead_days")
    return valid_rows.groupBy("codenumber", "export_date").agg(max_lead_days)


def _clean_keys(export: DataFrame) -> DataFrame:
    return export.withColumns(
        {key: strip_apostrophes(key) for key in ("codenumber", "figure")}
    )


def _figure_filter_sql(figures: Sequence[str]) -> str:
    return f"figure IN ({', '.join(map(repr, figures))})"
