"""Opening stock and gross weekly demand per component."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from supplyplan.operators.dispo import (
    MEASURES,
    clean_cells,
    join_cells_with_mapping,
    aggregate_by_material_week,
    aggregate_measures,
    filter_by_figures,
)
from supplyplan.operators.joins import (
    equi_join,
    left_join_skewed_right,
    filter_not_null,
)
from supplyplan.operators.master import select_distinct_non_null


def component_mapping(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct material-to-component mappings per group."""
    return master.select(*scope, "codenumber", "component", "group_id").distinct()


def component_cells(
    export: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join cleaned export cells to the component mapping, giving one row per cell, component and group."""
    return join_cells_with_mapping(export, component_mapping(master, scope), scope)


def component_demand(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``gross_demand`` from ``component_cells`` by component and week."""
    return aggregate_measures(
        filter_not_null(cells, "component"),
        [*scope, "component", "week_start"],
        ["gross_demand"],
    )


def component_stock(
    cells: DataFrame, monday: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the opening ``stock`` values from ``component_cells`` without aggregating them."""
    stock = filter_by_figures(
        filter_not_null(cells, "component"), MEASURES["stock"]
    ).where(col("week_start") == monday)
    return stock.selectExpr(*scope, "component", "qty AS stock")


def join_demand_with_stock(
    demand: DataFrame, stock: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join long- or wide-format demand to stock by component, repeating it for each stock row."""
    join_keys = [*scope, "component"]
    demand_cols = [column for column in demand.columns if column not in join_keys]
    return left_join_skewed_right(demand, stock, join_keys).select(
        *join_keys, "stock", *demand_cols
    )


def allocate_pooled(export: DataFrame, master: DataFrame, monday: date) -> DataFrame:
    """Aggregate opening stock and weekly demand per component, counting each material once."""
    material_totals = aggregate_by_material_week(
        clean_cells(export), ["stock", "gross_demand"]
    )
    component_totals = (
        equi_join(
            material_totals,
            select_distinct_non_null(master, "codenumber", "component"),
            ["codenumber"],
        )
        .groupBy("component", "week_start")
        .agg(F.sum("stock").alias("stock"), F.sum("gross_demand").alias("gross_demand"))
    )
    opening_stock_sql = f"max(IF(week_start = DATE'{monday}', stock, NULL)) OVER (PARTITION BY component)"
    pooled = component_totals.selectExpr(
        "component", "week_start", f"{opening_stock_sql} AS stock", "gross_demand"
    )
    return filter_not_null(pooled, "gross_demand")
