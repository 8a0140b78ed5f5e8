"""The monthly sales-item forecast: forward demand, days of supply ("DoS") and material requirements."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr

from supplyplan.functions.series import mean
from supplyplan.operators.dispo import select_opening_stock_cells
from supplyplan.operators.joins import equi_join, filter_not_null, many_to_many_join
from supplyplan.operators.master import get_max_usage, select_distinct_non_null
from supplyplan.operators.reshape import fill_grid, unpivot_cells

# The forward average skips the current month and covers the next five.
FIRST_FORWARD_MONTH = 2
FORWARD_MONTHS = 5


def select_month_cells(forecast: DataFrame) -> DataFrame:
    """Keep only the forecast's month cells, identified by a ``[`` in the heading."""
    return forecast.withColumn(
        "cells", expr("filter(cells, c -> contains(c.heading, '['))")
    )


def add_forward_averages(forecast: DataFrame) -> DataFrame:
    """Add ``average_5mth`` to each forecast row, ignoring nulls and NaNs and rounding half to even."""
    slice_sql = f"slice(cells.val, {FIRST_FORWARD_MONTH}, {FORWARD_MONTHS})"
    valid_values_sql = (
        f"filter({slice_sql}, x -> x IS NOT NULL AND NOT isnan(x)) AS forward"
    )
    rows = select_month_cells(forecast).selectExpr("*", valid_values_sql)
    return rows.withColumn("average_5mth", bround(mean("forward"))).drop("forward")


def get_item_groups(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct (sales item, group) pairs, including those with a null group."""
    return master.select(*scope, "soi", "group_id").distinct()


def averages_by_group(
    forecast: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each forecast row with its average and month ``cells``, once per group of its sales item."""
    averages = add_forward_averages(
        forecast.select(*scope, "row_id", "soi", "measure_name", "cells")
    )
    joined = many_to_many_join(
        averages, get_item_groups(master, scope), [*scope, "soi"], "left"
    )
    return joined.select(
        *scope, "row_id", "group_id", "soi", "measure_name", "average_5mth", "cells"
    )


def compute_item_demand(forecast: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ``monthly_demand`` per sales item as the sum of its rounded row averages, defaulting to 0."""
    monthly_demand = expr("coalesce(sum(average_5mth), 0) AS monthly_demand")
    return (
        add_forward_averages(filter_not_null(forecast, "soi"))
        .groupBy(*scope, "soi")
        .agg(monthly_demand)
    )


def compute_group_demand(
    forecast: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``average_5mth`` per group. A sales item counts in full for each of its groups."""
    item_groups = select_distinct_non_null(master, *scope, "soi", "group_id")
    demand = equi_join(
        compute_item_demand(forecast, scope), item_groups, [*scope, "soi"]
    )
    return demand.groupBy(*scope, "group_id").agg(
        F.sum("monthly_demand").alias("average_5mth")
    )


def compute_group_opening_stock(
    export: DataFrame, master: DataFrame, first_week: date
) -> DataFrame:
    """Compute ``opening_stock`` for each group with stock data, counting each material once."""
    stock = (
        select_opening_stock_cells(export, first_week)
        .groupBy("codenumber")
        .agg(F.sum("qty").alias("qty"))
    )
    stock_with_groups = equi_join(
        stock,
        select_distinct_non_null(master, "codenumber", "group_id"),
        ["codenumber"],
    )
    return stock_with_groups.groupBy("group_id").agg(
        F.sum("qty").alias("opening_stock")
    )


def days_of_supply(
    export: DataFrame, master: DataFrame, forecast: DataFrame, first_week: date
) -> DataFrame:
    """Compute each group's days of supply from opening stock and forward demand, assuming 30-day months."""
    demand = compute_group_demand(forecast, master).withColumnRenamed(
        "average_5mth", "monthly_demand"
    )
    group_totals = fill_grid(
        select_distinct_non_null(master, "group_id"),
        compute_group_opening_stock(export, master, first_week),
        demand,
    )
    days_sql = (
        "CASE WHEN monthly_demand > 0 THEN 30D * opening_stock / monthly_demand END"
    )
    return group_totals.selectExpr("*", f"{days_sql} AS days_of_supply")


def explode_demand(forecast: DataFrame, master: DataFrame) -> DataFrame:
    """Explode the forecast into the required quantity and sales item count per material and month."""
    cells = unpivot_cells(select_month_cells(forecast)).where(
        "val IS NOT NULL AND NOT isnan(val)"
    )
    item_demand = cells.groupBy("soi", col("cell_no").alias("month_no")).agg(
        F.sum("val").alias("units")
    )
    return (
        equi_join(item_demand, get_max_usage(master, "codenumber"), ["soi"])
        .groupBy("codenumber", "month_no")
        .agg(expr("sum(units * usage_qty) AS required_qty"), expr("count(*) AS sois"))
    )
