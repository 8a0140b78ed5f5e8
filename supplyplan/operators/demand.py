"""Demand reports per material: stock runout, plan changes and forecast accuracy.

Cells are first aggregated by material and week, so each material's window partition is bounded
by the number of weeks, regardless of how many sheet rows it has.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, trunc

from supplyplan.functions.calendar import date_array
from supplyplan.operators.dispo import (
    clean_cells,
    aggregate_by_material_week,
    measure_sums,
    aggregate_measures,
)
from supplyplan.operators.joins import equi_join, filter_not_null
from supplyplan.operators.master import select_distinct_non_null
from supplyplan.operators.ordering import add_window_columns
from supplyplan.operators.reshape import fill_grid
from supplyplan.settings import Horizon
from supplyplan.storage import checkpoint

MATERIAL_WEEK_WINDOW = "PARTITION BY codenumber ORDER BY week_start"

# A material is in a class if higher-ranked materials account for less than this percentage of demand.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def compute_runout(export: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute each material's runout week, with and without scheduled receipts."""
    weekly_totals = (
        filter_not_null(clean_cells(export, horizon), "codenumber")
        .groupBy("codenumber", "week_start")
        .agg(*measure_sums(["stock", "gross_demand", "receipts"]))
    )
    opening_stock = expr(f"IF(week_start = DATE'{horizon.first}', stock, 0)")
    return (
        weekly_totals.fillna(0)
        .withColumn("stock", opening_stock)
        .selectExpr(
            "*",
            f"sum(stock - gross_demand) OVER ({MATERIAL_WEEK_WINDOW}) AS left_over",
            f"sum(receipts) OVER ({MATERIAL_WEEK_WINDOW}) AS received",
        )
        .groupBy("codenumber")
        .agg(
            expr("sum(stock) AS opening_stock"),
            expr("sum(gross_demand) AS gross_demand"),
            expr("sum(receipts) AS receipts"),
            expr("min(week_start) FILTER (WHERE left_over < 0) AS runout_week"),
            expr(
                "min(week_start) FILTER (WHERE left_over + received < 0) AS runout_week_with_receipts"
            ),
        )
    )


def compute_backlog(export: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute how far each material's confirmed deliveries lag behind its requested deliveries.

    A backlog carries forward until the material's next week with data, so gaps need not be filled.
    """
    weekly_orders = aggregate_by_material_week(
        clean_cells(export, horizon), ["orders_rdd", "orders_cdd"]
    ).fillna(0)
    next_week_sql = f"lead(week_start, 1, DATE'{horizon.last_day}' + 1) OVER ({MATERIAL_WEEK_WINDOW})"
    return (
        weekly_orders.selectExpr(
            "*",
            f"sum(orders_rdd - orders_cdd) OVER ({MATERIAL_WEEK_WINDOW}) AS backlog",
            f"datediff({next_week_sql}, week_start) div 7 AS weeks",
        )
        .groupBy("codenumber")
        .agg(
            expr("int(sum(weeks) FILTER (WHERE backlog > 0)) AS weeks_behind"),
            expr("sum(weeks * backlog) FILTER (WHERE backlog > 0) AS unit_weeks"),
            expr("max(backlog) AS peak_backlog"),
            expr("min(struct(-backlog, week_start)).week_start AS peak_week"),
            expr("max_by(backlog, week_start) AS closing_backlog"),
        )
        .where("peak_backlog > 0")
    )


def compute_plan_changes(
    exports: DataFrame, export_dates: Sequence[date], horizon_weeks: int
) -> DataFrame:
    """Compute the change in each material's gross demand between consecutive exports.

    Each export covers ``horizon_weeks`` weeks. ``export_dates`` must be in ascending order.
    """
    demand = aggregate_by_material_week(
        clean_cells(exports), ["gross_demand"], ["export_date"]
    )
    # Emit each row twice: as the current value for its own export and the previous value for the next.
    stack_sql = """stack(2, export_date, get(dates, place - 2), 0L, gross_demand,
                        get(dates, place), export_date, gross_demand, 0L)
               AS (export_date, previous_date, previous_qty, current_qty)"""
    comparison_keys = ["export_date", "codenumber", "previous_date"]
    qty_sums = [
        F.sum(col_name).alias(col_name) for col_name in ("previous_qty", "current_qty")
    ]
    return (
        demand.where("gross_demand <> 0")
        .repartition("codenumber")
        .withColumn("dates", date_array(export_dates))
        .selectExpr("*", "int(array_position(dates, export_date)) AS place")
        .selectExpr("codenumber", "week_start", stack_sql)
        .where(
            f"week_start >= export_date AND week_start <= previous_date + {7 * (horizon_weeks - 1)}"
        )
        .groupBy(*comparison_keys, "week_start")
        .agg(*qty_sums)
        .groupBy(*comparison_keys)
        .agg(
            *qty_sums,
            expr("int(count_if(previous_qty <> current_qty)) AS weeks_changed"),
            expr("sum(abs(current_qty - previous_qty)) AS moved_qty"),
        )
        .where("weeks_changed > 0")
    )


def compute_accuracy_by_lag(
    exports: DataFrame, master: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Compute forecast accuracy per group and lag, taking actual demand from each week's own export.

    ``pairs`` counts the pairs of ``export_dates`` with a given lag and is the same for all groups.
    """
    cells = clean_cells(exports, [day for day in export_dates if day.weekday() == 0])
    demand = aggregate_by_material_week(
        cells.where("export_date <= week_start"), ["gross_demand"], ["export_date"]
    )
    weekly_group_demand = (
        equi_join(
            demand,
            select_distinct_non_null(master, "codenumber", "group_id"),
            ["codenumber"],
        )
        .groupBy("group_id", "week_start", "export_date")
        .agg(F.sum("gross_demand").alias("qty"))
        .groupBy("group_id", "week_start")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(export_date, qty))) AS by_export"
            )
        )
    )
    forecast_errors = (
        weekly_group_demand.select(
            "*", explode(date_array(export_dates)).alias("planned_on")
        )
        .where("planned_on < week_start")
        .selectExpr(
            "group_id",
            "int(datediff(week_start, planned_on) div 7) AS lag_weeks",
            "coalesce(by_export[planned_on], 0) AS planned_qty",
            "coalesce(by_export[week_start], 0) AS actual_qty",
        )
        .selectExpr("*", "abs(planned_qty - actual_qty) AS abs_error")
    )
    pair_counts = Counter(
        (later - earlier).days // 7 for earlier, later in combinations(export_dates, 2)
    )
    map_entries_sql = ", ".join(f"{lag}, {count}" for lag, count in pair_counts.items())
    pairs_by_lag_sql = f"CAST(map({map_entries_sql}) AS MAP<INT, BIGINT>)"
    grid = select_distinct_non_null(master, "group_id").selectExpr(
        "*", f"explode(map_keys({pairs_by_lag_sql})) AS lag_weeks"
    )
    return fill_grid(grid, forecast_errors).selectExpr(
        *grid.columns,
        f"{pairs_by_lag_sql}[lag_weeks] AS pairs",
        "planned_qty",
        "actual_qty",
        "abs_error",
        "IF(actual_qty > 0, abs_error / actual_qty, NULL) AS error_share",
        "IF(actual_qty > 0, (planned_qty - actual_qty) / actual_qty, NULL) AS bias_share",
    )


def rollup_by_vendor(export: DataFrame) -> DataFrame:
    """Aggregate monthly demand, receipts and material counts by vendor and purchasing group, with all subtotals."""
    cells = clean_cells(export).withColumn("month_start", trunc("week_start", "month"))
    month, vendor, group = keys = ["month_start", "vendor_name", "purchasing_group"]
    material_totals = aggregate_measures(
        cells, [*keys, "codenumber"], ["gross_demand", "receipts"]
    )
    grains_sql = "array('vendor_and_group', 'vendor', 'purchasing_group', 'total')"
    return (
        material_totals.groupingSets(
            [keys, [month, vendor], [month, group], [month]], *keys
        )
        .agg(
            expr(f"{grains_sql}[int(grouping_id())] AS grain"),
            expr("coalesce(sum(gross_demand), 0) AS gross_demand"),
            expr("coalesce(sum(receipts), 0) AS receipts"),
            expr("count(DISTINCT codenumber) AS materials"),
        )
        .select("grain", *keys, "gross_demand", "receipts", "materials")
    )


def assign_abc_classes(export: DataFrame, horizon: Horizon) -> DataFrame:
    """Rank materials with demand into ABC classes and compute their weekly coefficient of variation."""
    weekly_demand = aggregate_by_material_week(
        clean_cells(export, horizon), ["gross_demand"]
    )
    # Compute the combined variance of the weeks with data and the missing (zero-demand) weeks.
    coverage_sql = f"count(*) / {horizon.weeks}"
    variance_sql = f"{coverage_sql} * (var_pop(gross_demand) + (1 - {coverage_sql}) * pow(avg(gross_demand), 2))"
    material_stats = checkpoint(
        weekly_demand.groupBy("codenumber")
        .agg(
            expr("sum(gross_demand) AS gross_demand"),
            expr(f"sqrt({variance_sql}) AS deviation"),
        )
        .where("gross_demand > 0")
    )
    total_demand = material_stats.selectExpr("coalesce(sum(gross_demand), 0)").first()[
        0
    ]
    ranked = add_window_columns(
        material_stats,
        [],
        [desc("gross_demand"), "codenumber"],
        totals={"demand_rank": "1", "running": "gross_demand"},
    )
    class_cases_sql = " ".join(
        f"WHEN (running - gross_demand) * 100BD < {total_demand * percent}BD THEN '{abc_class}'"
        for abc_class, percent in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        "codenumber",
        "gross_demand",
        "demand_rank",
        f"running / {total_demand} AS running_share",
        f"CASE {class_cases_sql} ELSE 'C' END AS abc_class",
        f"deviation * {horizon.weeks} / gross_demand AS variation",
    )


def profile_exports(exports: DataFrame) -> DataFrame:
    """Profile each export and key figure, estimating distinct materials and quantiles with fixed-size sketches."""
    return (
        filter_not_null(clean_cells(exports), "figure")
        .where("qty <> 0")
        .groupBy("export_date", "figure")
        .agg(
            expr("count(*) AS nonzero_cells"),
            expr("sum(qty) AS total_qty"),
            expr("hll_sketch_estimate(hll_sketch_agg(codenumber, 14)) AS materials"),
            expr("percentile_approx(qty, array(0.5, 0.9, 0.99), 1000) AS qty"),
        )
        .selectExpr(
            "* EXCEPT (qty)",
            "qty[0] AS qty_p50",
            "qty[1] AS qty_p90",
            "qty[2] AS qty_p99",
        )
    )
