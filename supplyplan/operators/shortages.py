"""Detect when groups run out of stock and which sales items and systems are affected."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, expr, when

from supplyplan.functions.calendar import date_array, week_start, is_in_horizon
from supplyplan.operators.attach_rates import PLANNED_MEASURE, clean_rates
from supplyplan.operators.balances import (
    FORECAST_SCENARIO,
    Scenario,
    running_balance,
    supply_flows,
    weekly_flows,
)
from supplyplan.operators.dispo import (
    MEASURES,
    clean_cells,
    filter_exports_by_date,
    filter_by_figures,
)
from supplyplan.operators.dos import compute_item_demand
from supplyplan.operators.joins import equi_join, filter_not_null, repartition_fixed
from supplyplan.operators.ledger import estimate_arrivals
from supplyplan.operators.master import select_distinct_non_null, get_distinct_listings
from supplyplan.operators.reshape import fill_grid
from supplyplan.settings import Horizon


def compute_min_balances(
    series: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``lowest_balance`` and ``first_short_week`` (null if it has no shortage)."""
    return series.groupBy(*extra_keys, "group_id").agg(
        expr("min(balance) AS lowest_balance"),
        expr("min(week_start) FILTER (WHERE balance < 0) AS first_short_week"),
    )


def short_groups(series: DataFrame) -> DataFrame:
    """Return the groups whose balance falls below 0, each with its ``first_short_week``."""
    return filter_not_null(compute_min_balances(series), "first_short_week").drop(
        "lowest_balance"
    )


def find_shortage_runs(scenarios: DataFrame, horizon: Horizon) -> DataFrame:
    """Find runs of consecutive weeks with a negative balance (gaps and islands).

    Weeks in the same run share the same running count of non-negative weeks.
    """
    running_window = "PARTITION BY group_id, scenario ORDER BY week_start"
    return (
        scenarios.selectExpr(
            "*", f"count_if(balance >= 0) OVER ({running_window}) AS good_weeks"
        )
        .where("balance < 0")
        .groupBy("group_id", "scenario", "good_weeks")
        .agg(
            expr("min(week_start) AS first_week"),
            expr("max(week_start) AS last_week"),
            expr("int(count(*)) AS weeks_short"),
            expr("min(balance) AS lowest_balance"),
            expr("min(struct(balance, week_start)).week_start AS lowest_week"),
        )
        .selectExpr(
            "* EXCEPT (good_weeks)",
            f"IF(last_week + 7 < DATE'{horizon.last_day}', last_week + 7, NULL) AS recovery_week",
        )
    )


def find_items_at_risk(shortages: DataFrame, master: DataFrame) -> DataFrame:
    """Find the sales items that use a group with a shortage, along with the group that runs out first."""
    first_shortage_sql = "min(struct(first_short_week, group_id)) FILTER (WHERE first_short_week IS NOT NULL)"
    return (
        equi_join(
            select_distinct_non_null(master, "soi", "group_id"),
            shortages,
            ["group_id"],
            "left",
        )
        .groupBy("soi")
        .agg(
            expr("count(*) AS groups_used"),
            expr("count(first_short_week) AS groups_short"),
            expr("min(first_short_week) AS first_short_week"),
            expr(f"({first_shortage_sql}).group_id AS limiting_group"),
        )
        .where("groups_short > 0")
    )


def compute_demand_at_risk(
    shortages: DataFrame, master: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return the result of ``find_items_at_risk`` with each item's ``monthly_demand``."""
    items_at_risk = find_items_at_risk(shortages, master).join(
        compute_item_demand(forecast), "soi", "left"
    )
    return items_at_risk.fillna({"monthly_demand": 0.0})


def compute_system_exposure(
    shortages: DataFrame, master: DataFrame, rates: DataFrame, month: date
) -> DataFrame:
    """Compute the share of each system's planned option mix that uses a group with a shortage."""
    option_mix = (
        filter_not_null(clean_rates(rates), "soi")
        .where(
            f"measure_name = '{PLANNED_MEASURE}' AND rate > 0 AND month_start = DATE'{month}'"
        )
        .groupBy("system_key", "soi")
        .agg(F.max("rate").alias("rate"))
    )
    return (
        equi_join(option_mix, find_items_at_risk(shortages, master), ["soi"], "left")
        .groupBy("system_key")
        .agg(
            expr("count(*) AS planned_sois"),
            expr("count(first_short_week) AS sois_at_risk"),
            expr(
                "sum(IF(first_short_week IS NULL, 0, rate)) / sum(rate) AS rate_share_at_risk"
            ),
            expr("min(first_short_week) AS first_short_week"),
        )
    )


def compute_transit_shortages(
    export: DataFrame, master: DataFrame, ledger: DataFrame, horizon: Horizon
) -> DataFrame:
    """Compare each group's minimum balance and first shortage week with supply dated by departure vs. arrival.

    Standard forecast balances count a shipment in its departure week, which ignores transit time.
    """
    flows = weekly_flows(export, master, ledger, horizon, [FORECAST_SCENARIO.demand])
    arrivals = (
        estimate_arrivals(ledger, horizon.first)
        .where(is_in_horizon("arrival", horizon))
        .groupBy("group_id", week_start("arrival").alias("week_start"))
        .agg(F.sum("qty").alias("arriving"))
    )
    arrival_scenario = Scenario(supply="arriving", demand=FORECAST_SCENARIO.demand)
    return (
        flows.join(arrivals, ["group_id", "week_start"], "left")
        .fillna({"arriving": 0.0})
        .withColumns(
            {
                "balance": running_balance(FORECAST_SCENARIO),
                "on_hand": running_balance(arrival_scenario),
            }
        )
        .groupBy("group_id")
        .agg(
            expr("min(balance) AS lowest_by_departure"),
            expr(
                "min(week_start) FILTER (WHERE balance < 0) AS short_week_by_departure"
            ),
            expr("min(on_hand) AS lowest_by_arrival"),
            expr("min(week_start) FILTER (WHERE on_hand < 0) AS short_week_by_arrival"),
        )
    )


def shortage_history(
    exports: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    export_dates: Sequence[date],
    horizon_weeks: int,
) -> DataFrame:
    """Compute each group's minimum forecast balance, first shortage week and ``trend`` per export date.

    All exports are projected in one pass. Weeks stay pivoted into columns while flows are aggregated and
    joined, so each material or group has one row per export. Groups are explicitly repartitioned before
    being exploded by export or week; otherwise AQE would coalesce the small input into a few tasks.
    """
    keys = ["export_date", "group_id"]
    exploded_dates = explode(date_array(export_dates)).alias("export_date")
    week = col("week")
    is_stock = col("figure").isin(*MEASURES["stock"])

    def filter_to_horizon(df: DataFrame) -> DataFrame:
        day_offset = datediff("week_start", week_start("export_date"))
        return df.where(day_offset.between(0, 7 * horizon_weeks - 1)).withColumn(
            "week", (day_offset / 7).cast("int")
        )

    def sum_by_week(measure: str) -> list[Column]:
        return [
            expr(f"sum({measure}) FILTER (WHERE week = {n}) AS {measure}_{n}")
            for n in range(horizon_weeks)
        ]

    cells = filter_by_figures(
        clean_cells(filter_exports_by_date(exports, *export_dates)),
        MEASURES["stock"] + MEASURES[FORECAST_SCENARIO.demand],
    )
    materials = (
        filter_to_horizon(filter_not_null(cells, "codenumber").where("qty <> 0"))
        .withColumns(
            {
                "stock": when(is_stock & (week == 0), cells.qty),
                "demand": when(~is_stock, cells.qty),
            }
        )
        .groupBy("export_date", "codenumber")
        .agg(F.sum("stock").alias("stock"), *sum_by_week("demand"))
    )
    stock_and_demand = equi_join(
        materials,
        get_distinct_listings(master).select("codenumber", "group_id"),
        ["codenumber"],
    )
    departures = (
        supply_flows(ledger.where("kind = 'confirmed'"))
        .groupBy("group_id", "week_start")
        .agg(F.sum("confirmed").alias("supply"))
    )
    departures_by_export = filter_to_horizon(
        repartition_fixed(departures, "group_id").select("*", exploded_dates)
    )
    supply = departures_by_export.groupBy(*keys).agg(*sum_by_week("supply"))
    grid = repartition_fixed(select_distinct_non_null(master, "group_id")).select(
        exploded_dates, "group_id"
    )
    stack_args = ", ".join(f"{n}, demand_{n}, supply_{n}" for n in range(horizon_weeks))
    flows = (
        repartition_fixed(
            fill_grid(grid, stock_and_demand.drop("codenumber"), supply), "group_id"
        )
        .selectExpr(
            *keys,
            "stock",
            f"stack({horizon_weeks}, {stack_args}) AS (week, {FORECAST_SCENARIO.demand}, {FORECAST_SCENARIO.supply})",
        )
        .withColumn("week_start", date_add(week_start("export_date"), week * 7))
    )
    series = flows.withColumn(
        "balance", running_balance(FORECAST_SCENARIO, ["export_date"])
    )
    trend_sql = """CASE lag(first_short_week IS NOT NULL) OVER (PARTITION BY group_id ORDER BY export_date)
               WHEN true THEN IF(first_short_week IS NULL, 'resolved', 'lasting')
               WHEN false THEN IF(first_short_week IS NULL, 'clear', 'new') END AS trend"""
    return compute_min_balances(series, ["export_date"]).selectExpr("*", trend_sql)
