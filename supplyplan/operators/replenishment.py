"""Determine what to order, expedite or cancel from each group's ``forecast_series``.

A series has one row per group and horizon week, which bounds the size of every window and array here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from supplyplan.functions.calendar import iso_week_label, week_start, is_in_horizon
from supplyplan.operators.balances import (
    FORECAST_SCENARIO,
    HEALTHY_STOCK_SCENARIO,
    running_balance,
    supply_flows,
    weekly_flows,
)
from supplyplan.operators.dispo import compute_lead_times
from supplyplan.operators.joins import equi_join, filter_not_null, union_all
from supplyplan.operators.ledger import filter_confirmed_shipments
from supplyplan.operators.master import get_group_descriptions, select_distinct_non_null
from supplyplan.operators.ordering import add_window_columns
from supplyplan.settings import Horizon, Settings
from supplyplan.storage import checkpoint

GROUP_WEEK_WINDOW = "PARTITION BY group_id ORDER BY week_start"

# Pegging subtracts running totals, so it uses decimals to avoid floating-point residuals. Summands have
# one extra decimal place because Spark reduces the scale by one when adding maximum-precision totals.
QUANTITY_DECIMAL_TYPE = "DECIMAL(29, 9)"
SUMMAND_DECIMAL_TYPE = "DECIMAL(30, 10)"


def get_group_lead_times(export: DataFrame, master: DataFrame) -> DataFrame:
    """Return the maximum ``lead_days`` across each group's materials."""
    materials = equi_join(
        compute_lead_times(export),
        select_distinct_non_null(master, "codenumber", "group_id"),
        ["codenumber"],
    )
    return materials.groupBy("group_id").agg(F.max("lead_days").alias("lead_days"))


def propose_orders(
    series: DataFrame, lead_days: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the minimum extra supply per week that keeps each group in stock, and when to order it."""
    net_requirements = (
        series.selectExpr(
            "*", f"greatest(-min(balance) OVER ({GROUP_WEEK_WINDOW}), 0) AS shortfall"
        )
        .selectExpr(
            "group_id",
            "week_start AS need_week",
            f"shortfall - lag(shortfall, 1, 0) OVER ({GROUP_WEEK_WINDOW}) AS order_qty",
        )
        .where("order_qty > 0")
    )
    return (
        net_requirements.join(lead_days, "group_id", "left")
        .selectExpr("*", "need_week - lead_days AS order_by")
        .selectExpr("*", f"order_by < DATE'{settings.today}' AS is_late")
    )


def order_coverage(
    series: DataFrame, order_lines: DataFrame, master: DataFrame, horizon: Horizon
) -> DataFrame:
    """For each group with a shortage, report whether the order lines ready to send would cover it.

    A line counts toward every group that lists its material, in its required week, or in the first
    week if it is past due. ``uncovered_qty`` is the quantity still to be ordered. Lines without a
    ``vendor_code`` provide no coverage and are summed in ``held_up_qty``. ``shared_qty`` is the part
    of ``ordered_qty`` that also counts toward other groups.
    """
    due_lines = order_lines.where(
        f"order_qty > 0 AND reqd_date <= DATE'{horizon.last_day}'"
    )
    week = week_start(f"greatest(reqd_date, DATE'{horizon.first}')").alias("week_start")
    materials = due_lines.groupBy(col("pr_item").alias("codenumber"), week).agg(
        expr("sum(order_qty) FILTER (WHERE vendor_code IS NOT NULL) AS ordered"),
        expr("sum(order_qty) FILTER (WHERE vendor_code IS NULL) AS held_up"),
    )
    groups = select_distinct_non_null(master, "codenumber", "group_id")
    with_group_counts = equi_join(
        materials, groups.groupBy("codenumber").count(), ["codenumber"]
    )
    group_orders = equi_join(
        with_group_counts.selectExpr("*", "IF(count > 1, ordered, 0) AS shared"),
        groups,
        ["codenumber"],
    )
    weekly_sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("balance", "ordered", "held_up", "shared")
    )
    return (
        union_all(series, group_orders)
        .groupBy("group_id", "week_start")
        .agg(*weekly_sums)
        .selectExpr(
            "*", f"balance + sum(ordered) OVER ({GROUP_WEEK_WINDOW}) AS with_orders"
        )
        .groupBy("group_id")
        .agg(
            expr("min(week_start) FILTER (WHERE balance < 0) AS first_short_week"),
            expr("-min(balance) AS needed_qty"),
            expr("sum(ordered) AS ordered_qty"),
            expr(
                "min(week_start) FILTER (WHERE with_orders < 0) AS short_week_with_orders"
            ),
            expr("IF(min(with_orders) < 0, -min(with_orders), 0) AS uncovered_qty"),
            expr("sum(held_up) AS held_up_qty"),
            expr("sum(shared) AS shared_qty"),
        )
        .where("needed_qty > 0")
    )


def peg_supply(flows: DataFrame, ledger: DataFrame, horizon: Horizon) -> DataFrame:
    """Peg each week's demand to stock and then to shipments, in FIFO order.

    Demand and supply are converted to cumulative quantity intervals, and a source is pegged to a week
    where their intervals overlap. A final placeholder source, sized to total demand, captures any
    uncovered quantity.
    """
    cumulative_demand = flows.selectExpr(
        "*", f"sum(greatest(gross_demand, 0)) OVER ({GROUP_WEEK_WINDOW}) AS demand_end"
    )
    interval_sql = "struct(week_start AS demand_week, demand_end - gross_demand AS demand_start, demand_end)"
    groups = checkpoint(
        cumulative_demand.groupBy("group_id")
        .agg(
            expr("min_by(stock, week_start) AS stock"),
            expr("max(demand_end) AS demand"),
            expr(
                f"collect_list({interval_sql}) FILTER (WHERE gross_demand > 0) AS weeks"
            ),
        )
        .where("demand > 0")
    )
    shipments = equi_join(
        filter_confirmed_shipments(ledger).where(is_in_horizon("etd", horizon)),
        groups,
        ["group_id"],
    ).selectExpr(
        "group_id",
        "1 AS turn",
        "'shipment' AS source_type",
        "least(qty, demand) AS qty",
        "etd",
        "line_id",
    )
    stock_and_uncovered = groups.selectExpr(
        "group_id",
        "stack(2, 0, 'stock', stock, 2, 'uncovered', demand) AS (turn, source_type, qty)",
    ).where("qty > 0")
    sources = add_window_columns(
        union_all(shipments, stock_and_uncovered).withColumn(
            "qty", col("qty").cast(QUANTITY_DECIMAL_TYPE)
        ),
        ["group_id"],
        ["turn", "etd", "line_id"],
        totals={"source_end": f"CAST(qty AS {SUMMAND_DECIMAL_TYPE})"},
    ).withColumn("source_end", col("source_end").cast(QUANTITY_DECIMAL_TYPE))
    overlap_sql = (
        "least(source_end, demand_end) - greatest(source_end - qty, demand_start)"
    )
    weeks_late = greatest(datediff(week_start("etd"), "demand_week") / 7, lit(0)).cast(
        "int"
    )
    return (
        equi_join(sources, groups.select("group_id", "weeks"), ["group_id"])
        .selectExpr("*", "inline(weeks)")
        .where(f"{overlap_sql} > 0")
        .select(
            "group_id",
            "demand_week",
            "source_type",
            "line_id",
            expr(f"double({overlap_sql}) AS qty"),
            when(isnotnull("etd"), weeks_late).alias("weeks_late"),
        )
    )


def compute_supplier_dependence(
    series: DataFrame, ledger: DataFrame, horizon: Horizon
) -> DataFrame:
    """Compute each supplier's confirmed supply per group and the group's projected balance without it."""
    lines = (
        filter_not_null(ledger, "supplier", "qty")
        .where("kind = 'confirmed'")
        .where(is_in_horizon("etd", horizon))
    )
    suppliers = (
        supply_flows(lines, ["supplier"])
        .groupBy("group_id", "supplier", "week_start")
        .agg(F.sum("confirmed").alias("qty"))
        .groupBy("group_id", "supplier")
        .agg(
            expr("sum(qty) AS supplied_qty"),
            expr("collect_list(struct(week_start, qty)) AS weeks"),
        )
    )
    groups = series.groupBy("group_id").agg(
        expr("min(balance) AS lowest_balance"),
        expr("collect_list(struct(week_start, balance)) AS balances"),
    )
    supplier_counts = suppliers.groupBy("group_id").agg(count("*").alias("suppliers"))
    cumulative_supply_sql = "aggregate(weeks, 0D, (total, w) -> total + IF(w.week_start <= b.week_start, w.qty, 0))"
    without_supplier_sql = f"transform(balances, b -> struct(b.week_start AS week, b.balance - {cumulative_supply_sql} AS balance))"
    return (
        equi_join(suppliers, groups.join(supplier_counts, "group_id"), ["group_id"])
        .selectExpr("*", f"{without_supplier_sql} AS without")
        .selectExpr(
            "group_id",
            "supplier",
            "supplied_qty",
            "suppliers",
            "lowest_balance",
            "array_min(without.balance) AS lowest_without",
            "array_min(filter(without, w -> w.balance < 0).week) AS short_week_without",
            "lowest_balance >= 0 AND array_min(without.balance) < 0 AS is_critical",
        )
    )


def compute_excess_stock(
    series: DataFrame, master: DataFrame, ledger: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return groups with a positive closing balance and how much unshipped supply could be cancelled."""
    closing_balances = series.groupBy("group_id").agg(
        expr("max_by(balance, week_start) AS closing_balance"),
        expr("min(balance) AS lowest_balance"),
    )
    unshipped = (
        filter_confirmed_shipments(ledger)
        .where(is_in_horizon("etd", horizon))
        .where("coalesce(status, '') = ''")
        .groupBy("group_id")
        .agg(F.sum("qty").alias("open_supply"))
    )
    status = master.groupBy("group_id").agg(
        expr("max_by(group_status <=> 'EOL', row_id) AS is_eol")
    )
    return (
        closing_balances.where("closing_balance > 0")
        .join(unshipped, "group_id", "left")
        .fillna({"open_supply": 0.0})
        .selectExpr("*", "least(closing_balance, open_supply) AS cancellable_qty")
        .join(status, "group_id")
    )


def compute_healthy_stock(
    export: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    horizon: Horizon,
    cover_weeks: int = 4,
    service_factor: float = 1.65,
) -> DataFrame:
    """Compute the balance report's fifth scenario, where ``balance`` is the target end-of-week stock.

    The target is ``cover_stock`` plus ``safety_stock``. Cover stock is the demand of the next
    ``cover_weeks``, using the group's mean for weeks beyond the horizon. Safety stock buffers demand
    variability during the lead time: ``service_factor`` (1.65 for a 95% service level) times the
    standard deviation of weekly demand times the square root of the lead time in weeks, which
    defaults to ``cover_weeks``. It is floored at the export's own safety stock. ``missing_stock`` is
    the shortfall of ``projected_balance`` against the target.
    """
    lookahead_window = (
        f"{GROUP_WEEK_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {cover_weeks} FOLLOWING"
    )
    cover_stock_sql = f"""coalesce(sum(demand) OVER ({lookahead_window}), 0)
                + ({cover_weeks} - count(*) OVER ({lookahead_window})) * avg(demand) OVER (PARTITION BY group_id)"""
    safety_stock_sql = f"""{service_factor}D * stddev_pop(demand) OVER (PARTITION BY group_id)
                 * sqrt(greatest(coalesce(lead_days / 7, {cover_weeks}), 0))"""
    stock_levels = (
        weekly_flows(
            export, master, ledger, horizon, [FORECAST_SCENARIO.demand, "safety_stock"]
        )
        .withColumns(
            {
                "projected": running_balance(FORECAST_SCENARIO),
                "demand": expr("greatest(gross_demand, 0)"),
            }
        )
        .join(get_group_lead_times(export, master), "group_id", "left")
        .withColumn("cover_stock", expr(cover_stock_sql))
        .withColumn("safety_stock", greatest("safety_stock", expr(safety_stock_sql)))
        .withColumn("week_label", iso_week_label("week_start"))
    )
    return equi_join(
        stock_levels, get_group_descriptions(master), ["group_id"]
    ).selectExpr(
        "group_id",
        "group_description",
        f"'{HEALTHY_STOCK_SCENARIO}' AS scenario",
        "week_start",
        "week_label",
        "cover_stock + safety_stock AS balance",
        "cover_stock",
        "safety_stock",
        "projected AS projected_balance",
        "greatest(cover_stock + safety_stock - projected, 0) AS missing_stock",
    )
