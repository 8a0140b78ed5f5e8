"""Plan stock transfers that cover one desk's shortage of a group with other desks' surplus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.ordering import add_window_columns
from supplyplan.operators.replenishment import (
    QUANTITY_DECIMAL_TYPE,
    SUMMAND_DECIMAL_TYPE,
)
from supplyplan.settings import Horizon
from supplyplan.storage import checkpoint


def compute_desk_positions(series: DataFrame, alert_horizon: Horizon) -> DataFrame:
    """Compute each desk's shortage or surplus per group from its weekly ``balance``, omitting those with neither.

    ``need`` is the largest shortage in the alert horizon, and ``first_short_week`` is the first negative
    week in that horizon. ``spare`` is the minimum balance across all weeks, floored at 0.
    """
    is_short = f"balance < 0 AND week_start <= DATE'{alert_horizon.last_day}'"
    positions = series.groupBy("group_id", "desk_id").agg(
        expr(f"min(week_start) FILTER (WHERE {is_short}) AS first_short_week"),
        expr(f"max(IF({is_short}, -balance, 0)) AS need"),
        expr("greatest(min(balance), 0) AS spare"),
    )
    return positions.where("need > 0 OR spare > 0")


def plan_transfers(positions: DataFrame) -> DataFrame:
    """Within each group, match the desks with the earliest shortages to those with the largest surplus.

    Ties are broken by ascending ``desk_id``. Unmet need has a null ``from_desk_id``, and unused
    surplus has a null ``to_desk_id``. Quantities are rounded to nine decimal places.

    Shortages and surpluses are each converted to cumulative quantity intervals. Between adjacent
    boundaries of either kind there is at most one receiver and one sender, identified by the running
    count of boundaries. This avoids a cross join of desks and distributes a group shared by all desks
    across many tasks.
    """
    quantities = positions.selectExpr(
        "*", "need > 0 AS takes", f"CAST(need + spare AS {SUMMAND_DECIMAL_TYPE}) AS qty"
    )
    sort_keys = ["first_short_week", desc("spare"), "desk_id"]
    ranked = add_window_columns(
        quantities,
        ["group_id", "takes"],
        sort_keys,
        totals={"turn": "1", "reach": "qty"},
    )
    ranked = checkpoint(
        ranked.withColumn("reach", col("reach").cast(QUANTITY_DECIMAL_TYPE))
    )

    zero_boundaries = ranked.where("turn = 1").selectExpr(
        "group_id", f"CAST(0 AS {QUANTITY_DECIMAL_TYPE}) AS reach"
    )
    boundaries = add_window_columns(
        union_all(ranked.select("group_id", "reach", "takes"), zero_boundaries),
        ["group_id"],
        ["reach"],
        totals={"served": "int(takes IS TRUE)", "emptied": "int(takes IS FALSE)"},
        following={"next_reach": "reach"},
    )
    intervals = boundaries.where("next_reach > reach").selectExpr(
        "group_id",
        "served + 1 AS taker",
        "emptied + 1 AS giver",
        "double(next_reach - reach) AS qty",
    )
    receivers = ranked.where("takes").selectExpr(
        "group_id", "turn AS taker", "desk_id AS to_desk_id", "first_short_week"
    )
    senders = ranked.where("NOT takes").selectExpr(
        "group_id", "turn AS giver", "desk_id AS from_desk_id"
    )
    with_receivers = equi_join(intervals, receivers, ["group_id", "taker"], "left")
    transfers = equi_join(with_receivers, senders, ["group_id", "giver"], "left")
    return transfers.select(
        "group_id", "to_desk_id", "from_desk_id", "first_short_week", "qty"
    )
