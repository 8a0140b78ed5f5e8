"""Projected stock per component group: opening stock plus cumulative supply minus cumulative demand."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from supplyplan.functions.calendar import (
    date_array,
    iso_week_label,
    week_start,
    is_in_horizon,
)
from supplyplan.operators.dispo import (
    MEASURES,
    clean_cells,
    join_cells_with_mapping,
    aggregate_by_material_week,
    aggregate_measures,
    filter_by_figures,
)
from supplyplan.operators.joins import equi_join
from supplyplan.operators.master import (
    get_group_descriptions,
    select_distinct_non_null,
    get_distinct_listings,
)
from supplyplan.operators.reshape import fill_grid, pivot_weeks
from supplyplan.settings import Horizon, Settings


class Scenario(NamedTuple):
    """The ledger line kind used as supply and the measure used as demand."""

    supply: str
    demand: str


# Computed scenarios in the balance report, keyed by the names that planners use.
SCENARIOS = {
    "Forecast_confirmed": Scenario("confirmed", "gross_demand"),
    "Forecast_requested": Scenario("requested", "gross_demand"),
    "Orders_CDD_confirmed": Scenario("confirmed", "orders_cdd"),
    "Orders_RDD_confirmed": Scenario("confirmed", "orders_rdd"),
}
FORECAST_SCENARIO = SCENARIOS["Forecast_confirmed"]
DEMAND_MEASURES = ("gross_demand", "orders_cdd", "orders_rdd")

# The report's fifth scenario is a target rather than a projection, so its balance is left null here.
HEALTHY_STOCK_SCENARIO = "Healthy_stock_forecast"


def map_weekly_flows_to_groups(
    cells: DataFrame,
    mapping: DataFrame,
    measures: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each material's weekly flows to its groups, once per matching row of ``mapping``."""
    groups = mapping.select(*scope, "codenumber", "group_id")
    totals = aggregate_by_material_week(cells.where("qty <> 0"), measures, scope)
    return equi_join(totals, groups, [*scope, "codenumber"]).drop("codenumber")


def supply_flows(ledger: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each ledger line's group, departure week and quantity, with one column per supply kind."""
    return ledger.where("NOT isnan(qty)").select(
        *scope,
        "group_id",
        week_start("etd").alias("week_start"),
        expr("CASE WHEN kind = 'confirmed' THEN qty END AS confirmed"),
        expr("CASE WHEN kind = 'requested' THEN qty END AS requested"),
    )


def build_group_calendar(
    master: DataFrame, horizon: Horizon, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a date spine with one row per group and week of the horizon."""
    weeks = explode(date_array(horizon)).alias("week_start")
    return select_distinct_non_null(master, *scope, "group_id").select("*", weeks)


def weekly_flows(
    export: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    horizon: Horizon,
    measures: Sequence[str] = DEMAND_MEASURES,
    scope: Sequence[str] = (),
    count_once: bool = False,
) -> DataFrame:
    """Aggregate stock, ``measures``, and confirmed and requested supply per group and week of the horizon.

    A material is counted once per listing in a group, or once per group if ``count_once`` is set.
    """
    mapping = (
        select_distinct_non_null(master, *scope, "group_id", "codenumber")
        if count_once
        else get_distinct_listings(master, scope)
    )
    return fill_grid(
        build_group_calendar(master, horizon, scope),
        map_weekly_flows_to_groups(
            clean_cells(export, horizon), mapping, ["stock", *measures], scope
        ),
        supply_flows(ledger.where(is_in_horizon("etd", horizon)), scope),
    )


def weekly_flows_from_cells(
    cells: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    horizon: Horizon,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute ``weekly_flows`` from stored ``cells_with_groups`` output, without parsing or joining it again."""
    filtered_cells = cells.where("qty <> 0 AND group_id IS NOT NULL").where(
        is_in_horizon("week_start", horizon)
    )
    return fill_grid(
        build_group_calendar(master, horizon, scope),
        aggregate_measures(
            filtered_cells,
            [*scope, "group_id", "week_start"],
            ["stock", *DEMAND_MEASURES],
        ),
        supply_flows(ledger.where(is_in_horizon("etd", horizon)), scope),
    )


def running_balance(scenario: Scenario, scope: Sequence[str] = ()) -> Column:
    """Build the running balance expression over ``weekly_flows``. Assumes exactly one row per group and week."""
    window_sql = f"PARTITION BY {', '.join([*scope, 'group_id'])} ORDER BY week_start ROWS UNBOUNDED PRECEDING"
    return expr(
        f"first(stock) OVER ({window_sql}) - sum({scenario.demand}) OVER ({window_sql})"
        f" + sum({scenario.supply}) OVER ({window_sql})"
    )


def forecast_series(
    export: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    horizon: Horizon,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each group's weekly flows and ``balance`` using forecast demand and confirmed supply."""
    flows = weekly_flows(
        export, master, ledger, horizon, [FORECAST_SCENARIO.demand], scope
    )
    return flows.withColumn("balance", running_balance(FORECAST_SCENARIO, scope))


def compute_scenario_columns(
    flows: DataFrame, alert_horizon: Horizon, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each scenario's balance and shortage flag per group and week in a single shuffle.

    The flag applies to the whole series and is set if the balance falls below 0 within the alert horizon.
    """
    partition_keys = [*scope, "group_id"]
    balances = {
        name: running_balance(scenario, scope) for name, scenario in SCENARIOS.items()
    }
    shortage_flags = (
        f"any({name} < 0 AND week_start <= DATE'{alert_horizon.last_day}')"
        f" OVER (PARTITION BY {', '.join(partition_keys)}) AS {name}_short"
        for name in SCENARIOS
    )
    return flows.withColumns(balances).selectExpr(
        *partition_keys, "week_start", *SCENARIOS, *shortage_flags
    )


def stack_scenarios(wide_balances: DataFrame, blank: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``compute_scenario_columns`` output by scenario, adding null balances for ``blank`` scenarios."""
    computed_exprs = {name: f"{name}, {name}_short" for name in SCENARIOS}
    scenario_exprs = computed_exprs | dict.fromkeys(blank, "double(NULL), false")
    stack_args = ", ".join(
        f"'{name}', {values}" for name, values in scenario_exprs.items()
    )
    return wide_balances.selectExpr(
        f"* EXCEPT ({', '.join(computed_exprs.values())})",
        f"stack({len(scenario_exprs)}, {stack_args}) AS (scenario, balance, negative_balance)",
    )


def project_scenarios(
    export: DataFrame,
    master: DataFrame,
    ledger: DataFrame,
    settings: Settings,
    count_once: bool = False,
) -> DataFrame:
    """Return the ``balance`` and ``negative_balance`` flag per group, computed scenario and week."""
    flows = weekly_flows(
        export, master, ledger, settings.horizon, count_once=count_once
    )
    return stack_scenarios(compute_scenario_columns(flows, settings.alert_horizon))


def project_balances(
    export: DataFrame, master: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Build the balance report for a single export."""
    return build_balance_report(
        weekly_flows(export, master, ledger, settings.horizon), master, settings
    )


def build_balance_report(
    flows: DataFrame, master: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the balance report from weekly flows, with five scenarios per group, description and week."""
    wide_balances = compute_scenario_columns(flows, settings.alert_horizon, scope)
    labelled = wide_balances.withColumn("week_label", iso_week_label("week_start"))
    with_descriptions = equi_join(
        labelled, get_group_descriptions(master, scope), [*scope, "group_id"]
    )
    series_keys = ["group_id", "group_description", "scenario"]
    return stack_scenarios(with_descriptions, blank=[HEALTHY_STOCK_SCENARIO]).select(
        *scope, *series_keys, "week_start", "week_label", "balance", "negative_balance"
    )


def project_distinct_balances(
    export: DataFrame, master: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return balances with materials deduplicated per group, and the default balances' deviation from them."""
    default_balances = project_scenarios(export, master, ledger, settings)
    distinct_balances = project_scenarios(
        export, master, ledger, settings, count_once=True
    )
    join_keys = ["group_id", "scenario", "week_start"]
    joined = distinct_balances.join(
        default_balances.selectExpr(*join_keys, "balance AS usual_balance"), join_keys
    )
    return joined.selectExpr(
        *join_keys,
        "balance",
        "usual_balance - balance AS distortion",
        "negative_balance",
    )


def decompose_balance_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Decompose each group's balance change between two projections into opening, supply and demand effects.

    ``current`` starts a week after ``previous``. The opening effect is its opening stock minus the
    stock that ``previous`` projected for that point. The three effects sum to the change in balance.
    """
    baseline = previous.selectExpr(
        "group_id",
        "week_start",
        "balance AS previous_balance",
        "first(balance) OVER (PARTITION BY group_id ORDER BY week_start) AS expected_stock",
        "confirmed AS previous_supply",
        "gross_demand AS previous_demand",
    )
    window_sql = "OVER (PARTITION BY group_id ORDER BY week_start)"
    return current.join(baseline, ["group_id", "week_start"]).selectExpr(
        "group_id",
        "week_start",
        "previous_balance",
        f"first(stock) {window_sql} - expected_stock AS opening_effect",
        f"sum(confirmed - previous_supply) {window_sql} AS supply_effect",
        f"double(sum(previous_demand - gross_demand) {window_sql}) AS demand_effect",
        "balance AS current_balance",
        "balance < 0 AND previous_balance >= 0 AS newly_short",
    )


def pivot_balances(
    balances: DataFrame, horizon: Horizon, scope: Sequence[str] = ()
) -> DataFrame:
    """Pivot the balance report to one column per week and add a null column for planners' comments."""
    keys = [
        *scope,
        "group_id",
        "group_description",
        "scenario",
        "comments",
        "negative_balance",
    ]
    with_comments = balances.selectExpr("*", "string(NULL) AS comments")
    return pivot_weeks(with_comments, keys, "balance", horizon)


def cells_with_groups(
    export: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join cleaned export cells to every listing of their material; unmatched cells get a null group."""
    groups = get_distinct_listings(master, scope).select(
        *scope, "codenumber", "group_id", "group_description"
    )
    return join_cells_with_mapping(export, groups, scope)


def scheduled_receipts(export: DataFrame, master: DataFrame) -> DataFrame:
    """Return the non-zero receipts scheduled in the planning system, with their groups."""
    return scheduled_receipts_from_cells(cells_with_groups(export, master))


def scheduled_receipts_from_cells(
    cells: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scheduled_receipts`` from ``cells_with_groups`` output."""
    receipts = filter_by_figures(cells, MEASURES["receipts"]).where("qty <> 0")
    output_cols = [
        "row_id",
        "codenumber",
        "group_id",
        "group_description",
        "week_start AS eta_week",
        "qty",
    ]
    return receipts.selectExpr(*scope, *output_cols)
