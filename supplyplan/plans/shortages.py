"""Jobs for shortage impact analysis and replenishment planning."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import (
    balances,
    dos,
    network,
    orders,
    rationing,
    replenishment,
    shortages,
)
from supplyplan.plans.inputs import Inputs
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.versioned import ExportTables
from supplyplan.storage import get_output_folder


def shortage_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's runs of consecutive out-of-stock weeks, with shortage depth and recovery."""
    inputs = Inputs(spark, data_dir, settings)
    scenarios_df = balances.project_scenarios(
        inputs.export, inputs.master, inputs.ledger, settings
    )
    return shortages.find_shortage_runs(scenarios_df, settings.horizon)


def shortage_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the shortage history for every export, classifying shortages as new, ongoing or resolved."""
    inputs = Inputs(spark, data_dir, settings)
    history_df = shortages.shortage_history(
        inputs.exports,
        inputs.master,
        inputs.ledger,
        inputs.export_dates,
        settings.alert_weeks,
    )
    store = ExportTables(get_output_folder(spark, output_dir) / "shortage_history")
    store.load(inputs.export_dates, {"shortages": history_df})
    return store.read("shortages")


def soi_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sales items that depend on a group with a projected shortage, and their demand at risk."""
    inputs = Inputs(spark, data_dir, settings)
    return shortages.compute_demand_at_risk(
        inputs.short_groups(), inputs.master, inputs.forecast
    )


def system_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how much of each system's planned option mix depends on groups with projected shortages."""
    inputs = Inputs(spark, data_dir, settings)
    return shortages.compute_system_exposure(
        inputs.short_groups(), inputs.master, inputs.rates, settings.month
    )


def shortage_by_arrival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each group's shortage when shipments are counted by arrival date instead of departure date."""
    inputs = Inputs(spark, data_dir, settings)
    return shortages.compute_transit_shortages(
        inputs.export, inputs.master, inputs.ledger, settings.alert_horizon
    )


def shortage_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace how far a shortage can propagate through groups that share materials."""
    inputs = Inputs(spark, data_dir, settings)
    return network.reach(inputs.short_groups(), inputs.master)


def soi_fair_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate fair shares of limited opening stock to sales items that each require several groups."""
    inputs = Inputs(spark, data_dir, settings)
    stock_df = dos.compute_group_opening_stock(
        inputs.export, inputs.master, settings.monday
    )
    return rationing.compute_fair_shares(
        dos.compute_item_demand(inputs.forecast), inputs.master, stock_df
    )


def order_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the minimum additional supply each group needs per week, and when to order it."""
    inputs = Inputs(spark, data_dir, settings)
    lead_times_df = replenishment.get_group_lead_times(inputs.export, inputs.master)
    return replenishment.propose_orders(
        inputs.series(settings.horizon), lead_times_df, settings
    )


def order_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether existing order lines cover each group's shortage, and report the remainder."""
    inputs = Inputs(spark, data_dir, settings)
    horizon = settings.horizon
    order_lines_df = orders.with_vendor_codes(inputs.order_lines, inputs.vendor_codes)
    return replenishment.order_coverage(
        inputs.series(horizon), order_lines_df, inputs.master, horizon
    )


def supply_pegging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Peg stock and shipments to weekly demand to identify late shipments."""
    inputs = Inputs(spark, data_dir, settings)
    horizon = settings.horizon
    return replenishment.peg_supply(inputs.series(horizon), inputs.ledger, horizon)


def supplier_dependence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each group's dependence on each supplier, and whether it would stock out without that supplier."""
    inputs = Inputs(spark, data_dir, settings)
    horizon = settings.alert_horizon
    return replenishment.compute_supplier_dependence(
        inputs.series(horizon), inputs.ledger, horizon
    )


def excess_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the groups with excess stock at the end of the horizon, and the supply that could be cancelled."""
    inputs = Inputs(spark, data_dir, settings)
    horizon = settings.horizon
    return replenishment.compute_excess_stock(
        inputs.series(horizon), inputs.master, inputs.ledger, horizon
    )


def healthy_stock_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each group's weekly target stock for the balance report's fifth scenario."""
    inputs = Inputs(spark, data_dir, settings)
    return replenishment.compute_healthy_stock(
        inputs.export, inputs.master, inputs.ledger, settings.horizon
    )
