"""Jobs that expose the weekly reports' intermediate tables, for tracing a value back to its source.

Each job calls the same operator as the corresponding report.
"""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import (
    allocation,
    attach_rates,
    balances,
    dos,
    master,
    orders,
    supply,
)
from supplyplan.plans.inputs import Inputs
from supplyplan.settings import DEFAULT_SETTINGS, Settings


def source_provenance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the source files of the current week's supplier grid."""
    return supply.source_files(Inputs(spark, data_dir, settings).grid)


def unpivot_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the supplier grids to one row per dated, non-empty cell."""
    return supply.unpivot_grid_departures(Inputs(spark, data_dir).grids)


def split_supply_kind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify the factory's grid rows as confirmed or requested supply."""
    return supply.explode_kinds(Inputs(spark, data_dir).grids, settings.factory).drop(
        "cells"
    )


def horizon_from_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return shipments in all grids from the current week onward, before unlisted components are filtered out."""
    return supply.get_upcoming_shipments(unpivot_supply(spark, data_dir), settings)


def distinct_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct master data listings. A material counts toward a balance once per listing."""
    return master.get_distinct_listings(Inputs(spark, data_dir).master)


def lookup_codenumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material number that represents each component on the supply sheets."""
    return master.get_latest_component_material(Inputs(spark, data_dir).master)


def join_dispo_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each cell of the current week's export to its matching group listings."""
    inputs = Inputs(spark, data_dir, settings)
    return balances.cells_with_groups(inputs.export, inputs.master)


def weekly_group_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly stock, demand and supply totals used to compute each group's balances."""
    inputs = Inputs(spark, data_dir, settings)
    return balances.weekly_flows(
        inputs.export, inputs.master, inputs.ledger, settings.horizon
    )


def running_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's forecast balance with its weekly inflows and outflows."""
    return Inputs(spark, data_dir, settings).series(settings.horizon).drop("requested")


def negative_balance_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag negative balances within the alert horizon, with one row per group and computed scenario."""
    inputs = Inputs(spark, data_dir, settings)
    scenarios_df = balances.project_scenarios(
        inputs.export, inputs.master, inputs.ledger, settings
    )
    return scenarios_df.select("group_id", "scenario", "negative_balance").distinct()


def join_dispo_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each cell of the current week's export to its matching components and groups."""
    inputs = Inputs(spark, data_dir, settings)
    return allocation.component_cells(inputs.export, inputs.master)


def opening_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each component's individual opening stock values."""
    return allocation.component_stock(
        join_dispo_components(spark, data_dir, settings), settings.monday
    )


def gross_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each component's gross weekly demand, before the join to stock values fans it out."""
    return allocation.component_demand(join_dispo_components(spark, data_dir, settings))


def forward_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast row's five-month average, before the join to groups fans it out."""
    return dos.add_forward_averages(Inputs(spark, data_dir).forecast).drop(
        "sales_text", "cells"
    )


def trailing_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean, median and mode of every observed attach-rate row, including unplanned rows."""
    history_df = attach_rates.summarise_rate_history(
        Inputs(spark, data_dir, settings).rates, settings.month
    )
    return history_df.select(
        "row_id", *attach_rates.PAIR_JOIN_KEYS, *attach_rates.STATISTIC_COLUMNS
    )


def lookup_vendor_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its vendor code, or the reason the lookup failed."""
    inputs = Inputs(spark, data_dir)
    return orders.with_vendor_codes(inputs.order_lines, inputs.vendor_codes)
