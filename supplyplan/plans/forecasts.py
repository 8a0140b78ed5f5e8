"""Jobs for the monthly forecasts: attach rates per system and units per sales item."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import attach_rates, dos
from supplyplan.operators.backtest import backtest_predictors
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import DOS, FORECAST_CHECK
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import publish_tables
from supplyplan.storage import get_output_folder


def attach_rates_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the attach-rate export in long format, along with any unparseable month headers."""
    inputs = Inputs(spark, data_dir, settings)
    fingerprint = inputs.origin("attach_export")
    headers = attach_rates.summarise_month_headers(inputs.rate_export)
    tables = {
        "Rates": attach_rates.clean_rates(inputs.rates),
        "Unread_headings": headers.where("month_start IS NULL").select(
            "heading", "cells"
        ),
    }
    folder = (
        get_output_folder(spark, output_dir) / f"Attach_rates_{settings.minute_stamp}"
    )
    return publish_tables(folder, lambda: tables, fingerprint).read_table("Rates")


def forecast_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each planned attach rate with its trailing three- and six-month statistics."""
    folder = FORECAST_CHECK.publish(Inputs(spark, data_dir, settings), output_dir)
    return FORECAST_CHECK.read(folder, "forecast_check")


def system_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the systems with their sales status, in order of first appearance."""
    return attach_rates.index_systems(Inputs(spark, data_dir, settings).rates)


def override_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five planned rates per system that deviate most from the last three months."""
    return attach_rates.find_largest_deviations(
        Inputs(spark, data_dir, settings).rates, settings.month
    )


def attach_rate_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the planned rate and historical statistics to find the best predictor per system."""
    return backtest_predictors(Inputs(spark, data_dir, settings).rates, settings.month)


def dos_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each group's average monthly demand over the next five months."""
    return DOS.read(
        DOS.publish(Inputs(spark, data_dir, settings), output_dir), "dos_groups"
    )


def dos_soi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each forecast row with its rounded five-month average and the groups it uses."""
    inputs = Inputs(spark, data_dir)
    return dos.averages_by_group(inputs.forecast, inputs.master).drop("cells")


def days_of_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each group's days of supply from its opening stock and forward demand."""
    inputs = Inputs(spark, data_dir, settings)
    return dos.days_of_supply(
        inputs.export, inputs.master, inputs.forecast, settings.monday
    )


def bom_demand_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sales-item forecast into monthly demand per material."""
    inputs = Inputs(spark, data_dir)
    return dos.explode_demand(inputs.forecast, inputs.master)
