"""Jobs that analyse demand per material, within one export and across exports."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import demand
from supplyplan.plans.inputs import Inputs
from supplyplan.settings import DEFAULT_SETTINGS, Settings


def material_runout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each material's stockout week, with and without its scheduled receipts."""
    return demand.compute_runout(
        Inputs(spark, data_dir, settings).export, settings.horizon
    )


def order_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how far confirmed customer deliveries lag behind their requested dates."""
    return demand.compute_backlog(
        Inputs(spark, data_dir, settings).export, settings.horizon
    )


def demand_plan_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in each material's gross demand between consecutive weekly exports."""
    inputs = Inputs(spark, data_dir)
    return demand.compute_plan_changes(
        inputs.exports, inputs.export_dates, settings.horizon_weeks
    )


def forecast_accuracy_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast accuracy against actual demand, per group and forecast lag in weeks."""
    inputs = Inputs(spark, data_dir)
    return demand.compute_accuracy_by_lag(
        inputs.exports, inputs.master, inputs.export_dates
    )


def demand_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up monthly demand and receipts by vendor and purchasing group, with subtotals."""
    return demand.rollup_by_vendor(Inputs(spark, data_dir, settings).export)


def demand_abc_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each material an ABC class by demand and report its demand variability."""
    return demand.assign_abc_classes(
        Inputs(spark, data_dir, settings).export, settings.horizon
    )
