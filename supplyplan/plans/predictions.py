"""Jobs that train a model on the input tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.models.attach_rate import suggest_rates
from supplyplan.models.demand_correction import correct_demand
from supplyplan.models.demand_shapes import cluster_profiles, build_demand_profiles
from supplyplan.models.transit_time import predict_transit_days
from supplyplan.plans.inputs import Inputs
from supplyplan.settings import DEFAULT_SETTINGS, Settings


def attach_rate_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict this month's attach rates from their history, evaluating on the last closed month."""
    return suggest_rates(Inputs(spark, data_dir).rates, settings.month)


def transit_time_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the transit time of upcoming shipments from historical shipments."""
    return predict_transit_days(Inputs(spark, data_dir).ledger, settings.monday)


def demand_correction_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adjust last week's plan for the current week using each material's historical forecast error."""
    inputs = Inputs(spark, data_dir)
    return correct_demand(inputs.exports, inputs.export_dates, settings.monday)


def demand_shape_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster materials into five demand patterns, independent of volume."""
    export = Inputs(spark, data_dir, settings).export
    return cluster_profiles(build_demand_profiles(export, settings.horizon))
