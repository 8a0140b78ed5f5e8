"""Purchase order jobs: vendor upload files and pre-upload validation."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import orders
from supplyplan.operators.master_checks import suggest_names
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import ORDERS
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.vendor_files import read_vendor_files


def purchase_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one upload file per vendor and return the orders they contain."""
    folder = ORDERS.publish(Inputs(spark, data_dir, settings), output_dir)
    return ORDERS.read(folder, "purchase_orders")


def vendor_file_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the upload files if needed and read their records back as raw text."""
    folder = ORDERS.publish(Inputs(spark, data_dir, settings), output_dir)
    return read_vendor_files(folder / "uploads", folder.read_table("Files"))


def po_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that lack a vendor code, have a missing value or duplicate an earlier line."""
    inputs = Inputs(spark, data_dir)
    return orders.find_line_problems(inputs.order_lines, inputs.vendor_codes)


def vendor_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching known vendor for each misspelt name in the order lines."""
    inputs = Inputs(spark, data_dir)
    return suggest_names(inputs.order_lines, inputs.vendor_codes, "vendor")


def po_lead_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose required date violates the lead time in effect when they were entered."""
    inputs = Inputs(spark, data_dir)
    return orders.find_lead_time_breaches(inputs.order_lines, inputs.exports)


def approx_vendor_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of materials ordered per vendor over a rolling four-week window."""
    return orders.estimate_rolling_vendor_materials(Inputs(spark, data_dir).order_lines)
