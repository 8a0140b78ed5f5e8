"""Master data jobs: key conflicts, unmapped keys, group families and the planning calendar."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.functions import calendar
from supplyplan.operators import master_checks, network
from supplyplan.operators.joins import filter_not_null
from supplyplan.plans.inputs import Inputs
from supplyplan.sources.tables import read_table


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master keys with conflicting mappings, which cause double counting in reports."""
    return master_checks.find_conflicts(Inputs(spark, data_dir).master)


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the materials, components, groups and sales items missing from the master."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in master_checks.MASTER_FOREIGN_KEYS
    }
    return master_checks.find_unmapped_keys(tables, Inputs(spark, data_dir).master)


def component_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching master component for each misspelt name in the supplier grid."""
    inputs = Inputs(spark, data_dir)
    return master_checks.suggest_names(inputs.grids, inputs.master, "component")


def group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of groups that share materials and must therefore be planned together."""
    return network.find_group_families(Inputs(spark, data_dir).master)


def planning_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with week, fiscal-month and file labels for every shipment and order date."""
    inputs = Inputs(spark, data_dir)
    date_col = "calendar_date"
    shipment_dates = inputs.ledger.selectExpr(f"explode(array(etd, eta)) AS {date_col}")
    dates = filter_not_null(
        shipment_dates.union(inputs.order_lines.select("reqd_date")), date_col
    ).distinct()
    return dates.withColumns(
        {
            "week_start": calendar.week_start(date_col),
            "week_label": calendar.week_label(date_col),
            "iso_week_label": calendar.iso_week_label(date_col),
            "week_stamp": calendar.week_stamp(date_col),
            "fiscal_month": calendar.fiscal_month_label(date_col),
            "upload_date": calendar.upload_date(date_col),
            "day_stamp": calendar.day_stamp(date_col),
        }
    )
