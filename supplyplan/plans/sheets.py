"""Jobs that pivot results into wide-format sheets for planners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplyplan.functions.calendar import iso_week_name
from supplyplan.operators import balances, dos, overview, sheets
from supplyplan.operators.joins import union_all
from supplyplan.plans.inputs import Inputs
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import (
    Tables,
    cluster_by_range,
    open_report,
    publish_tables,
)
from supplyplan.storage import get_output_folder


def planner_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the weekly balance, monthly forecast and bill of materials sheets, and return their column profiles."""
    inputs = Inputs(spark, data_dir, settings)

    def build_tables() -> Tables:
        balances_df = balances.project_balances(
            inputs.export, inputs.master, inputs.ledger, settings
        )
        averages_df = dos.averages_by_group(inputs.forecast, inputs.master)
        bom_df, headings_df = sheets.build_bom_sheets(
            overview.build_bill_of_materials(inputs.master)
        )
        return {
            "Groups_balances": balances.pivot_balances(balances_df, settings.horizon),
            "DoS_SOI": sheets.pivot_months(averages_df, inputs.forecast),
            "BOM": bom_df,
            "BOM_headings": cluster_by_range(headings_df, "group_id", "column_no"),
        }

    fingerprint = inputs.origin(
        "dispo_export", "group_master", "shipment_ledger", "soi_forecast"
    )
    report_folder = (
        get_output_folder(spark, output_dir) / f"Planner_sheets_{settings.minute_stamp}"
    )
    edition = publish_tables(report_folder, build_tables, fingerprint)
    weekly_df = edition.read_table("Groups_balances")
    monthly_df = edition.read_table("DoS_SOI")
    week_columns = dict(
        zip(
            weekly_df.columns[-settings.horizon_weeks :],
            map(iso_week_name, settings.horizon),
        )
    )
    return union_all(
        sheets.profile_sheet(weekly_df, "Groups_balances", week_columns),
        sheets.profile_sheet(
            monthly_df, "DoS_SOI", sheets.get_month_columns(monthly_df)
        ),
        sheets.profile_bom_sheets(
            edition.read_table("BOM"), edition.read_table("BOM_headings"), "BOM"
        ),
    )


def published_bom_sheet(spark: SparkSession, data_dir: str, group_id: str) -> DataFrame:
    """Read one group's bill of materials from the planner sheets published at ``data_dir``."""
    edition = open_report(spark, data_dir)
    return sheets.get_bom_sheet(
        edition.read_table("BOM"), edition.read_table("BOM_headings"), group_id
    )


def group_bom_sheet(spark: SparkSession, data_dir: str, group_id: str) -> DataFrame:
    """Build one group's bill of materials from the current master data, with one column per material."""
    bom_df = overview.build_bill_of_materials(
        Inputs(spark, data_dir).master.where(col("group_id") == group_id)
    )
    return sheets.get_bom_sheet(*sheets.build_bom_sheets(bom_df), group_id)
