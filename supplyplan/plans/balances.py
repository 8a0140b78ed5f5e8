"""Jobs that project weekly stock balances for groups and components."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import balances, supply
from supplyplan.operators.allocation import allocate_pooled
from supplyplan.operators.ledger import label_lines
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import ALLOCATION, BALANCES
from supplyplan.settings import DEFAULT_SETTINGS, Settings


def group_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each group's projected stock under five scenarios, flagging shortages."""
    report_folder = BALANCES.publish(Inputs(spark, data_dir, settings), output_dir)
    return BALANCES.read(report_folder, "group_balances")


def scheduled_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the receipts already scheduled in the planning system, with their groups."""
    inputs = Inputs(spark, data_dir, settings)
    return balances.scheduled_receipts(inputs.export, inputs.master)


def balance_supply_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add week labels and a single material number to each ledger line."""
    inputs = Inputs(spark, data_dir)
    return label_lines(inputs.ledger, inputs.master)


def balances_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the balance report to the wide format planners use, with one column per week."""
    inputs = Inputs(spark, data_dir, settings)
    report = balances.project_balances(
        inputs.export, inputs.master, inputs.ledger, settings
    )
    return balances.pivot_balances(report, settings.horizon)


def group_balances_distinct(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project balances with materials deduplicated, to show the effect of duplicate listings."""
    inputs = Inputs(spark, data_dir, settings)
    return balances.project_distinct_balances(
        inputs.export, inputs.master, inputs.ledger, settings
    )


def balance_change_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each group's week-over-week change in projected balance into stock, supply and demand.

    Each week's projection takes its supply from that week's supplier grid.
    """

    def build_projection(weeks_ago: int) -> DataFrame:
        as_of_settings = replace(
            settings, run_at=settings.run_at - timedelta(weeks=weeks_ago)
        )
        if settings.first_export_week is not None:
            as_of_settings = replace(
                as_of_settings,
                first_export_week=settings.first_export_week
                - timedelta(weeks=weeks_ago),
            )
        inputs = Inputs(spark, data_dir, as_of_settings)
        ledger = supply.build_new_ledger_lines(
            inputs.grid, inputs.master, as_of_settings
        )
        return balances.forecast_series(
            inputs.export, inputs.master, ledger, as_of_settings.horizon
        )

    return balances.decompose_balance_changes(
        build_projection(weeks_ago=1), build_projection(weeks_ago=0)
    )


def allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each component's opening stock figures alongside its gross weekly demand."""
    report_folder = ALLOCATION.publish(Inputs(spark, data_dir, settings), output_dir)
    return ALLOCATION.read(report_folder, "allocation")


def allocation_pooled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate to one stock total and one demand series per component, counting each material once."""
    inputs = Inputs(spark, data_dir, settings)
    return allocate_pooled(inputs.export, inputs.master, settings.monday)
