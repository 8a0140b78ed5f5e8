"""Jobs that report each group's bill of materials, key figures and confirmed supply."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import overview
from supplyplan.operators.group_sheets import (
    GroupSheet,
    OverviewTables,
    get_group_sheet,
    build_sheet_cells,
)
from supplyplan.operators.reshape import collect_distinct_dates
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import OVERVIEW
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import open_report
from supplyplan.storage import Folder


def group_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every group's bill of materials, key figures and supply, and return the group index."""
    folder = OVERVIEW.publish(Inputs(spark, data_dir, settings), output_dir)
    return OVERVIEW.read(folder, "group_overview")


def published_group_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the overview and return the cells of all group sheets, using only the published tables."""
    return build_sheet_cells(
        _read_published_tables(
            OVERVIEW.publish(Inputs(spark, data_dir, settings), output_dir)
        )
    )


def open_group_sheet(
    spark: SparkSession, report_dir: str, group_id: str, desk_id: int | None = None
) -> GroupSheet:
    """Read a group's published bill of materials, key figures and supply, unaffected by later input changes.

    ``desk_id`` is required for a multi-desk overview. An unknown group returns empty blocks.
    """
    return get_group_sheet(
        _read_published_tables(open_report(spark, report_dir), desk_id), group_id
    )


def group_sheet_block(
    spark: SparkSession,
    data_dir: str,
    group_id: str,
    block: str = "bom",
    desk_id: int | None = None,
) -> DataFrame:
    """Return one block of a group's sheet from the published overview at ``data_dir``."""
    return getattr(open_group_sheet(spark, data_dir, group_id, desk_id), block)


def overview_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's bill of materials: the units of each material used per sales item."""
    return overview.build_bill_of_materials(Inputs(spark, data_dir).master)


def bom_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's dense matrix of sales items by materials, filling missing pairs with zero."""
    return overview.build_dense_matrix(overview_bom(spark, data_dir))


def overview_dispo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's five key figures per material and week, with line numbers."""
    inputs = Inputs(spark, data_dir, settings)
    return overview.unpivot_figure_lines(
        overview.figure_lines(inputs.export, inputs.master)
    )


def overview_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's confirmed shipments, with one row per material of the shipped component."""
    inputs = Inputs(spark, data_dir)
    return overview.get_group_supply(inputs.ledger, inputs.master)


def _read_published_tables(
    version_folder: Folder, desk_id: int | None = None
) -> OverviewTables:
    def read(table: str) -> DataFrame:
        df = version_folder.read_table(table)
        if ("desk_id" in df.columns) != (desk_id is not None):
            raise InputError(
                f"{version_folder} is {'' if desk_id is None else 'not '}an overview by desk_id"
            )
        return (
            df
            if desk_id is None
            else df.where(f"desk_id = {desk_id:d}").drop("desk_id")
        )

    return OverviewTables(
        read("Bom"),
        read("Dispo_data"),
        read("Supply"),
        collect_distinct_dates(read("Weeks"), "week_start"),
    )
