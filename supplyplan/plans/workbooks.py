"""Jobs that validate submitted workbooks and load them into tables.

``data_dir`` contains either the ``workbook_inbox`` table or XLSX files. Invalid files never fail
a job; they are reported alongside the result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplyplan.schemas import LEDGER_LINE_SCHEMA, InputError
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.reports import Tables, build_fingerprint, publish_tables
from supplyplan.sources import intake, workbooks
from supplyplan.sources.layouts import LAYOUTS, get_inbox_folder
from supplyplan.sources.tables import conform_to_schema
from supplyplan.storage import Folder, checkpoint, get_output_folder


def scan_first_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the first sheet of every workbook as one table of typed cells."""

    def build_tables(inbox_df: DataFrame) -> Tables:
        decoded_df = checkpoint(workbooks.decode_first_sheets(inbox_df))
        unreadable_df = decoded_df.where("error IS NOT NULL").select(
            *workbooks.FILE_COLUMNS, "error"
        )
        return {
            "Cells": workbooks.extract_typed_cells(decoded_df),
            "Faulty_files": unreadable_df,
        }

    folder = (
        get_output_folder(spark, output_dir) / f"First_sheets_{settings.minute_stamp}"
    )
    return publish_from_inbox(data_dir, folder, build_tables, settings).read_table(
        "Cells"
    )


def scan_ledger_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish both sheets of every ledger workbook using the ledger schema."""

    def extract_rows(decoded_df: DataFrame) -> DataFrame:
        return workbooks.extract_ledger_rows(decoded_df).select(
            "file_id", "row_no", "desk_id", *LEDGER_LINE_SCHEMA
        )

    folder = (
        get_output_folder(spark, output_dir) / f"Ledger_sheets_{settings.minute_stamp}"
    )
    return _scan_and_publish(data_dir, "ledger", extract_rows, folder, settings)


def scan_supplier_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the supplier workbooks, which have date headers below banner rows, in long format."""
    folder = (
        get_output_folder(spark, output_dir) / f"Supplier_grids_{settings.minute_stamp}"
    )
    return _scan_and_publish(
        data_dir, "grid", workbooks.grid_cells, folder, settings
    ).drop("desk_id")


def scan_named_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    table: str = "group_master",
) -> DataFrame:
    """Publish the sheet for ``table`` (the group master by default) from every workbook that contains it."""
    folder = (
        get_output_folder(spark, output_dir) / f"Sheets_{table}_{settings.minute_stamp}"
    )
    extract_rows = partial(workbooks.sheet_rows, table=table)
    return _scan_and_publish(
        data_dir, get_inbox_folder(table), extract_rows, folder, settings
    )


def workbook_layout_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate every workbook's sheets, columns and periods, and flag each desk's current files."""

    def build_tables(inbox_df: DataFrame) -> Tables:
        validated_df = intake.validate_inbox(inbox_df, settings)
        results_df = intake.flag_current_files(validated_df).drop(
            "received_at", "missing", "file_bytes"
        )
        return {"Verdicts": results_df, "Quarantine": intake.faulty_files(validated_df)}

    folder = (
        get_output_folder(spark, output_dir) / f"Workbook_check_{settings.minute_stamp}"
    )
    return publish_from_inbox(data_dir, folder, build_tables, settings).read_table(
        "Verdicts"
    )


def land_desk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    desk_id: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load one desk's current workbooks into input tables, in a new folder that any job can read.

    A missing or invalid workbook produces an empty table. The result lists the affected inbox folders.
    """

    def build_tables(inbox_df: DataFrame) -> Tables:
        desk_inbox_df = inbox_df.where(f"desk_id = {desk_id:d}")
        if desk_inbox_df.isEmpty():
            raise InputError(f"desk {desk_id} has no workbooks in {data_dir}")
        desk = intake.DeskTables(
            intake.CurrentFiles(desk_inbox_df, list(LAYOUTS), settings),
            list(LAYOUTS),
            need_all=False,
        )
        table_names = {sheet.table for sheets in LAYOUTS.values() for sheet in sheets}
        input_tables = {
            f"{name}.parquet": conform_to_schema(desk.read(name), name)
            for name in table_names
        }
        return {
            **input_tables,
            "Faulty_files": desk.faulty_files,
            "Missing_inputs": desk.missing_inputs,
        }

    folder = Folder(spark, output_dir) / f"Desk_{desk_id}_{settings.minute_stamp}"
    return publish_from_inbox(data_dir, folder, build_tables, settings).read_table(
        "Missing_inputs"
    )


def _scan_and_publish(
    data_dir: str,
    inbox_folder: str,
    extract_rows: Callable[[DataFrame], DataFrame],
    folder: Folder,
    settings: Settings,
) -> DataFrame:
    """Publish the rows of all readable workbooks in an inbox folder, along with any validation errors."""

    def build_tables(inbox_df: DataFrame) -> Tables:
        decoded_df = checkpoint(workbooks.decode_layouts(inbox_df, [inbox_folder]))
        invalid_files_df = intake.faulty_files(
            intake.validate_files(decoded_df, settings)
        )
        return {"Rows": extract_rows(decoded_df), "Faulty_files": invalid_files_df}

    return publish_from_inbox(data_dir, folder, build_tables, settings).read_table(
        "Rows"
    )


def publish_from_inbox(
    data_dir: str,
    folder: Folder,
    build_tables: Callable[[DataFrame], Tables],
    settings: Settings,
) -> Folder:
    """Publish tables built from the inbox, unless they are up to date, and return their edition."""
    fingerprint = build_fingerprint(
        settings, workbooks.get_inbox_revision(folder.spark, data_dir)
    )
    return publish_tables(
        folder,
        lambda: build_tables(workbooks.read_inbox(folder.spark, data_dir)),
        fingerprint,
    )
