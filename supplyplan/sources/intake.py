"""Validates submitted workbooks and selects each desk's current input files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from supplyplan.functions.calendar import fiscal_month_name, iso_week_name, month_label
from supplyplan.operators.attach_rates import HISTORY_MONTHS
from supplyplan.operators.joins import equi_join, filter_not_null
from supplyplan.schemas import TABLE_SCHEMAS
from supplyplan.settings import Settings, get_trailing_months
from supplyplan.sources.known_headers import load_headers_cached, filter_listed_files
from supplyplan.sources.layouts import LAYOUTS, SheetLayout
from supplyplan.sources.workbooks import (
    FILE_COLUMNS,
    decode_headers,
    decode_layouts,
    extract_grid_rows,
    header_texts_sql,
    extract_ledger_rows,
    sheet_rows,
    string_array_sql,
)
from supplyplan.storage import Folder, checkpoint, checkpoint_with_stats

# In order of precedence: a file gets the first verdict that applies to any of its sheets.
VERDICTS = (
    "unknown_folder",
    "unreadable",
    "missing_sheet",
    "missing_column",
    "missing_period",
    "ok",
)

REGISTRY_KEYS = ("desk_id", "folder")
REGISTRY_SCHEMA = {
    "desk_id": "bigint",
    "folder": "string",
    "files_received": "bigint",
    "files_rejected": "bigint",
    "current_file_id": "bigint",
    "current_received_at": "timestamp_ntz",
}


def validate_files(
    parts: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Return one row per decoded file with its ``verdict``, ``missing`` items and any ``extra_aggs``."""
    when_clauses = " ".join(
        f"WHEN folder = '{folder}' AND sheet_no = {sheet_no} THEN {_missing_layout_sql(sheet, settings)}"
        for folder, sheets in LAYOUTS.items()
        for sheet_no, sheet in enumerate(sheets)
    )
    verdict_sql = f"""CASE WHEN folder NOT IN {tuple(LAYOUTS)} THEN 'unknown_folder'
                       WHEN error IS NOT NULL THEN 'unreadable'
                       WHEN sheet_name IS NULL THEN 'missing_sheet'
                       WHEN size(gaps.headers) > 0 THEN 'missing_column'
                       WHEN size(gaps.periods) > 0 THEN 'missing_period'
                       ELSE 'ok' END AS verdict"""
    missing_sql = """CASE verdict WHEN 'unknown_folder' THEN array(folder)
                              WHEN 'unreadable' THEN array(error)
                              WHEN 'missing_sheet' THEN array(gaps.sheet)
                              ELSE gaps.headers || gaps.periods END"""
    return (
        parts.where("part_no = 0")
        .withColumn("month_labels", transform("header.text", month_label))
        .selectExpr("*", f"CASE {when_clauses} END AS gaps")
        .selectExpr("*", verdict_sql)
        .groupBy(*FILE_COLUMNS)
        .agg(
            expr(
                f"min_by(verdict, array_position({string_array_sql(VERDICTS)}, verdict)) AS verdict"
            ),
            expr(
                f"sort_array(array_distinct(flatten(collect_list({missing_sql})))) AS missing"
            ),
            *extra_aggs,
        )
    )


def validate_inbox(inbox_df: DataFrame, settings: Settings) -> DataFrame:
    """Validate the headers of all inbox files. Only invalid files keep their ``file_bytes``."""
    invalid_file_bytes = expr(
        "first(content) FILTER (WHERE verdict <> 'ok') AS file_bytes"
    )
    return checkpoint(
        validate_files(
            decode_headers(inbox_df, "file_bytes AS content"),
            settings,
            invalid_file_bytes,
        )
    )


def faulty_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return validated_df.where("verdict <> 'ok'")


def build_file_registry(validated_df: DataFrame) -> DataFrame:
    """Return the received and rejected file counts and the current file for each desk and folder."""
    return merge_registers(
        validated_df.selectExpr(
            *REGISTRY_KEYS,
            "1 AS files_received",
            "int(verdict <> 'ok') AS files_rejected",
            "IF(verdict = 'ok', file_id, NULL) AS current_file_id",
            "IF(verdict = 'ok', received_at, NULL) AS current_received_at",
        )
    )


def merge_registers(entries: DataFrame) -> DataFrame:
    """Aggregate registry entries by desk and folder. The current file is the most recently received valid one."""
    return entries.groupBy(*REGISTRY_KEYS).agg(
        expr("sum(files_received) AS files_received"),
        expr("sum(files_rejected) AS files_rejected"),
        expr(
            "max(struct(current_received_at, current_file_id)).current_file_id AS current_file_id"
        ),
        expr("max(current_received_at) AS current_received_at"),
    )


def flag_current_files(validated_df: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag, which is true for at most one file per desk and folder."""
    current_df = build_file_registry(validated_df).selectExpr(
        "current_file_id AS file_id", "true AS is_current"
    )
    return equi_join(validated_df, current_df, ["file_id"], "left").fillna(
        {"is_current": False}
    )


class CurrentFiles:
    """Each desk's current workbook in the given inbox folders.

    Headers are validated for all files, but rows are decoded only for the current ones. If a
    ``header_cache`` is given, headers read by earlier runs are loaded from it.
    """

    def __init__(
        self,
        inbox_df: DataFrame,
        folders: Sequence[str],
        settings: Settings,
        header_cache: Folder | None = None,
    ):
        submitted_df = inbox_df.where(col("folder").isin(*folders))
        headers_df = (
            decode_headers(submitted_df)
            if header_cache is None
            else load_headers_cached(inbox_df, folders, header_cache)
        )
        self.settings = settings
        self.desks = inbox_df.select("desk_id").distinct()
        self.assessed = checkpoint(validate_files(headers_df, settings))
        registry_df = filter_not_null(
            build_file_registry(self.assessed), "current_file_id"
        )
        self.current = checkpoint_with_stats(
            registry_df.selectExpr(
                *REGISTRY_KEYS,
                "current_file_id AS file_id",
                "current_received_at AS received_at",
            )
        )
        self.parts = checkpoint(
            decode_layouts(filter_listed_files(submitted_df, self.current), folders)
        )


class DeskTables:
    """Input tables read from the current files in the given folders.

    Unless ``need_all`` is false, a desk with no current file in one of these folders is excluded entirely.
    """

    def __init__(
        self, current_files: CurrentFiles, folders: Sequence[str], need_all: bool = True
    ):
        folder_filter = col("folder").isin(*folders)
        expected_df = current_files.desks.selectExpr(
            "desk_id", f"explode({string_array_sql(folders)}) AS folder"
        )
        self.settings = current_files.settings
        self.faulty_files = faulty_files(current_files.assessed.where(folder_filter))
        self.missing_inputs = checkpoint_with_stats(
            expected_df.join(current_files.current, list(REGISTRY_KEYS), "left_anti")
        )
        parts = current_files.parts.where(folder_filter)
        self.parts = (
            parts.join(self.missing_inputs, "desk_id", "left_anti")
            if need_all
            else parts
        )

    def read(self, table: str) -> DataFrame:
        """Read an input table with the ``desk_id`` of each row. Row ids follow the sheets' row numbers."""
        return self._table(table).selectExpr("desk_id", *TABLE_SCHEMAS[table])

    def source_files(self, folder: str) -> DataFrame:
        """Return the id and name of each desk's current file in a folder."""
        first_parts_df = self.parts.where(
            f"folder = '{folder}' AND sheet_no = 0 AND part_no = 0"
        )
        return first_parts_df.select("desk_id", "file_id", "file_name")

    def _table(self, table: str) -> DataFrame:
        """Return a table's rows, deriving columns absent from the sheets from file metadata and run settings."""
        monday_sql = f"DATE'{self.settings.monday}'"
        if table == "shipment_ledger":
            return extract_ledger_rows(self.parts).selectExpr(
                "*", "2L * row_no + int(kind = 'requested') AS line_id"
            )
        if table == "supplier_grid":
            return extract_grid_rows(self.parts).selectExpr(
                "*", "row_no AS row_id", f"{monday_sql} AS grid_date"
            )
        return sheet_rows(self.parts, table).selectExpr(
            "*",
            "row_no AS row_id",
            f"{monday_sql} AS export_date",
            "received_at AS loaded_at",
            "received_at AS entered_at",
            "string(NULL) AS sales_text",
        )


def _missing_layout_sql(sheet: SheetLayout, settings: Settings) -> str:
    """Build SQL for a struct of a sheet's required name and its missing headers and periods."""
    months = get_trailing_months(settings.month, HISTORY_MONTHS + 1)
    grid_dates_sql = f"CAST(slice(header.day, {sheet.first_column + 1}, size(header)) AS ARRAY<STRING>)"
    required_periods, actual_periods_sql = {
        "dispo_export": (
            [] if settings.first_export_week else [iso_week_name(settings.monday)],
            "header.text",
        ),
        "supplier_grid": ([str(settings.monday)], grid_dates_sql),
        "attach_export": (map(fiscal_month_name, months), "month_labels"),
    }.get(sheet.table, ([], "header.text"))
    return f"""struct({sheet.name or ""!r} AS sheet,
                      array_except({string_array_sql(sheet.headers)}, {header_texts_sql(sheet)}) AS headers,
                      array_except({string_array_sql(required_periods)}, {actual_periods_sql}) AS periods)"""
