"""Reads submitted XLSX workbooks into DataFrames.

Executors decode each file into parts with a bounded number of rows, and every part includes its
sheet's header. Resolving columns and casting values therefore needs no join or shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from supplyplan.operators.joins import filter_not_null
from supplyplan.schemas import TABLE_SCHEMAS, TEXT_CELLS_TYPE
from supplyplan.sources import xlsx
from supplyplan.sources.files import read_all_files, digest
from supplyplan.sources.layouts import LAYOUTS, SheetLayout, get_inbox_folder
from supplyplan.sources.tables import read_table, get_table_revision
from supplyplan.storage import Folder

cloudpickle.register_pickle_by_value(xlsx)

FILE_COLUMNS = ("file_id", "desk_id", "folder", "file_name", "received_at")

# SQL templates that cast a decoded cell to each column type. The format has enough decimal places to
# write any number in a string column in full, and adding 0 normalizes negative zero.
CELL_CAST_SQL = {
    "string": "coalesce({0}.text, format_number({0}.number + 0, '0.' || repeat('#', 340)))",
    "double": "{0}.number",
    "int": "try_cast({0}.number AS INT)",
    "bigint": "try_cast({0}.number AS BIGINT)",
    "date": "{0}.day",
}

# Booleans are not valid supplier grid keys, so they are read as null.
GRID_CELL_CAST_SQL = {"string": f"IF({{0}}.is_truth, NULL, {CELL_CAST_SQL['string']})"}

XLSX_GLOB = "*.[xX][lL][sS][xX]"


def read_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder's ``workbook_inbox`` table, falling back to the XLSX files under the folder.

    ``stored_as`` is a hash of the path, size and modification time of the file that holds each workbook.
    """
    if _has_inbox_table(spark, location):
        file_hash = xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        return read_table(spark, location, "workbook_inbox").withColumn(
            "stored_as", file_hash
        )
    return read_xlsx_files(spark, location)


def read_xlsx_files(spark: SparkSession, location: str) -> DataFrame:
    """Read XLSX files at ``<desk>/<folder>/<name>`` as an inbox. Files without a desk folder belong to desk 0.

    If a desk's folder name is not numeric, its id is a hash of the name.
    """
    root = Folder(spark, location)
    files_df = read_all_files(root, XLSX_GLOB).select(
        "*", _path_segments_from(root.uri)
    )
    desk_sql = "element_at(steps, -3)"
    return files_df.selectExpr(
        "xxhash64(steps) AS file_id",
        f"IF(size(steps) < 4, 0, coalesce(try_cast({desk_sql} AS BIGINT), xxhash64({desk_sql}))) AS desk_id",
        "try_element_at(steps, -2) AS folder",
        "element_at(steps, -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "content AS file_bytes",
        "xxhash64(path, length, modificationTime) AS stored_as",
    )


def get_inbox_revision(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when a workbook is added, replaced or removed, without reading any file."""
    if _has_inbox_table(spark, location):
        return get_table_revision(spark, location, "workbook_inbox")
    return digest(read_all_files(Folder(spark, location), XLSX_GLOB))


def decode_layouts(inbox_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Decode the sheets listed in ``LAYOUTS`` into parts, for the files in the given inbox folders."""
    return _decode(
        inbox_df.where(col("folder").isin(*folders)), _layout_sheets_sql(with_rows=True)
    )


def decode_headers(inbox_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode one header-only part per sheet in each file's layout, passing through any ``extra_columns``."""
    return _decode(inbox_df, _layout_sheets_sql(with_rows=False), *extra_columns)


def decode_first_sheets(inbox_df: DataFrame) -> DataFrame:
    """Decode the first sheet of every file into parts, regardless of its folder."""
    return _decode(
        inbox_df, _requested_sheets_sql([SheetLayout("", {})], with_rows=True)
    )


def extract_typed_cells(parts: DataFrame) -> DataFrame:
    """Return every non-empty cell below the header, with its position, heading and typed values."""
    rows_df = parts.selectExpr(
        "file_id", "file_name", "sheet_name", "header", "inline(rows)"
    )
    cells_df = rows_df.selectExpr("*", "posexplode(cells) AS (place, cell)")
    return filter_not_null(cells_df, "cell").selectExpr(
        "file_id",
        "row_no",
        "place + 1 AS column_no",
        "file_name",
        "sheet_name",
        "get(header, place).text AS heading",
        "cell.text AS text_value",
        "cell.number AS number_value",
        "cell.day AS date_value",
    )


def sheet_rows(parts: DataFrame, table: str) -> DataFrame:
    """Extract a table's rows from its sheets, each with its file columns, ``sheet_name`` and ``row_no``.

    Each column resolves to the leftmost matching header. A missing header or a cell of the wrong
    type yields null. For tables with periods, columns with other headers are collected into ``cells``.
    For other tables, all-null rows are dropped.
    """
    sheet, rows_df = _get_rows_with_positions(parts, table)
    columns = [*FILE_COLUMNS, "sheet_name", "row_no", *_typed_column_exprs(sheet)]
    if "cells" not in TABLE_SCHEMAS[table]:
        return rows_df.selectExpr(*columns).dropna(
            how="all", subset=list(sheet.headers.values())
        )
    cast_template = CELL_CAST_SQL[
        "string" if TABLE_SCHEMAS[table]["cells"] == TEXT_CELLS_TYPE else "double"
    ]
    cell_sql = f"struct(p.heading AS heading, {cast_template.format('get(cells, p.place)')} AS val)"
    return rows_df.selectExpr(*columns, f"transform(periods, p -> {cell_sql}) AS cells")


def extract_ledger_rows(parts: DataFrame) -> DataFrame:
    """Extract the rows of ledger workbooks, deriving ``kind`` from the sheet name."""
    return sheet_rows(parts, "shipment_ledger").selectExpr(
        "*", "replace(sheet_name, 'supply_') AS kind"
    )


def grid_cells(parts: DataFrame) -> DataFrame:
    """Unpivot the numeric cells under the date headers of supplier workbooks into ``etd`` and ``qty``."""
    sheet, rows_df = _get_rows_with_positions(parts, "supplier_grid")
    component_sql = GRID_CELL_CAST_SQL["string"].format(
        f"get(cells, {sheet.first_column - 1})"
    )
    keyed_df = rows_df.selectExpr(
        "*",
        f"{component_sql} AS component",
        *_typed_column_exprs(sheet, GRID_CELL_CAST_SQL),
    )
    cells_df = keyed_df.selectExpr(
        "*", "posexplode(cells.number) AS (place, qty)"
    ).selectExpr(
        "desk_id",
        "file_id",
        "row_no",
        "place + 1 AS column_no",
        "file_name AS source_file",
        "component",
        *sheet.headers.values(),
        "get(header, place).day AS etd",
        "qty",
    )
    return filter_not_null(cells_df, "etd", "qty").where(
        f"column_no > {sheet.first_column}"
    )


def extract_grid_rows(parts: DataFrame) -> DataFrame:
    """Return the supplier workbook rows that have any quantity, with the quantities collected into ``cells``."""
    cells_df = grid_cells(parts)
    group_columns = [
        column
        for column in cells_df.columns
        if column not in ("column_no", "etd", "qty")
    ]
    indexed_cell_sql = (
        "struct(column_no, struct(string(etd) AS heading, qty AS val) AS cell)"
    )
    return cells_df.groupBy(*group_columns).agg(
        expr(f"sort_array(collect_list({indexed_cell_sql})).cell AS cells")
    )


def header_texts_sql(sheet: SheetLayout) -> str:
    """Build SQL for a part's header texts, starting at the sheet's first column."""
    return f"slice(header.text, {sheet.first_column}, size(header))"


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal of headers or labels."""
    return f"array({', '.join(map(repr, values))})"


def _path_segments_from(root: str) -> Column:
    """Split each ``path`` into segments, starting at the last segment of ``root``."""
    return expr(
        f"slice(split(path, '/+'), {len(re.split('/+', root))}, length(path)) AS steps"
    )


def _has_inbox_table(spark: SparkSession, location: str) -> bool:
    return (Folder(spark, location) / "workbook_inbox.parquet").exists()


def _requested_sheets_sql(sheets: Iterable[SheetLayout], with_rows: bool) -> str:
    """Build SQL for the array of sheets that the decoder should read from a file."""
    struct_exprs = (
        f"struct({sheet.name or ''!r} AS name, {sheet.header_row} AS header_row, {with_rows} AS with_rows)"
        for sheet in sheets
    )
    return f"array({', '.join(struct_exprs)})"


def _layout_sheets_sql(with_rows: bool) -> str:
    when_clauses = (
        f"WHEN '{folder}' THEN {_requested_sheets_sql(sheets, with_rows)}"
        for folder, sheets in LAYOUTS.items()
    )
    return f"CASE folder {' '.join(when_clauses)} END"


def _decode(inbox_df: DataFrame, sheets_sql: str, *extra_columns: str) -> DataFrame:
    files_df = inbox_df.selectExpr(
        *FILE_COLUMNS, *extra_columns, "file_bytes", f"{sheets_sql} AS wanted"
    )
    # Decoding costs far more than the compressed size suggests, so repartition even a small inbox across all cores.
    parallelism = inbox_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_id")
    passthrough_fields = files_df.schema.fields[:-2]
    return files_df.mapInArrow(
        xlsx.decode,
        StructType(passthrough_fields + from_arrow_schema(xlsx.PART_SCHEMA).fields),
    )


def _get_rows_with_positions(
    parts: DataFrame, table: str
) -> tuple[SheetLayout, DataFrame]:
    """Return a table's layout and its raw rows, with the positions of its columns and ``periods``."""
    folder = get_inbox_folder(table)
    sheet_numbers = [
        sheet_no
        for sheet_no, sheet in enumerate(LAYOUTS[folder])
        if sheet.table == table
    ]
    sheet = LAYOUTS[folder][sheet_numbers[0]]
    position_exprs = (
        f"int(nullif(array_position({header_texts_sql(sheet)}, {header!r}), 0))"
        f" + {sheet.first_column - 2} AS {column}_at"
        for header, column in sheet.headers.items()
    )
    periods_sql = f"""filter(transform(header.text, (heading, place) -> struct(heading, place)),
                         p -> NOT array_contains({string_array_sql(sheet.headers)}, p.heading)) AS periods"""
    table_parts_df = parts.where(
        (col("folder") == folder) & col("sheet_no").isin(sheet_numbers)
    )
    return sheet, table_parts_df.selectExpr(
        "*", *position_exprs, periods_sql
    ).selectExpr("* EXCEPT (rows)", "inline(rows)")


def _typed_column_exprs(
    sheet: SheetLayout, cast_templates: Mapping[str, str] = CELL_CAST_SQL
) -> list[str]:
    return [
        cast_templates[TABLE_SCHEMAS[sheet.table][column]].format(
            f"get(cells, {column}_at)"
        )
        + f" AS {column}"
        for column in sheet.headers.values()
    ]
