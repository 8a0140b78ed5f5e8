"""Build wide-format sheets for planners and profile their value columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from supplyplan.operators.dos import select_month_cells
from supplyplan.operators.joins import get_shuffle_partitions
from supplyplan.operators.overview import (
    MATRIX_ROW_KEYS,
    MATRIX_TILE_SIZE,
    build_sparse_matrix,
)
from supplyplan.schemas import InputError

PROFILE_COLUMNS = (
    "sheet_name",
    "group_id",
    "column_no",
    "heading",
    "row_count",
    "nonzero_cells",
    "column_total",
)

MATERIAL_HEADING_SQL = "component_status || '/' || codenumber"

# Maximum number of columns that spreadsheet applications can display.
WIDEST_SHEET = 16_384


def pivot_months(rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Pivot month cells into columns, each named by the first forecast row with a cell in that position.

    Only one heading per sheet column is collected to the driver.
    """
    headings = select_month_cells(forecast).selectExpr(
        "row_id", "posexplode(cells.heading) AS (place, heading)"
    )
    months = sorted(
        headings.groupBy("place").agg(min_by("heading", "row_id")).collect()
    )
    columns = alias_by_heading(
        (heading, expr(f"nanvl(get(cells, {position}).val, NULL)"))
        for position, heading in months
    )
    return rows.select(*rows.drop("cells").columns, *columns)


def alias_by_heading(values: Iterable[tuple[str, Column]]) -> list[Column]:
    """Alias columns by heading, suffixing duplicates with their position. Metadata keeps the original heading."""
    columns, used_names = [], set()
    for column_no, (heading, value) in enumerate(values, start=1):
        name = f"{heading} ({column_no})" if heading.lower() in used_names else heading
        used_names.add(name.lower())
        columns.append(value.alias(name, metadata={"heading": heading}))
    return columns


def get_month_columns(sheet: DataFrame) -> dict[str, str]:
    """Return a name-to-heading mapping of the columns created by ``pivot_months``."""
    return {
        field.name: field.metadata["heading"]
        for field in sheet.schema
        if "heading" in field.metadata
    }


def build_bom_sheets(
    bom: DataFrame, tile: int = MATRIX_TILE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Build every group's BOM sheet as two tables: row segments, sorted for writing, and column headings.

    Groups have different materials, so they cannot share columns; ``get_bom_sheet`` pivots one group.
    A segment holds a row's ``usages`` for up to ``tile`` columns starting at ``first_column``. Segments
    are sorted while still sparse and are zero-filled only when written.
    """
    segments, columns, _ = build_sparse_matrix(bom, tile)
    sort_keys = ("group_id", "row_no", "column_tile")
    # An explicit partition count stops AQE from coalescing partitions that are small only while sparse.
    num_partitions = get_shuffle_partitions(bom)
    first_column_sql = f"column_tile * {tile} + 1"
    last_column_sql = f"least((column_tile + 1) * {tile}, column_count)"
    dense_usages_sql = f"transform(sequence({first_column_sql}, {last_column_sql}), column_no -> coalesce(usages[column_no], 0))"
    sorted_segments = segments.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return (
        sorted_segments.selectExpr(
            "group_id",
            "row_no",
            *MATRIX_ROW_KEYS,
            f"{first_column_sql} AS first_column",
            f"{dense_usages_sql} AS usages",
        ),
        columns.selectExpr(
            "group_id", "column_no", f"{MATERIAL_HEADING_SQL} AS heading"
        ),
    )


def get_bom_sheet(segments: DataFrame, headings: DataFrame, group_id: str) -> DataFrame:
    """Return one group's sheet from the ``build_bom_sheets`` output, sorted and with one column per material."""
    in_group = col("group_id") == group_id
    materials = sorted(
        headings.where(in_group).select("column_no", "heading").take(WIDEST_SHEET + 1)
    )
    if len(materials) > WIDEST_SHEET:
        raise InputError(
            f"group {group_id!r} has over {WIDEST_SHEET} materials; read its cells as a long table"
        )
    usages = expr(
        "flatten(sort_array(collect_list(struct(first_column, usages))).usages) AS usages"
    )
    rows = (
        segments.where(in_group)
        .groupBy("row_no", *MATRIX_ROW_KEYS)
        .agg(usages)
        .orderBy("row_no")
    )
    return rows.select(
        *MATRIX_ROW_KEYS,
        *alias_by_heading(
            (heading, col("usages")[column_no - 1]) for column_no, heading in materials
        ),
    )


def profile_sheet(
    sheet: DataFrame, sheet_name: str, headings: Mapping[str, str]
) -> DataFrame:
    """Compute the row count, nonzero count and sum of each column in ``headings``, a name-to-heading mapping."""
    profiles = (
        struct(
            lit(sheet_name),
            lit(None).cast("string"),
            lit(column_no),
            lit(heading),
            count("*"),
            count_if(col("row")[column] != 0),
            coalesce(F.sum(col("row")[column]), lit(0.0)),
        )
        for column_no, (column, heading) in enumerate(headings.items(), start=1)
    )
    types = ("string", "string", "bigint", "string", "bigint", "bigint", "double")
    profile_array = array(*profiles).cast(
        f"array<struct<{', '.join(map(' '.join, zip(PROFILE_COLUMNS, types)))}>>"
    )
    return (
        sheet.select(struct("*").alias("row"))
        .agg(profile_array.alias("columns"))
        .select(inline("columns"))
    )


def profile_bom_sheets(
    segments: DataFrame, headings: DataFrame, sheet_name: str
) -> DataFrame:
    """Compute the ``profile_sheet`` statistics for every sheet from ``build_bom_sheets``."""
    cells = segments.selectExpr(
        "group_id", "first_column", "posexplode(usages) AS (place, usage)"
    )
    totals = cells.groupBy("group_id", expr("first_column + place AS column_no")).agg(
        expr("count(*) AS row_count"),
        expr("count_if(usage <> 0) AS nonzero_cells"),
        expr("sum(usage) AS column_total"),
    )
    with_headings = totals.join(headings, ["group_id", "column_no"])
    return with_headings.withColumn("sheet_name", lit(sheet_name)).select(
        *PROFILE_COLUMNS
    )
