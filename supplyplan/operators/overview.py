"""Per-group overview tables: bill of materials, key figures and supply."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from supplyplan.functions.cells import nan_to_null
from supplyplan.operators.dispo import (
    KEY_FIGURES,
    clean_rows,
    explode_parseable_cells,
    filter_parseable_rows,
    filter_by_figures,
)
from supplyplan.operators.joins import (
    equi_join,
    filter_not_null,
    many_to_many_join,
    repartition_fixed,
    union_all,
)
from supplyplan.operators.master import build_group_index, select_distinct_non_null
from supplyplan.operators.ordering import number_rows
from supplyplan.schemas import LEDGER_LINE_SCHEMA
from supplyplan.storage import checkpoint

MATRIX_ROW_KEYS = ("soi_status", "soi")
MATRIX_COLUMN_KEYS = ("component_status", "codenumber")
FIGURE_LINE_KEYS = (
    "group_id",
    "group_description",
    "line_no",
    "row_id",
    "codenumber",
    "figure",
)

# Rows and columns per square matrix tile. Tiling distributes a large group across many tasks.
MATRIX_TILE_SIZE = 256


class SparseMatrix(NamedTuple):
    """Sparse representation of each group's usage matrix.

    ``strips`` has one record per matrix row and ``column_tile``, with a ``usages`` map keyed by column
    number. ``columns`` holds the numbered column headers, and ``extents`` each group's matrix dimensions.
    """

    strips: DataFrame
    columns: DataFrame
    extents: DataFrame


def build_bill_of_materials(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate usage quantity per group, sales item and material. Duplicate rows are summed."""
    keys = [*scope, "group_id", *MATRIX_ROW_KEYS, *MATRIX_COLUMN_KEYS]
    total_usage = coalesce(F.sum(nan_to_null("usage_qty")), lit(0.0)).alias("usage_qty")
    return filter_not_null(master, *keys).groupBy(*keys).agg(total_usage)


def build_sparse_matrix(bom: DataFrame, tile: int = MATRIX_TILE_SIZE) -> SparseMatrix:
    """Number each group's sales items and materials, and collect each row's usages into one map per tile."""
    axes = bom.selectExpr(
        "group_id",
        "stack(2, 'row', soi_status, soi, 'column', component_status, codenumber)"
        " AS (axis, status, name)",
    ).distinct()
    axes = checkpoint(
        number_rows(axes, ["group_id", "axis"], ["status", "name"], "place")
    )
    row_headers, column_headers = (
        axes.where(f"axis = '{axis}'").selectExpr(
            "group_id",
            f"status AS {status_column}",
            f"name AS {name_column}",
            f"place AS {axis}_no",
            f"(place - 1) div {tile} AS {axis}_tile",
        )
        for axis, (status_column, name_column) in {
            "row": MATRIX_ROW_KEYS,
            "column": MATRIX_COLUMN_KEYS,
        }.items()
    )
    count_exprs = (
        expr(f"count_if(axis = '{axis}') AS {axis}_count") for axis in ("row", "column")
    )
    extents = axes.groupBy("group_id").agg(*count_exprs)
    strip_keys = ["group_id", *MATRIX_ROW_KEYS, "column_tile"]
    usages = (
        equi_join(bom, column_headers, ["group_id", *MATRIX_COLUMN_KEYS])
        .groupBy(*strip_keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(column_no, usage_qty))) AS usages"
            )
        )
    )
    strips = equi_join(
        _replicate_across_tiles(row_headers, extents, "column", tile),
        usages,
        strip_keys,
        "left",
    )
    return SparseMatrix(strips, column_headers, extents)


def build_dense_matrix(bom: DataFrame, tile: int = MATRIX_TILE_SIZE) -> DataFrame:
    """Build each group's dense matrix of sales items by materials, filling missing cells with 0.

    Only the sparse rows and the column headers are shuffled, never the dense matrix.
    """
    strips, column_headers, extents = build_sparse_matrix(bom, tile)
    tile_keys = ["group_id", "row_tile", "column_tile"]
    cells = repartition_fixed(strips, *tile_keys).join(
        _replicate_across_tiles(column_headers, extents, "row", tile), tile_keys
    )
    usage_expr = "coalesce(usages[column_no], 0) AS usage_qty"
    return cells.selectExpr(
        "group_id",
        "row_no",
        "column_no",
        *MATRIX_ROW_KEYS,
        *MATRIX_COLUMN_KEYS,
        usage_expr,
    )


def _replicate_across_tiles(
    headers: DataFrame, extents: DataFrame, axis: str, tile: int
) -> DataFrame:
    tiles_expr = f"explode(sequence(0, ({axis}_count - 1) div {tile})) AS {axis}_tile"
    return equi_join(headers, extents, ["group_id"]).selectExpr(
        *headers.columns, f"{axis}_count", tiles_expr
    )


def figure_lines(
    export: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the export's key figure rows once per group and description, numbered by ``line_no``.

    The export is read once, and a single range sort both numbers the rows and clusters them by group.
    Rows for unmapped materials are kept with a null group and line number.
    """
    parseable_rows = filter_parseable_rows(
        filter_by_figures(clean_rows(export), KEY_FIGURES)
    )
    figure_rows = checkpoint(
        parseable_rows.select(*scope, "row_id", "codenumber", "figure", "cells")
    )
    material_groups = filter_not_null(master, "group_id").select(
        *scope, "codenumber", "group_id", "group_description"
    )
    lines = number_rows(
        many_to_many_join(
            figure_rows, material_groups.distinct(), [*scope, "codenumber"], "left"
        ),
        [*scope, "group_id"],
        ["figure", "codenumber", "row_id", "group_description"],
        "line_no",
    )
    numbered = lines.withColumn("line_no", expr("IF(group_id IS NULL, NULL, line_no)"))
    return numbered.select(*scope, *FIGURE_LINE_KEYS, "cells")


def unpivot_figure_lines(lines: DataFrame) -> DataFrame:
    """Unpivot the output of ``figure_lines`` into weekly quantities in long format, preserving line order."""
    return explode_parseable_cells(lines).drop("cell_no")


def get_group_supply(
    ledger: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return confirmed lines for groups in the master, once per material of the shipped component."""
    group_keys = [*scope, "group_id"]
    lines = equi_join(
        ledger.where("kind = 'confirmed'"),
        select_distinct_non_null(master, *group_keys),
        group_keys,
        "left_semi",
    )
    materials = master.select(*scope, "component", "codenumber").distinct()
    ledger_columns = [column for column in LEDGER_LINE_SCHEMA if column != "kind"]
    return many_to_many_join(lines, materials, [*scope, "component"], "left").select(
        *scope, "line_id", "codenumber", *ledger_columns
    )


def build_index_with_counts(
    master: DataFrame, tables: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Build the group index with one column per table holding the group's row count in that table."""
    group_keys = [*scope, "group_id"]
    tagged_keys = union_all(
        *(df.selectExpr(*group_keys, f"1 AS {name}") for name, df in tables.items())
    )
    counts = tagged_keys.groupBy(*group_keys).agg(
        *(count(name).alias(name) for name in tables)
    )
    return equi_join(
        build_group_index(master, scope), counts, group_keys, "left"
    ).selectExpr(
        *scope,
        "list_no",
        "group_id",
        "group_description",
        "group_status",
        "first_row_id",
        *(f"coalesce({name}, 0) AS {name}" for name in tables),
    )
