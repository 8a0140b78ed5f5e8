"""Unpivot wide sheets with one column per period into long tables, and pivot them back for display."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from supplyplan.operators.joins import union_all


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Explode ``cells`` into one row per entry, with a 1-based ``cell_no``, ``heading`` and ``val``."""
    exploded = df.selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (_index, _cell)")
    return exploded.selectExpr(
        "* EXCEPT (_index, _cell)", "_index + 1 AS cell_no", "_cell.*"
    )


def fill_grid(grid: DataFrame, *facts: DataFrame) -> DataFrame:
    """Sum the fact tables' non-key columns for each key in ``grid``, defaulting to 0.

    Uses a union and a single aggregation to avoid an aggregation and an outer join per fact table.
    """
    measure_columns = [
        name for table in facts for name in table.columns if name not in grid.columns
    ]
    sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_columns)
    combined = union_all(grid.selectExpr("*", "true AS _in_grid"), *facts)
    totals = combined.groupBy(*grid.columns).agg(
        expr("any(_in_grid) AS _in_grid"), *sums
    )
    return totals.where("_in_grid").drop("_in_grid")


def pivot_weeks(
    df: DataFrame, keys: Sequence[str], value_column: str, week_starts: Iterable[date]
) -> DataFrame:
    """Pivot to one row per key and one column per week, named like ``w42_2024``.

    Each key must have at most one row per ``week_start``, so the number of weeks bounds its map size.
    """
    by_week = expr(
        f"map_from_entries(collect_list(struct(week_start, {value_column}))) AS by_week"
    )
    columns = (
        f"by_week[DATE'{day}'] AS w{day.isocalendar().week}_{day.isocalendar().year}"
        for day in week_starts
    )
    return df.groupBy(*keys).agg(by_week).selectExpr(*keys, *columns)


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, using null-safe equality."""
    combined = union_all(
        before.selectExpr("*", "1 AS rows_before"),
        after.selectExpr("*", "1 AS rows_after"),
    )
    counts = (count(name).alias(name) for name in ("rows_before", "rows_after"))
    return (
        combined.groupBy(*after.columns).agg(*counts).where("rows_before <> rows_after")
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return df.selectExpr(f"sort_array(collect_set({column}))").first()[0]
