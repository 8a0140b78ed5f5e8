"""History tables built from the weekly exports: the rolling plan and material attributes (SCD Type 2).

Both tables track which exports contributed to each row, so merges are idempotent and exports can
be merged in any order.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, expr

from supplyplan.operators.dispo import clean_cells, clean_rows, filter_exports_by_date
from supplyplan.operators.joins import filter_not_null, repartition_fixed
from supplyplan.operators.ordering import get_latest_per_key

PLAN_KEYS = ("codenumber", "figure", "week_start")
PLAN_SCHEMA = {
    "codenumber": "string",
    "figure": "string",
    "week_start": "date",
    "quantities": "array<struct<export_date: date, qty: bigint>>",
}

# A chunk holds one key figure of one material over this many consecutive weeks.
WEEKS_PER_CHUNK = 32
WEEK_CHUNK_KEYS = ("codenumber", "figure", "first_week")

ENTITY_KEYS = ("codenumber", "frame_contract")
ATTRIBUTE_COLUMNS = ("vendor_name", "planned_deliv_days", "strat_buyer")
ATTRIBUTE_HISTORY_SCHEMA = {
    "codenumber": "string",
    "frame_contract": "string",
    "version_no": "int",
    "vendor_name": "string",
    "planned_deliv_days": "int",
    "strat_buyer": "string",
    "valid_from": "date",
    "valid_to": "date",
    "exports": "array<date>",
}


def build_plan_entries(
    exports: DataFrame, export_dates: Sequence[date], sort_key: Column | None = None
) -> DataFrame:
    """Build the ``quantities`` array for each plan key from a small batch of exports.

    Data is shuffled and sorted as week chunks and only exploded to one row per week at the end. Each
    partition is sorted by ``sort_key``, which must be derived from the material and defaults to ``codenumber``.
    """
    date_literals = {
        f"qty_{index}": f"DATE'{export_date}'"
        for index, export_date in enumerate(export_dates)
    }
    export_aggs = (
        expr(
            f"coalesce(first(qty) FILTER (WHERE export_date = {date_sql}), array()) AS {qty_col}"
        )
        for qty_col, date_sql in date_literals.items()
    )
    entries_sql = ", ".join(
        f"struct({date_sql} AS export_date, week.{qty_col} AS qty)"
        for qty_col, date_sql in date_literals.items()
    )
    return (
        repartition_fixed(
            _aggregate_week_chunks(exports, export_dates), *WEEK_CHUNK_KEYS
        )
        .withColumn("_order", col("codenumber") if sort_key is None else sort_key)
        .groupBy("_order", *WEEK_CHUNK_KEYS)
        .agg(*export_aggs)
        .sortWithinPartitions("_order")
        .selectExpr(
            *WEEK_CHUNK_KEYS,
            f"posexplode(arrays_zip({', '.join(date_literals)})) AS (place, week)",
        )
        .where(" OR ".join(f"week.{qty_col} IS NOT NULL" for qty_col in date_literals))
        .selectExpr("*", "first_week + 7 * place AS week_start")
        .selectExpr(
            *PLAN_KEYS,
            f"filter(array({entries_sql}), entry -> entry.qty IS NOT NULL) AS quantities",
        )
    )


def get_keys_for_exports(entries: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Return the keys of the entries that contain a quantity from any of the given exports."""
    return entries.where(
        exists("quantities", lambda entry: entry.export_date.isin(*export_dates))
    ).select(*PLAN_KEYS)


def replace_exports(
    existing: DataFrame, incoming: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Remove the existing quantities for ``export_dates`` and merge in the incoming entries."""
    retained = existing.withColumn(
        "quantities",
        F.filter("quantities", lambda entry: ~entry.export_date.isin(*export_dates)),
    )
    merged_quantities = expr("flatten(collect_list(quantities)) AS quantities")
    return retained.unionByName(incoming).groupBy(*PLAN_KEYS).agg(merged_quantities)


def build_rolling_plan(entries: DataFrame) -> DataFrame:
    """Return each key's quantity from the latest export that contains it, and its number of ``versions``."""
    non_empty_entries = entries.where("size(quantities) > 0").selectExpr(
        "*", "array_max(quantities) AS newest"
    )
    return non_empty_entries.selectExpr(
        *PLAN_KEYS,
        "newest.qty",
        "newest.export_date",
        "bigint(size(quantities)) AS versions",
    )


def merge_attributes(
    history: DataFrame, exports: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Merge the exports for ``export_dates`` into the attribute history, replacing any already loaded."""
    snapshot_keys = [*ENTITY_KEYS, "export_date"]
    incoming_rows = filter_not_null(
        clean_rows(filter_exports_by_date(exports, *export_dates)), "codenumber"
    )
    incoming_snapshots = incoming_rows.select(
        *snapshot_keys, *ATTRIBUTE_COLUMNS, "row_id"
    )
    existing_snapshots = history.selectExpr(
        *ENTITY_KEYS, *ATTRIBUTE_COLUMNS, "explode(exports) AS export_date"
    )
    retained = existing_snapshots.where(~col("export_date").isin(*export_dates))
    return _versions(
        get_latest_per_key(incoming_snapshots, snapshot_keys, ["row_id"])
        .drop("row_id")
        .unionByName(retained)
    )


def _aggregate_week_chunks(
    exports: DataFrame, export_dates: Sequence[date]
) -> DataFrame:
    """Build a ``qty`` array of weekly sums per export and chunk, with null for weeks that have no cell.

    Each week has its own sum, so a material with many contracts is partially aggregated before the shuffle.
    """
    anchor_week = min(export_dates) - timedelta(days=min(export_dates).weekday())
    weekly_sums_sql = ", ".join(
        f"sum(qty) FILTER (WHERE place = {offset})" for offset in range(WEEKS_PER_CHUNK)
    )
    return (
        filter_not_null(
            clean_cells(filter_exports_by_date(exports, *export_dates)),
            "codenumber",
            "figure",
        )
        .selectExpr(
            "*",
            f"int(pmod(datediff(week_start, DATE'{anchor_week}') DIV 7, {WEEKS_PER_CHUNK})) AS place",
        )
        .selectExpr("*", "week_start - 7 * place AS first_week")
        .groupBy(*WEEK_CHUNK_KEYS, "export_date")
        .agg(expr(f"array({weekly_sums_sql}) AS qty"))
    )


def _versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with equal attributes into versions. Expects one row per entity and export."""
    partition_sql = f"PARTITION BY {', '.join(ENTITY_KEYS)}"
    attributes_sql = f"struct({', '.join(ATTRIBUTE_COLUMNS)})"
    has_changed_sql = f"{attributes_sql} IS DISTINCT FROM lag({attributes_sql}) OVER ({partition_sql} ORDER BY export_date)"
    return (
        snapshots.selectExpr("*", f"{has_changed_sql} AS changed")
        .selectExpr(
            "*",
            f"int(count_if(changed) OVER ({partition_sql} ORDER BY export_date)) AS version_no",
        )
        .groupBy(*ENTITY_KEYS, "version_no", *ATTRIBUTE_COLUMNS)
        .agg(
            F.min("export_date").alias("valid_from"),
            collect_list("export_date").alias("exports"),
        )
        .selectExpr(
            "*",
            f"lead(valid_from) OVER ({partition_sql} ORDER BY version_no) AS valid_to",
        )
    )
