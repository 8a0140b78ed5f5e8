"""Labeling, validation and weekly refresh of the shipment ledger that planners annotate manually."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, desc, expr, inline, when

from supplyplan.functions.calendar import (
    iso_week_label,
    week_label,
    week_start,
    is_in_horizon,
)
from supplyplan.operators.balances import map_weekly_flows_to_groups
from supplyplan.operators.dispo import clean_cells
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.master import (
    select_distinct_non_null,
    get_latest_component_material,
)
from supplyplan.operators.ordering import get_latest_per_key, number_rows
from supplyplan.schemas import LEDGER_LINE_SCHEMA
from supplyplan.settings import Horizon, Settings

# Allowed values for the manually entered fields of a confirmed line. Null and empty values are also valid.
ALLOWED_VALUES = {
    "status": ("Shipped", "Open_WH", "Delivered", "Other"),
    "in_sap": ("True", "False"),
}

# Shipment statuses in lifecycle order, and the subset that counts as in transit.
STATUS_ORDER = ("Shipped", "Open_WH", "Delivered")
IN_TRANSIT_STATUSES = STATUS_ORDER[:-1]

# Join keys for matching lines from a new grid to the existing ledger.
SHIPMENT_KEYS = ("kind", "group_id", "component", "supplier", "etd")


def filter_confirmed_shipments(ledger: DataFrame) -> DataFrame:
    """Keep confirmed lines with a positive quantity."""
    return ledger.where("kind = 'confirmed' AND qty > 0 AND NOT isnan(qty)")


def label_lines(
    ledger: DataFrame, master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add departure week labels and the component's latest material to each line."""
    labels = {"etd_week": week_label("etd"), "etd_iso_week": iso_week_label("etd")}
    return equi_join(
        ledger.withColumns(labels),
        get_latest_component_material(master, scope),
        [*scope, "component"],
        "left",
    )


def is_invalid(field: str) -> Column:
    """Return a predicate for confirmed lines with an invalid value in ``field``. It is never null."""
    allowed = ("", *ALLOWED_VALUES[field])
    return expr(f"coalesce(kind = 'confirmed' AND {field} NOT IN {allowed}, false)")


def find_invalid_entries(ledger: DataFrame) -> DataFrame:
    """Return one row for each invalid manually entered field of a confirmed line."""
    checks = (
        when(
            is_invalid(field),
            expr(f"struct('{field}' AS field_name, {field} AS bad_value)"),
        )
        for field in ALLOWED_VALUES
    )
    violations = inline(array_compact(array(*checks)))
    return ledger.select("line_id", violations, "group_id", "component", "supplier")


def refresh_ledger(ledger: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge existing annotations into the new lines and retain unmatched lines still in transit."""
    existing = ledger.withColumnRenamed("line_id", "old_line_id")
    annotations = get_latest_per_key(
        existing.drop("qty"), SHIPMENT_KEYS, ["old_line_id"]
    )
    incoming = new_lines.select(*SHIPMENT_KEYS, "qty")
    refreshed = equi_join(
        incoming, annotations, SHIPMENT_KEYS, "left", match_nulls=True
    )
    unmatched_in_transit = equi_join(
        existing.where(f"kind = 'confirmed' AND status IN {IN_TRANSIT_STATUSES}"),
        incoming.drop("qty").distinct(),
        SHIPMENT_KEYS,
        "left_anti",
        match_nulls=True,
    )
    return union_all(
        refreshed.selectExpr(
            "IF(old_line_id IS NULL, 'new', 'matched') AS origin", "*"
        ),
        unmatched_in_transit.selectExpr("'kept' AS origin", "*"),
    ).select("origin", "old_line_id", *LEDGER_LINE_SCHEMA)


def find_overdue_shipments(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return confirmed shipments that are overdue for departure or arrival, ranked per supplier."""
    not_shipped = f"coalesce(status, '') = '' AND etd < DATE'{settings.monday}'"
    not_arrived = f"status = 'Shipped' AND eta < DATE'{settings.today}'"
    overdue_lines = (
        filter_confirmed_shipments(ledger)
        .where(f"{not_shipped} OR {not_arrived}")
        .selectExpr(
            "line_id",
            "supplier",
            "group_id",
            "component",
            "qty",
            "IF(status = 'Shipped', 'not_arrived', 'not_shipped') AS reason",
            "IF(status = 'Shipped', eta, etd) AS due_date",
        )
        .selectExpr("*", f"datediff(DATE'{settings.today}', due_date) AS days_overdue")
    )
    order_by = [desc("days_overdue"), desc("qty"), "line_id"]
    return number_rows(overdue_lines, ["supplier"], order_by, "chase_rank")


def reconcile_receipts(
    export: DataFrame, master: DataFrame, ledger: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return the groups and weeks where scheduled receipts differ from ledger quantities booked in SAP."""
    material_groups = select_distinct_non_null(master, "codenumber", "group_id")
    scheduled = map_weekly_flows_to_groups(
        clean_cells(export, horizon), material_groups, ["receipts"]
    )
    booked = (
        ledger.where("kind = 'confirmed' AND in_sap = 'True' AND NOT isnan(qty)")
        .where("status IS DISTINCT FROM 'Delivered'")
        .select("group_id", week_start("coalesce(eta, etd)").alias("week_start"), "qty")
        .where(is_in_horizon("week_start", horizon))
    )
    mismatches = (
        union_all(scheduled, booked)
        .groupBy("group_id", "week_start")
        .agg(
            expr("coalesce(sum(receipts), 0) AS system_qty"),
            expr("coalesce(sum(qty), 0) AS ledger_qty"),
        )
        .selectExpr("*", "system_qty - ledger_qty AS difference")
        .where("difference <> 0")
    )
    return mismatches.join(
        select_distinct_non_null(master, "group_id"), "group_id", "left_semi"
    )


def estimate_arrivals(ledger: DataFrame, monday: date) -> DataFrame:
    """Return undelivered confirmed lines with an estimated ``arrival`` on or after ``monday``.

    Lines without a valid ``eta`` use the supplier's mean transit time, falling back to the mean
    across all suppliers. Overdue lines marked as in transit are expected on ``monday``.
    """
    lines = ledger.where("kind = 'confirmed'").selectExpr(
        "*", "IF(eta >= etd, datediff(eta, etd), NULL) AS days"
    )
    avg_days = expr("int(ceil(avg(days))) AS usual_days")
    global_avg_days = lines.agg(avg_days).first()[0] or 0
    undelivered = lines.where(
        "NOT isnan(qty) AND etd IS NOT NULL AND status IS DISTINCT FROM 'Delivered'"
    )
    with_supplier_avg = equi_join(
        undelivered, lines.groupBy("supplier").agg(avg_days), ["supplier"], "left"
    )
    arrival_expr = f"etd + coalesce(days, usual_days, {global_avg_days})"
    upcoming = with_supplier_avg.where(
        f"{arrival_expr} >= DATE'{monday}' OR status IN {IN_TRANSIT_STATUSES}"
    )
    return upcoming.selectExpr(
        *ledger.columns, f"greatest({arrival_expr}, DATE'{monday}') AS arrival"
    )


def estimate_transit_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute approximate quantiles of transit time in days, per supplier and overall."""
    lines = ledger.where("kind = 'confirmed' AND eta >= etd")
    return (
        lines.selectExpr("supplier", "datediff(eta, etd) AS days")
        .rollup("supplier")
        .agg(
            expr("IF(grouping(supplier) = 1, 'total', 'supplier') AS grain"),
            expr("count(*) AS line_count"),
            expr("percentile_approx(days, array(0.5, 0.8, 0.95), 1000) AS days"),
        )
        .where("grain = 'total' OR supplier IS NOT NULL")
        .selectExpr(
            "grain",
            "supplier",
            "line_count",
            "days[0] AS days_p50",
            "days[1] AS days_p80",
            "days[2] AS days_p95",
        )
    )
