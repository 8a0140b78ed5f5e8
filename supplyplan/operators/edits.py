"""The change log of manual ledger edits, which may arrive late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, struct, to_date

from supplyplan.functions.calendar import is_in_horizon
from supplyplan.functions.cells import nan_to_null
from supplyplan.operators.joins import equi_join, filter_not_null
from supplyplan.operators.ledger import (
    STATUS_ORDER,
    filter_confirmed_shipments,
    is_invalid,
)
from supplyplan.operators.ordering import get_latest_per_key, add_window_columns
from supplyplan.schemas import LEDGER_LINE_SCHEMA
from supplyplan.settings import Horizon

# Each line state records the edit that produced it, and deleted lines are kept as tombstones, so
# that a late-arriving older edit can neither overwrite nor restore a line.
LINE_STATE_SCHEMA = {
    "line_id": "bigint",
    **LEDGER_LINE_SCHEMA,
    "last_edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "is_deleted": "boolean",
}

MILESTONE_SCHEMA = {
    "line_id": "bigint",
    "edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "status": "string",
    "supplier": "string",
}


def ledger_to_line_states(ledger: DataFrame) -> DataFrame:
    """Convert the ledger snapshot to initial line states that any edit supersedes."""
    null_edit_columns = [
        "bigint(NULL) AS last_edit_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
    ]
    return ledger.selectExpr("*", *null_edit_columns, "false AS is_deleted")


def get_latest_line_states(edits: DataFrame) -> DataFrame:
    """Return the latest state of each line that appears in ``edits``."""
    return newest_states(
        edits.withColumnRenamed("edit_id", "last_edit_id").select(*LINE_STATE_SCHEMA)
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Keep the latest state per line. Input order and duplicates do not affect the result."""
    return get_latest_per_key(states, ["line_id"], ["edited_at", "last_edit_id"])


def get_active_lines(states: DataFrame) -> DataFrame:
    """Convert line states to ledger lines, dropping tombstones."""
    return states.where("NOT is_deleted").drop("edited_at", "is_deleted")


def compute_status_runs(edits: DataFrame) -> DataFrame:
    """Group each line's consecutive edits with the same status into runs and flag status regressions.

    A descending scan finds the first edit of each run and counts the edits from that one onward.
    An ascending scan over those first edits then ends each run where the next one starts.
    """
    state_sql = "struct(IF(is_deleted, NULL, status) AS status, is_deleted) AS state"
    distinct_edits = edits.selectExpr(
        "line_id", "edited_at", "edit_id", state_sql
    ).distinct()
    run_starts = add_window_columns(
        distinct_edits,
        ["line_id"],
        [desc("edited_at"), desc("edit_id")],
        totals={"remaining": "1"},
        following={"earlier": "state"},
    ).where("state IS DISTINCT FROM earlier")
    runs = add_window_columns(
        run_starts,
        ["line_id"],
        ["edited_at", "edit_id"],
        totals={"spell_no": "1"},
        following={"valid_to": "edited_at", "remaining_after": "remaining"},
    )
    status_rank_sql = f"array_position(array{STATUS_ORDER}, state.status)"
    previous_rank_sql = f"array_position(array{STATUS_ORDER}, earlier.status)"
    return runs.selectExpr(
        "line_id",
        "int(spell_no) AS spell_no",
        "state.*",
        "edited_at AS valid_from",
        "valid_to",
        "remaining - coalesce(remaining_after, 0) AS edits",
        f"coalesce({status_rank_sql} > 0 AND {status_rank_sql} < {previous_rank_sql}, false) AS moved_back",
    )


def score_suppliers(ledger: DataFrame, edits: DataFrame, period: Horizon) -> DataFrame:
    """Summarize the outcomes, after all edits, of the lines each supplier confirmed for ``period``."""
    due_lines = filter_not_null(filter_confirmed_shipments(ledger), "supplier").where(
        is_in_horizon("etd", period)
    )
    latest_edits = get_latest_line_states(edits).select(
        "line_id",
        struct("is_deleted", "etd", nan_to_null("qty").alias("qty"), "status").alias(
            "edit"
        ),
    )
    final_state_sql = (
        "coalesce(edit, struct(false AS is_deleted, etd, qty, status)) AS final"
    )
    is_shipped_sql = f"final.status IN {STATUS_ORDER}"
    outcome_conditions = {
        "postponed_lines": "final.etd > etd",
        "cut_lines": "final.qty < qty",
        "shipped_lines": is_shipped_sql,
        "kept_lines": f"{is_shipped_sql} AND final.etd <= etd AND final.qty >= qty",
    }
    return (
        equi_join(due_lines, latest_edits, ["line_id"], "left")
        .selectExpr("supplier", "etd", "qty", final_state_sql)
        .groupBy("supplier")
        .agg(
            expr("count(*) AS due_lines"),
            expr("count_if(final.is_deleted) AS deleted_lines"),
            *(
                expr(f"count_if(NOT final.is_deleted AND {condition}) AS {name}")
                for name, condition in outcome_conditions.items()
            ),
        )
        .selectExpr("*", "kept_lines / due_lines AS kept_share")
    )


def invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that leave a confirmed line with an invalid status or booking flag."""
    return edits.where(_is_invalid_edit())


def compute_daily_edit_quality(edits: DataFrame) -> DataFrame:
    """Count edits, deletions, edits received over an hour late and invalid edits per day and supplier."""
    return edits.groupBy(to_date("edited_at").alias("edit_date"), "supplier").agg(
        expr("count(*) AS edits"),
        expr("count_if(is_deleted) AS deletions"),
        expr("count_if(received_at - edited_at > INTERVAL 1 HOUR) AS late_edits"),
        count_if(_is_invalid_edit()).alias("invalid_edits"),
    )


def milestones(edits: DataFrame) -> DataFrame:
    """Extract deduplicated departure and delivery events from the edits."""
    events = edits.where("NOT is_deleted AND status IN ('Shipped', 'Delivered')")
    return events.select(*MILESTONE_SCHEMA).distinct()


def pair_milestones(events: DataFrame) -> DataFrame:
    """Pair each line's first departure with the first delivery at or after it."""
    first_event = expr("min(struct(edited_at, edit_id, supplier)) AS first")
    departures = (
        events.where("status = 'Shipped'")
        .groupBy("line_id")
        .agg(first_event)
        .selectExpr("line_id", "first.supplier", "first.edited_at AS shipped_at")
    )
    first_delivery_sql = (
        "min(edited_at) FILTER (WHERE status = 'Delivered' AND edited_at >= shipped_at)"
    )
    return (
        equi_join(events.drop("supplier"), departures, ["line_id"])
        .groupBy(*departures.columns)
        .agg(expr(f"{first_delivery_sql} AS delivered_at"))
        .selectExpr(
            "*",
            "bigint(CAST(delivered_at - shipped_at AS INTERVAL SECOND)) AS transit_seconds",
        )
    )


def _is_invalid_edit() -> Column:
    return ~col("is_deleted") & (is_invalid("status") | is_invalid("in_sap"))
