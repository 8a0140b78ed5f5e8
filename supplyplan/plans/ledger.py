"""Jobs that build, maintain and validate the shipment ledger, and use it to score suppliers."""

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import edits, ledger, supply
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import SUPPLY
from supplyplan.settings import DEFAULT_SETTINGS, Horizon, Settings
from supplyplan.sinks.reports import publish_tables
from supplyplan.sinks.versioned import KeyedTable
from supplyplan.storage import Folder, get_output_folder


def open_ledger_table(folder: Folder, snapshot: DataFrame) -> KeyedTable:
    """Open the line state table that edits are merged into, initialised from the ledger snapshot."""
    table = KeyedTable(folder, edits.LINE_STATE_SCHEMA, ["line_id"])
    table.replace(edits.ledger_to_line_states(snapshot), version=0)
    return table


def supply_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish this week's supplier grid as a new ledger of confirmed and requested shipments."""
    folder = SUPPLY.publish(Inputs(spark, data_dir, settings), output_dir)
    return SUPPLY.read(folder, "supply_ledger")


def ledger_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the ledger from this week's grid, preserving annotations and in-transit shipments.

    Each week is written to its own folder. Earlier weeks and the input ledger are not modified.
    """
    inputs = Inputs(spark, data_dir, settings)
    fingerprint = inputs.origin("supplier_grid", "group_master", "shipment_ledger")
    new_lines = supply.build_new_ledger_lines(inputs.grid, inputs.master, settings)
    refreshed = ledger.refresh_ledger(inputs.ledger, new_lines)
    inputs.require_grid_week()
    folder = (
        get_output_folder(spark, output_dir)
        / f"Components_supply_{settings.week_stamp}"
    )
    return publish_tables(
        folder, lambda: {"Ledger": refreshed}, fingerprint
    ).read_table("Ledger")


def ledger_apply_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the planners' updates, inserts and deletes into the stored ledger.

    The merge is idempotent and independent of how the edit log is batched or ordered. Each ledger
    snapshot has its own table, named by a hash of its lines, so a new snapshot starts with fresh state.
    """
    inputs = Inputs(spark, data_dir)
    changes = edits.get_latest_line_states(inputs.edits)
    digest = inputs.ledger.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(to_json(struct(*)))), 0))"
    ).first()[0]
    table = open_ledger_table(
        get_output_folder(spark, output_dir) / f"ledger_{digest}", inputs.ledger
    )
    table.merge(changes, edits.newest_states, table.next_version())
    return edits.get_active_lines(table.read())


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed lines whose manually entered status or booking flag is not an allowed value."""
    return ledger.find_invalid_entries(Inputs(spark, data_dir).ledger)


def ledger_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each shipment's time in each status and flag status regressions."""
    return edits.compute_status_runs(Inputs(spark, data_dir).edits)


def overdue_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List shipments overdue for departure or arrival, ranked by follow-up priority."""
    return ledger.find_overdue_shipments(Inputs(spark, data_dir).ledger, settings)


def receipts_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find mismatches between scheduled receipts and the ledger lines marked as booked."""
    inputs = Inputs(spark, data_dir, settings)
    return ledger.reconcile_receipts(
        inputs.export, inputs.master, inputs.ledger, settings.horizon
    )


def supply_commit_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare requested and confirmed quantities per supplier and week."""
    return supply.compute_commit_gap(Inputs(spark, data_dir).grids, settings)


def supply_commit_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the confirmed shipments that suppliers added, withdrew or changed since last week."""
    return supply.find_commit_changes(Inputs(spark, data_dir).grids, settings)


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    weeks: int = 10,
) -> DataFrame:
    """Score each supplier's adherence to the dates and quantities it confirmed for the next ``weeks`` weeks."""
    inputs = Inputs(spark, data_dir)
    return edits.score_suppliers(
        inputs.ledger, inputs.edits, Horizon(settings.monday, weeks)
    )


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transit time quantiles per supplier and overall."""
    return ledger.estimate_transit_quantiles(Inputs(spark, data_dir).ledger)
