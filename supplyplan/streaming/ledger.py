"""Streaming jobs that consume the ledger edit log.

Rerun a job with the same ``output_dir`` to resume from its checkpoint. The output tables converge
to the same state even with late, duplicate or out-of-order edits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.calendar import is_in_horizon
from supplyplan.operators import balances, edits
from supplyplan.operators.joins import union_all
from supplyplan.operators.reshape import fill_grid
from supplyplan.operators.shortages import compute_min_balances
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.ledger import open_ledger_table
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.versioned import KeyedTable
from supplyplan.storage import checkpoint, get_output_folder
from supplyplan.streaming.runner import StreamJob

QUALITY_SCHEMA = {
    "edit_date": "date",
    "supplier": "string",
    "edits": "bigint",
    "deletions": "bigint",
    "late_edits": "bigint",
    "invalid_edits": "bigint",
}

SHIPMENTS_SCHEMA = {
    "line_id": "bigint",
    "supplier": "string",
    "shipped_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "transit_seconds": "bigint",
}

BASELINE_SCHEMA = {
    "group_id": "string",
    "week_start": "date",
    "stock": "bigint",
    "gross_demand": "bigint",
    "balance": "double",
}

# Each line's supply to its current and former groups; null once it no longer supplies the group.
GROUP_SUPPLY_SCHEMA = {
    "group_id": "string",
    "line_id": "bigint",
    "week_start": "date",
    "confirmed": "double",
}

SHORTAGE_STATUS_SCHEMA = {
    "group_id": "string",
    "lowest_balance": "double",
    "first_short_week": "date",
    "is_short": "boolean",
    "was_short": "boolean",
}


def stream_ledger_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate edits and count invalid entries, deletions and late arrivals per supplier and day.

    Duplicates can arrive arbitrarily late, so the state store retains every edit ID.
    """
    job = StreamJob(
        get_output_folder(spark, output_dir) / "ledger_quality", settings.streams
    )
    counts = KeyedTable(
        job.folder / "counts", QUALITY_SCHEMA, ["edit_date", "supplier"]
    )

    def process_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        # The batch must be fully consumed, even on replay, for the state store to commit it.
        new_edits = checkpoint(deduplicated_df)
        job.append("invalid_edits", edits.invalid_edits(new_edits), batch_id)
        counts.add(edits.compute_daily_edit_quality(new_edits), batch_id)

    job.run(
        job.read(data_dir, "ledger_edits").dropDuplicates(["edit_id"]), process_batch
    )
    return counts.read()


def stream_shipment_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pair each shipment's departure with its delivery as edits arrive.

    A late edit can move a departure earlier and change which delivery it matches. All milestones are
    therefore retained, and pairs are recomputed for the lines affected by each micro-batch.
    """
    job = StreamJob(
        get_output_folder(spark, output_dir) / "shipment_tracking", settings.streams
    )
    milestones = KeyedTable(
        job.folder / "milestones", edits.MILESTONE_SCHEMA, ["line_id", "edit_id"]
    )
    shipments = KeyedTable(job.folder / "shipments", SHIPMENTS_SCHEMA, ["line_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_milestones = checkpoint(edits.milestones(batch_df))
        milestones.upsert(new_milestones, batch_id)
        affected_milestones = milestones.matching(
            new_milestones.select("line_id").distinct()
        )
        shipments.upsert(edits.pair_milestones(affected_milestones), batch_id)

    job.run(job.read(data_dir, "ledger_edits"), process_batch)
    return shipments.read()


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each group's shortage flag as edits arrive, and log an alert when it changes."""
    folder = (
        get_output_folder(spark, output_dir) / f"shortage_alerts_{settings.week_stamp}"
    )
    job = StreamJob(folder, settings.streams)
    stream = job.read(data_dir, "ledger_edits")
    monitor = ShortageMonitor(job, Inputs(spark, data_dir, settings))
    job.run(stream, monitor.apply)
    return monitor.status.read()


class ShortageMonitor:
    """Maintains the persisted ledger and shortage flags for one planning week.

    Version 0 of each table is the initial state, and batch n writes version n + 1. Each batch
    reads prior state from earlier versions, so a replay produces the same flags and alerts. It
    looks up only the affected lines and groups; supply is also keyed by group to support this.
    """

    def __init__(self, job: StreamJob, inputs: Inputs):
        self.horizon = inputs.settings.alert_horizon
        self.job = job
        self.baseline = KeyedTable(
            job.folder / "baseline", BASELINE_SCHEMA, ["group_id", "week_start"]
        )
        self.baseline.replace(inputs.series(self.horizon), version=0)
        self.ledger = open_ledger_table(job.folder / "ledger", inputs.ledger)
        self.supply = KeyedTable(
            job.folder / "supply", GROUP_SUPPLY_SCHEMA, ["group_id", "line_id"]
        )
        self.supply.replace(self._supply_of(inputs.ledger), version=0)
        self.status = KeyedTable(
            job.folder / "status", SHORTAGE_STATUS_SCHEMA, ["group_id"]
        )
        self.status.replace(
            _get_shortage_flags(self.baseline.read()).selectExpr(
                "*", "is_short AS was_short"
            ),
            version=0,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of edits and recompute projections for the edited lines' current and former groups."""
        version = batch_id + 1
        changes = checkpoint(edits.get_latest_line_states(batch_df))
        states = checkpoint(
            changes.unionByName(self.ledger.matching(changes, before=version))
        )
        latest = checkpoint(edits.newest_states(states))
        self.ledger.upsert(latest, version)
        supply_rows = union_all(
            states.select("group_id", "line_id"),
            self._supply_of(edits.get_active_lines(latest)),
        )
        agg_exprs = (F.max(name).alias(name) for name in ("week_start", "confirmed"))
        self.supply.upsert(
            supply_rows.groupBy("group_id", "line_id").agg(*agg_exprs), version
        )

        groups = checkpoint(states.select("group_id").distinct())
        previous_flags = self.status.matching(groups, before=version).selectExpr(
            "group_id", "was_short", "is_short AS flagged"
        )
        flags = checkpoint(self._project(groups).join(previous_flags, "group_id"))
        alerts = flags.where("is_short <> flagged").drop("was_short", "flagged")
        self.job.append("alerts", alerts, batch_id)
        self.status.upsert(flags.drop("flagged"), version)

    def _supply_of(self, lines: DataFrame) -> DataFrame:
        flows = balances.supply_flows(
            lines.where(is_in_horizon("etd", self.horizon)), ["line_id"]
        )
        return flows.where("confirmed IS NOT NULL").select(*GROUP_SUPPLY_SCHEMA)

    def _project(self, groups: DataFrame) -> DataFrame:
        baseline = self.baseline.matching(groups).drop("balance")
        supply = self.supply.matching(groups).drop("line_id")
        flows = fill_grid(baseline.select("group_id", "week_start"), baseline, supply)
        return _get_shortage_flags(
            flows.withColumn(
                "balance", balances.running_balance(balances.FORECAST_SCENARIO)
            )
        )


def _get_shortage_flags(series: DataFrame) -> DataFrame:
    return compute_min_balances(series).selectExpr(
        "*", "first_short_week IS NOT NULL AS is_short"
    )
