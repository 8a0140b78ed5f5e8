"""Streaming jobs that ingest workbooks, export rows and order lines.

Rerun a job with the same ``output_dir`` to resume from its checkpoint. Late data is never dropped,
because totals are persisted in tables rather than in watermarked state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplyplan.operators import dispo, orders
from supplyplan.operators.joins import equi_join
from supplyplan.operators.master import get_distinct_listings
from supplyplan.plans.inputs import Inputs
from supplyplan.plans.reports import write_orders
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.versioned import BatchTables, KeyedTable
from supplyplan.sources import intake
from supplyplan.storage import get_output_folder
from supplyplan.streaming.runner import StreamJob

TOTAL_KEYS = {"export_date": "date", "group_id": "string", "week_start": "date"}
TOTAL_MEASURES = ("stock", "net_forecast", "orders_cdd", "orders_rdd")


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate incoming workbooks and maintain a registry of each desk's current files."""
    job = StreamJob(
        get_output_folder(spark, output_dir) / "workbook_intake", settings.streams
    )
    registry = KeyedTable(
        job.folder / "register", intake.REGISTRY_SCHEMA, intake.REGISTRY_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation_results = intake.validate_inbox(batch_df, settings)
        job.append("quarantine", intake.faulty_files(validation_results), batch_id)
        registry.merge(
            intake.build_file_registry(validation_results),
            intake.merge_registers,
            batch_id,
        )

    job.run(job.read(data_dir, "workbook_inbox"), process_batch)
    return registry.read()


def stream_group_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally aggregate weekly stock, forecast and order totals per group as exports are loaded."""
    job = StreamJob(
        get_output_folder(spark, output_dir) / "group_totals", settings.streams
    )
    schema = TOTAL_KEYS | dict.fromkeys(TOTAL_MEASURES, "bigint")
    totals = KeyedTable(job.folder / "totals", schema, list(TOTAL_KEYS))
    group_lookup = get_distinct_listings(Inputs(spark, data_dir).master)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.append("quarantine", dispo.find_rejected_cells(batch_df), batch_id)
        material_totals = dispo.aggregate_by_material_week(
            dispo.clean_cells(batch_df), TOTAL_MEASURES, ["export_date"]
        )
        totals.add(equi_join(material_totals, group_lookup, ["codenumber"]), batch_id)

    job.run(job.read(data_dir, "dispo_export"), process_batch)
    return totals.read()


def stream_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write incoming order lines to vendor upload files exactly once.

    Each micro-batch commits its upload files, log of sent lines and quarantined rows atomically.
    """
    job = StreamJob(
        get_output_folder(spark, output_dir) / "order_dispatch", settings.streams
    )
    sent_orders = BatchTables(job.folder / "sent")
    vendor_codes = Inputs(spark, data_dir).vendor_codes

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_lines = orders.with_vendor_codes(batch_df, vendor_codes)
        write_batch = partial(
            write_orders,
            coded=enriched_lines,
            settings=settings,
            placed_on="entered_at",
        )
        sent_orders.add(
            batch_id, lambda staging_dir, stamp: write_batch(staging_dir, stamp=stamp)
        )

    job.run(job.read(data_dir, "po_lines"), process_batch)
    return sent_orders.read("Orders", orders.ORDER_SCHEMA)
