"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from supplyplan.catalog import jobs
from supplyplan.editions import Editions
from supplyplan.settings import DEFAULT_SETTINGS, Settings, StreamSettings
from supplyplan.sinks.versioned import BatchTables
from supplyplan.storage import Folder
from supplyplan.streaming.ledger import stream_shipment_tracking, stream_shortage_alerts
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    run_reference_sql,
    rows,
    run_concurrently,
)
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    to_records,
    build_week_cells,
    write_tables,
)
from tests.support.workbooks import build_inbox_workbook

ONE_FILE_PER_BATCH_SETTINGS = Settings(streams=StreamSettings(batch_bytes=1))

SOURCE_TABLE_BY_JOB = {
    "stream_group_totals": "dispo_export",
    "stream_purchase_orders": "po_lines",
    "stream_ledger_quality": "ledger_edits",
    "stream_shipment_tracking": "ledger_edits",
    "stream_shortage_alerts": "ledger_edits",
    "stream_workbook_intake": "workbook_inbox",
}

# A failure is injected into each stream right after it publishes this edition of its second micro-batch.
CRASH_POINTS = (
    "totals/v0000000001-changes",
    "sent/batch00000001",
    "invalid_edits/batch00000001",
    "milestones/v0000000001-changes",
    "ledger/v0000000002-changes",
    "register/v0000000001-changes",
)


def inbox() -> list[dict]:
    valid = build_inbox_workbook("groups", [])
    files = [
        (1, valid, 5),
        (1, valid, 5),
        (1, valid, 2),
        (1, b"", 9),
        (2, b"", 1),
        (1, valid, 4),
    ]
    inbox_rows = (
        (
            file_id,
            desk_id,
            "groups",
            content,
            DEFAULT_TIMESTAMP + timedelta(hours=hours),
        )
        for file_id, (desk_id, content, hours) in enumerate(files)
    )
    return to_records("file_id desk_id folder file_bytes received_at", *inbox_rows)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Return each stream's output directory and result after two batches, a crash, a replay and a third batch."""
    root = tmp_path_factory.mktemp("streams")
    original_add = Editions.add

    @contextmanager
    def add_with_crash(store, label):
        with original_add(store, label) as draft:
            yield draft
        if f"{store.folder}/{label}".endswith(CRASH_POINTS):
            raise RuntimeError("power cut")

    def run_with_restart(name: str):
        tables = {**generate_edge_case_tables(seed=1), "workbook_inbox": inbox()}
        source_rows = tables.pop(SOURCE_TABLE_BY_JOB[name])
        random.Random(0).shuffle(source_rows)
        data_dir = write_tables(root / name / "in", **tables)
        output_dir = root / name / "out"
        for batch in (source_rows[0::3], source_rows[1::3]):
            write_tables(data_dir, **{SOURCE_TABLE_BY_JOB[name]: batch})
        with pytest.raises(StreamingQueryException, match="power cut"):
            jobs()[name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS)
        write_tables(data_dir, **{SOURCE_TABLE_BY_JOB[name]: source_rows[2::3]})
        return output_dir, jobs()[name](
            spark, data_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Editions, "add", add_with_crash)
        return run_concurrently(run_with_restart, SOURCE_TABLE_BY_JOB)


@pytest.mark.parametrize(
    "name", [name for name in SOURCE_TABLE_BY_JOB if name != "stream_workbook_intake"]
)
def test_result_is_independent_of_batching_and_crashes(streamed, awkward_dir, name):
    assert_matches_reference_sql(streamed[name].result()[1], name, awkward_dir)


def test_workbook_intake_keeps_latest_valid_file_and_quarantines_invalid_files(
    spark, streamed
):
    output_dir, register_df = streamed["stream_workbook_intake"].result()
    assert rows(register_df) == [
        (1, "groups", 5, 1, 1, datetime(2024, 10, 14, 13)),
        (2, "groups", 1, 1, None, None),
    ]
    assert rows(
        BatchTables(Folder(spark, f"{output_dir}/workbook_intake/quarantine")).read(),
        "file_id",
    ) == [(3,), (4,)]


def test_unparseable_cells_are_quarantined_exactly_once(spark, streamed, awkward_dir):
    output_dir, _ = streamed["stream_group_totals"].result()
    quarantine_df = BatchTables(
        Folder(spark, f"{output_dir}/group_totals/quarantine")
    ).read()
    assert rows(quarantine_df.select("batch_no").distinct()) == [(0,), (1,), (2,)]
    assert_matches_reference_sql(
        quarantine_df.drop("batch_no"), "dispo_rejects", awkward_dir
    )


def test_invalid_edits_are_recorded_exactly_once(spark, streamed):
    output_dir, counts_df = streamed["stream_ledger_quality"].result()
    edit_ids = rows(
        BatchTables(Folder(spark, f"{output_dir}/ledger_quality/invalid_edits")).read(),
        "edit_id",
    )
    assert (
        0
        < len(edit_ids)
        == len(set(edit_ids))
        == sum(count for (count,) in rows(counts_df, "invalid_edits"))
    )


def test_orders_are_written_exactly_once(streamed, awkward_dir):
    output_dir, _ = streamed["stream_purchase_orders"].result()
    order_count = sum(
        file.read_bytes().count(b'\n"C100",')
        for file in Path(output_dir).rglob("PO_*.csv")
    )
    assert (
        order_count == run_reference_sql("stream_purchase_orders", awkward_dir).num_rows
    )


def test_emits_alert_when_shortage_flag_changes(spark, tmp_path):
    shipment = {
        "line_id": 1,
        "group_id": "G1",
        "etd": DEFAULT_SETTINGS.monday,
        "qty": 10,
    }
    data_dir = write_tables(
        tmp_path / "in",
        dispo_export=to_records(
            "codenumber figure cells", ("N1", "NetForecast", build_week_cells(5))
        ),
        group_master=to_records("group_id codenumber", ("G1", "N1"), ("G2", "N1")),
        shipment_ledger=[shipment],
    )
    group_update = {**shipment, "edit_id": 5, "group_id": "G2"}
    stale_delete = {**shipment, "edit_id": 4, "is_deleted": True}
    for batch in ([group_update], [stale_delete, group_update]):
        status_df = stream_shortage_alerts(
            spark, write_tables(data_dir, ledger_edits=batch), tmp_path
        )

    assert rows(status_df, "group_id is_short was_short") == [
        ("G1", True, False),
        ("G2", False, True),
    ]
    alerts_df = BatchTables(
        Folder(spark, f"{tmp_path}/shortage_alerts_CW42_2024/alerts")
    ).read()
    assert rows(alerts_df, "batch_no group_id is_short") == [
        (0, "G1", True),
        (0, "G2", False),
    ]


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    for line_id in (1, 2):
        existing_files = set(tmp_path.glob("in/*/*"))
        write_tables(
            tmp_path / "in",
            ledger_edits=[
                {"edit_id": line_id, "line_id": line_id, "status": "Shipped"}
            ],
        )
        if existing_files:
            os.utime(*set(tmp_path.glob("in/*/*")) - existing_files, (10**9, 10**9))
        tracking_df = stream_shipment_tracking(spark, tmp_path / "in", tmp_path)
    assert rows(tracking_df, "line_id") == [(1,), (2,)]


def test_polling_stream_starts_on_empty_directory_and_ingests_new_files(
    spark, tmp_path
):
    (tmp_path / "ledger_edits.parquet").mkdir()
    write_tables(
        tmp_path / "outside", ledger_edits=[{"line_id": 1, "status": "Shipped"}]
    )
    polling_settings = Settings(streams=StreamSettings(poll_seconds=1))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_shipment_tracking,
            spark,
            tmp_path,
            tmp_path / "out",
            polling_settings,
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            (new_file,) = tmp_path.glob("outside/*/*")
            new_file.rename(tmp_path / "ledger_edits.parquet" / new_file.name)
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert rows(future.result(), "line_id") == [(1,)]


def test_reads_exports_partitioned_by_date(spark, awkward_dir, tmp_path):
    exports_df = spark.read.parquet(f"{awkward_dir}/dispo_export.parquet")
    exports_df.write.partitionBy("export_date").parquet(
        f"{tmp_path}/dispo_export.parquet"
    )
    write_tables(
        tmp_path, group_master=generate_edge_case_tables(seed=1)["group_master"]
    )
    for name in ("stream_group_totals", "scheduled_receipts"):
        assert_matches_reference_sql(jobs()[name](spark, tmp_path), name, awkward_dir)
