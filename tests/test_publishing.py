"""Tests that reports are published atomically and rebuilt if and only if their input files change."""

import os
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from supplyplan.editions import Editions
from supplyplan.plans.forecasts import dos_groups
from supplyplan.plans.inputs import Inputs
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS
from supplyplan.sinks.reports import (
    open_report,
    publish,
    publish_tables,
    get_previous_edition,
)
from supplyplan.sources.files import compute_revision
from supplyplan.sources.workbooks import get_inbox_revision
from supplyplan.storage import Folder
from tests.support.compare import rows
from tests.support.tables import (
    create_arrow_table,
    build_month_cells,
    to_records,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return Folder(spark, tmp_path / "Report")


def publish_test_report(report: Folder, num_rows: int) -> Folder:
    """Publish a report with two tables of `num_rows` rows each."""
    df = report.spark.range(num_rows, numPartitions=1)
    return publish(
        report,
        lambda draft: [draft.write_table(name, df) for name in "AB"],
        f"size {num_rows}",
    )


def sizes(report: Folder) -> list[int]:
    edition = open_report(report.spark, report.path)
    return [pq.read_table((edition / name).path).num_rows for name in "AB"]


def test_rebuild_is_atomic_for_readers(report, monkeypatch):
    old_df = publish_test_report(report, 1).read_table("A")
    observed_counts = []

    def record_row_counts(method):
        def wrapper(*args):
            observed_counts.append(sizes(report))
            method(*args)
            observed_counts.append(sizes(report))

        return wrapper

    monkeypatch.delattr(Folder, "move_to")
    for method_name in ("write_table", "write_text"):
        monkeypatch.setattr(
            Folder, method_name, record_row_counts(getattr(Folder, method_name))
        )
    publish_test_report(report, 2)
    assert [
        (counts, len(list(group))) for counts, group in groupby(observed_counts)
    ] == [([1, 1], 7), ([2, 2], 1)]
    assert old_df.count() == 1


def test_rebuild_without_commit_marker_is_ignored_and_can_be_retried(
    report, monkeypatch
):
    first_edition = publish_test_report(report, 1)
    write_text = Folder.write_text

    def fail_on_marker_write(folder, name, text):
        if folder.name == "_published":
            raise OSError("power cut")
        write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "write_text", fail_on_marker_write)
        publish_test_report(report, 2)
    assert (
        len(report.children()) == 2
        and sizes(report) == [1, 1]
        and get_previous_edition(first_edition) is None
    )

    second_edition = publish_test_report(report, 2)
    assert [sizes(get_previous_edition(second_edition)), sizes(report)] == [
        [1, 1],
        [2, 2],
    ]
    assert publish_test_report(report, 2).path == second_edition.path


def test_failed_write_leaves_no_partial_edition(spark, report):
    tables = {
        "Good": spark.range(3),
        "Bad": spark.range(3).selectExpr("int(raise_error('disk full')) AS x"),
    }
    with pytest.raises(Exception, match="disk full"):
        publish_tables(report, lambda: tables, "first")
    assert list(Path(report.path).iterdir()) == []
    with pytest.raises(InputError, match="no report is published"):
        open_report(spark, report.path)


def test_concurrent_publish_of_same_edition_fails_on_second_commit(report):
    with pytest.raises(FileExistsError, match="another run"), Editions(report).add(
        "000001"
    ) as draft:
        draft.write_text("half", "")
        committed_edition = publish_test_report(report, 1)
    assert report.children() == [committed_edition.name] and sizes(report) == [1, 1]


def test_resumed_run_returns_original_edition_despite_concurrent_publish(
    report, monkeypatch
):
    original_edition = publish_test_report(report, 1)
    read_text = Folder.read_text

    def read_with_concurrent_publish(folder, name):
        monkeypatch.undo()
        publish_test_report(report, 2)
        return read_text(folder, name)

    monkeypatch.setattr(Folder, "read_text", read_with_concurrent_publish)
    assert publish_test_report(report, 1).path == original_edition.path and sizes(
        report
    ) == [2, 2]


def test_rebuild_logs_only_changed_inputs(report, caplog):
    with caplog.at_level("INFO", "supplyplan"):
        for forecast_revision in ("1 file", "2 files"):
            publish(
                report,
                lambda draft: None,
                f"master: 1 file\nforecast: {forecast_revision}",
            )
    assert [line for line in caplog.messages if "remaking" in line] == [
        f"remaking {report} for forecast: 2 files"
    ]


def test_replacing_partition_file_with_same_size_file_triggers_rebuild(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", group_master=to_records("soi group_id", ("S1", "G1"))
    )
    file = tmp_path / "in/soi_forecast.parquet/part=1/a.parquet"
    file_sizes = set()
    file.parent.mkdir(parents=True)
    for units in (4.0, 8.0):
        forecast = create_arrow_table(
            "soi_forecast",
            [
                {
                    "soi": "S1",
                    "cells": build_month_cells(DEFAULT_SETTINGS.month, units, units),
                }
            ],
        )
        pq.write_table(forecast, file, compression="none")
        file_sizes.add(file.stat().st_size)
        for _ in range(2):
            assert rows(dos_groups(spark, data_dir, tmp_path)) == [("G1", units)]
    assert (
        len(file_sizes) == 1
        and len(
            Editions(Folder(spark, tmp_path / "Report_DoS_16102024_2000")).published()
        )
        == 2
    )


def test_revision_tracks_path_size_and_mtime_and_ignores_hidden_files(spark, tmp_path):
    def write_and_get_revisions(
        name: str, content: bytes, mtime: int
    ) -> tuple[str, str]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
        return compute_revision(Folder(spark, tmp_path)), get_inbox_revision(
            spark, tmp_path
        )

    revisions = [
        write_and_get_revisions("7/grid/a.xlsx", b"1", 100),
        write_and_get_revisions("7/grid/a.xlsx", b"1", 99),
        write_and_get_revisions("7/grid/a.xlsx", b"12", 99),
    ]
    (tmp_path / "7").rename(tmp_path / "8")
    revisions.append(write_and_get_revisions("8/grid/a.xlsx", b"12", 99))
    assert [len(set(history)) for history in zip(*revisions)] == [4, 4]
    assert write_and_get_revisions("8/grid/_lock.xlsx", b"1", 5) == revisions[-1]
    assert write_and_get_revisions("8/grid/empty.xlsx", b"", 5)[1] != revisions[-1][1]


def test_file_arriving_mid_run_is_not_marked_as_ingested(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, vendor_codes=[]))
    initial_revision = inputs.origin("vendor_codes")
    write_tables(tmp_path, vendor_codes=[])
    assert (
        inputs.origin("vendor_codes")
        == initial_revision
        != Inputs(spark, tmp_path).origin("vendor_codes")
    )
