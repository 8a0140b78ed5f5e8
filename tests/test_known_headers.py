"""Tests that cached headers give the same validation results as a fresh run, without decoding unchanged workbooks."""

import os
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from supplyplan.editions import Editions
from supplyplan.settings import DEFAULT_SETTINGS
from supplyplan.sources.intake import validate_files
from supplyplan.sources.known_headers import load_headers_cached, filter_listed_files
from supplyplan.sources.workbooks import read_inbox
from supplyplan.storage import Folder
from tests.support.tables import create_arrow_table
from tests.support.workbooks import build_inbox_workbook

MASTER_WORKBOOK = build_inbox_workbook("groups", [])
GRID_WORKBOOK = build_inbox_workbook("grid", [], periods=[DEFAULT_SETTINGS.monday])

# Synthetic corrupt file with the same size as the master workbook.
CORRUPT_WORKBOOK = b"x" * len(MASTER_WORKBOOK)


def write_inbox_file(inbox, name, content, hour):
    path = inbox / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (datetime(2024, 10, 14, hour).timestamp(),) * 2)


def get_file_verdicts(inbox, cache_dir, folders=("groups",), settings=DEFAULT_SETTINGS):
    headers = load_headers_cached(
        read_inbox(cache_dir.spark, str(inbox)), folders, cache_dir
    )
    return sorted(
        map(
            tuple,
            validate_files(headers, settings).select("file_name", "verdict").collect(),
        )
    )


def test_only_new_and_replaced_workbooks_are_decoded(spark, tmp_path):
    inbox = tmp_path / "inbox"
    cache_dir = Folder(spark, tmp_path / "store")
    for name in ("kept", "replaced", "withdrawn"):
        write_inbox_file(inbox, f"1/groups/{name}.xlsx", MASTER_WORKBOOK, 8)
    assert {verdict for _, verdict in get_file_verdicts(inbox, cache_dir)} == {"ok"}

    # Size and mtime are unchanged, so this file is reported as unreadable only if it is decoded again.
    write_inbox_file(inbox, "1/groups/kept.xlsx", CORRUPT_WORKBOOK, 8)
    write_inbox_file(inbox, "1/groups/replaced.xlsx", CORRUPT_WORKBOOK, 9)
    write_inbox_file(inbox, "2/groups/backdated.xlsx", MASTER_WORKBOOK, 7)
    write_inbox_file(inbox, "2/groups/empty.xlsx", b"", 9)
    (inbox / "1/groups/withdrawn.xlsx").unlink()
    assert get_file_verdicts(inbox, cache_dir) == [
        ("backdated.xlsx", "ok"),
        ("empty.xlsx", "unreadable"),
        ("kept.xlsx", "ok"),
        ("replaced.xlsx", "unreadable"),
    ]


def test_cache_is_shared_across_folders_and_weeks(spark, tmp_path):
    inbox = tmp_path / "inbox"
    cache_dir = Folder(spark, tmp_path / "store")
    write_inbox_file(inbox, "1/groups/master.xlsx", MASTER_WORKBOOK, 8)
    write_inbox_file(inbox, "1/grid/grid.xlsx", GRID_WORKBOOK, 8)
    assert get_file_verdicts(inbox, cache_dir, ["grid"]) == [("grid.xlsx", "ok")]
    assert get_file_verdicts(inbox, cache_dir, ["groups"]) == [("master.xlsx", "ok")]
    next_week_settings = replace(
        DEFAULT_SETTINGS, run_at=DEFAULT_SETTINGS.run_at + timedelta(weeks=1)
    )
    assert get_file_verdicts(inbox, cache_dir, ["grid"], next_week_settings) == [
        ("grid.xlsx", "missing_period")
    ]
    assert len(Editions(cache_dir).published()) == 2


def test_updated_inbox_table_row_is_decoded_again(spark, tmp_path):
    inbox = tmp_path
    cache_dir = Folder(spark, tmp_path / "store")
    for content, verdict in ((CORRUPT_WORKBOOK, "unreadable"), (MASTER_WORKBOOK, "ok")):
        table = create_arrow_table(
            "workbook_inbox",
            [{"folder": "groups", "file_name": "a.xlsx", "file_bytes": content}],
        )
        pq.write_table(table, inbox / "workbook_inbox.parquet")
        assert get_file_verdicts(inbox, cache_dir) == [("a.xlsx", verdict)]


def test_filter_listed_files_pushes_down_modification_time_filter(
    split_spark, tmp_path, capsys
):
    write_inbox_file(tmp_path, "1/groups/old.xlsx", MASTER_WORKBOOK, 8)
    write_inbox_file(tmp_path, "1/groups/new.xlsx", MASTER_WORKBOOK, 9)
    inbox_df = read_inbox(split_spark, str(tmp_path))
    filtered_df = filter_listed_files(
        inbox_df,
        inbox_df.where("file_name = 'new.xlsx'").select("file_id", "received_at"),
    )
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(modificationTime" in capsys.readouterr().out
    assert [row.file_name for row in filtered_df.collect()] == ["new.xlsx"]
