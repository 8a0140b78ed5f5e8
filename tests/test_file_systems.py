"""Tests for reading workbooks and writing upload files on a file system accessible only through Hadoop."""

import os
import uuid
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import ArrowInvalid

from supplyplan.plans.orders import vendor_file_lines
from supplyplan.plans.workbooks import scan_first_sheet
from supplyplan.sinks.reports import open_report
from supplyplan.sinks.text_files import write_text_files
from supplyplan.storage import Folder
from tests.support.compare import assert_matches_reference_sql, published, rows
from tests.support.workbooks import build_workbook


@pytest.fixture
def remote(spark, tmp_path, monkeypatch):
    """Mount tmp_path at a ViewFs URI that Hadoop can resolve but PyArrow cannot."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "supplyplan.storage.FileSystem",
        Mock(**{"from_uri.side_effect": ArrowInvalid()}),
    )
    return f"viewfs://{mount_table}/data"


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Recursively read file contents keyed by relative path, skipping dotfiles such as Hadoop checksums."""
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("[!.]*")
        if file.is_file()
    }


def test_reads_workbooks_and_reports_empty_files_with_special_character_names(
    spark, tmp_path, remote
):
    workbook = build_workbook({"Tab": [["Name"], ["a"]]})
    for name, content in {
        "a+b 100%.xlsx": workbook,
        "Ü %20+#.XLSX": b"",
        "_hidden.xlsx": b"",
        "empty.txt": b"",
    }.items():
        file = tmp_path / "in 1" / "7" / "grid" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (10**9, 10**9))

    cells_df = scan_first_sheet(spark, f"{remote}/in 1", remote)

    assert rows(cells_df, "file_name heading text_value") == [
        ("a+b 100%.xlsx", "Name", "a")
    ]
    faulty_df = open_report(spark, f"{remote}/First_sheets_16102024_2000").read_table(
        "Faulty_files"
    )
    received_at = datetime(2001, 9, 9, 1, 46, 40)
    assert rows(faulty_df, "desk_id folder file_name received_at") == [
        (7, "grid", "Ü %20+#.XLSX", received_at)
    ]


def test_file_names_and_contents_are_preserved_with_multiple_files_per_task(
    spark, tmp_path, remote
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    lines = [
        (
            "hot, one.csv" if n % 2 else f"desk={n % 3}/{n % 5}.csv",
            -n,
            f' "é\n{n} ' * (n % 4),
        )
        for n in range(200)
    ]
    lines_df = session.createDataFrame(
        lines, "file string, place int, text string"
    ).coalesce(2)
    write_text_files(lines_df, Folder(session, f"{remote}/out 1"), "HEAD")
    write_text_files(lines_df.limit(0), Folder(session, f"{remote}/none"), "HEAD")

    expected = {}
    for file, _, text in sorted(lines):
        expected[file] = expected.get(file, b"HEAD\n") + f"{text}\n".encode()
    assert (
        read_folder_contents(tmp_path / "out 1") == expected
        and list((tmp_path / "none").iterdir()) == []
    )


def test_writes_upload_file_for_each_vendor(spark, awkward_dir, tmp_path, remote):
    assert_matches_reference_sql(
        vendor_file_lines(spark, awkward_dir, remote), "vendor_file_lines", awkward_dir
    )
    (report_dir,) = map(published, tmp_path.iterdir())
    assert sorted(zip(read_folder_contents(report_dir / "uploads"))) == rows(
        spark.read.parquet(f"{report_dir}/Files"), "file_name"
    )
