"""Tests for vendor purchase order upload files."""

import csv
import io
import random
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import pytest

from supplyplan.operators import orders
from supplyplan.plans.orders import (
    purchase_orders,
    vendor_file_lines,
    vendor_name_suggestions,
)
from supplyplan.schemas import InputError
from supplyplan.settings import DEFAULT_SETTINGS, OrderSettings, Settings
from supplyplan.sinks.vendor_files import (
    CSV_HEADER,
    build_file_index,
    read_vendor_files,
    write_vendor_files,
)
from supplyplan.storage import Folder
from tests.support.compare import assert_matches_reference_sql, published, rows
from tests.support.tables import create_dataframe, to_records, write_tables

SETTINGS = Settings(run_at=datetime(2024, 1, 10, 9, 5), orders=OrderSettings(*"abcdef"))


@pytest.fixture
def data_dir(tmp_path):
    lines = to_records(
        "requestor vendor pr_item reqd_date order_qty",
        ("REQ1", "Acme", "N1", date(2024, 2, 5), 40),
        ("REQ1", "Nobody", "N1", None, 1),
        ("REQ1", "Lapsed", "N1", None, 1),
    )
    codes = to_records(
        "vendor vendor_code",
        ("Acme", "111"),
        ("Acme", "4711"),
        ("Lapsed", "5"),
        ("Lapsed", None),
    )
    return write_tables(tmp_path / "in", po_lines=lines, vendor_codes=codes)


def upload_lines(spark, lines: list[dict]):
    codes = [{"vendor": line["vendor"], "vendor_code": "1"} for line in lines]
    enriched_df = orders.with_vendor_codes(
        create_dataframe(spark, "po_lines", lines),
        create_dataframe(spark, "vendor_codes", codes),
    )
    return orders.build_upload_lines(enriched_df, DEFAULT_SETTINGS.orders, "entered_at")


def parsed(content: bytes) -> list[list[str]]:
    return list(csv.reader(io.StringIO(content.decode(), newline="")))


def test_writes_vendor_files_idempotently_and_quarantines_lines_without_vendor_code(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        purchase_orders(spark, data_dir, tmp_path / "out 1", SETTINGS)

    report = published(tmp_path / "out 1" / "Purchase_orders_10012024_0905")
    expected_record = '"a","b","c","2024/01/10","REQ1","0004711","d","N1"," ","2024/02/05","40"," ","e","f"," "'
    assert {file.name: file.read_text() for file in (report / "uploads").iterdir()} == {
        "PO_Acme_10012024_0905.csv": f"{CSV_HEADER}\n{expected_record}\n"
    }
    assert rows(spark.read.parquet(f"{report}/Quarantine"), "row_id") == [(2,), (3,)]
    assert rows(spark.read.parquet(f"{report}/Vendors_without_code")) == [
        ("Lapsed", "no_code", 1),
        ("Nobody", "unknown_vendor", 1),
    ]


def test_strict_mode_reports_missing_vendor_codes_and_raises(spark, data_dir, tmp_path):
    strict_settings = replace(SETTINGS, orders=OrderSettings(strict=True))
    with pytest.raises(InputError, match="vendors have no code: 'Lapsed', 'Nobody'"):
        purchase_orders(spark, data_dir, tmp_path / "out", strict_settings)
    (output_path,) = (tmp_path / "out").iterdir()
    assert rows(spark.read.parquet(str(output_path)), "vendor") == [
        ("Lapsed",),
        ("Nobody",),
    ]


def test_vendor_names_map_to_unique_files_within_output_directory(spark, tmp_path):
    vendors = [
        "A/S",
        "A\\S",
        "A_S",
        "../../up",
        'say "hi"',
        "電" * 300,
        "電" * 301,
        "",
        "%20",
        " ",
        "*",
    ]
    lines = upload_lines(
        spark, [{"vendor": name, "requestor": name} for name in vendors]
    )
    write_vendor_files(lines, Folder(spark, tmp_path / "uploads"), "stamp")

    vendor_by_file = {
        file.name: parsed(file.read_bytes())[1][4] for file in tmp_path.rglob("*.csv")
    }
    assert vendor_by_file == dict(
        rows(build_file_index(lines, "stamp"), "file_name vendor_name")
    )
    assert len(list((tmp_path / "uploads").iterdir())) == len(vendors)


def test_vendor_spanning_partitions_gets_one_file_with_one_header(
    split_spark, tmp_path
):
    session = split_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_rows = [
        {"vendor": "Hot" if n else "Cold", "requestor": f'" "\n{n}', "order_qty": n}
        for n in range(90)
    ]
    lines = upload_lines(session, input_rows)
    folder = Folder(session, tmp_path / "uploads")
    write_vendor_files(lines, folder, "stamp")

    hot_vendor_file = tmp_path / "uploads" / "PO_Hot_stamp.csv"
    header, *records = parsed(hot_vendor_file.read_bytes())
    assert header[0] == "CCN" and [record[4] for record in records] == [
        row["requestor"] for row in input_rows[1:]
    ]
    assert (tmp_path / "uploads" / "PO_Cold_stamp.csv").is_file()

    loaded_df = read_vendor_files(folder, build_file_index(lines, "stamp")).where(
        "vendor_name = 'Hot'"
    )
    assert [
        parsed(text.encode())[0] for _, text in rows(loaded_df, "line_no line_text")
    ] == [header, *records]


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


def test_vendor_suggestions_match_brute_force_search(spark, tmp_path):
    names = [
        "".join(chars)
        for length in range(4)
        for chars in product("aAž\N{NO-BREAK SPACE}B", repeat=length)
    ]
    known_names = random.Random(6).sample(names, 12)
    order_lines, codes = (
        to_records("vendor", *zip([*vendors, None]))
        for vendors in (names * 2, known_names * 2)
    )
    normalized = {
        name: name.replace("a", "A").replace("\N{NO-BREAK SPACE}", "") for name in names
    }

    def get_expected_suggestion(name: str) -> tuple:
        for distance in (0, 1):
            matches = [
                other
                for other in known_names
                if edit_distance(normalized[name], normalized[other]) == distance
            ]
            if matches:
                return name, min(matches), distance, len(matches)
        return name, None, None, 0

    suggestions = vendor_name_suggestions(
        spark, write_tables(tmp_path, po_lines=order_lines, vendor_codes=codes)
    )
    assert rows(suggestions) == [
        get_expected_suggestion(name)
        for name in sorted(names)
        if name not in known_names
    ]


def test_upload_file_names_are_preserved_on_viewfs(split_spark, awkward_dir, tmp_path):
    split_spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.orders.link./out", tmp_path.as_uri()
    )
    lines = vendor_file_lines(split_spark, awkward_dir, "viewfs://orders/out")
    assert_matches_reference_sql(lines, "vendor_file_lines", awkward_dir)
    (report,) = map(published, tmp_path.iterdir())
    indexed_names = rows(split_spark.read.parquet(f"{report}/Files"), "file_name")
    assert (
        sorted(
            (file.name,) for file in (report / "uploads").iterdir() if file.is_file()
        )
        == indexed_names
    )
