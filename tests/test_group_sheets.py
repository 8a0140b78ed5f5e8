"""Tests for published group sheets against hand-computed expected values."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size, spark_partition_id

from supplyplan import cli
from supplyplan.operators import sheets
from supplyplan.plans.overview import open_group_sheet, published_group_sheets
from supplyplan.plans.sheets import planner_sheets, published_bom_sheet
from supplyplan.schemas import LEDGER_LINE_SCHEMA, InputError
from tests.support.compare import rows
from tests.support.tables import to_records, build_week_cells, write_tables

OVERVIEW = "Report_groups_overview_16102024_2000"
SHEETS = "Planner_sheets_16102024_2000"
G1_SHEET = [
    ("soi_status", "soi", "Active/N2", "EOL/N1"),
    ("Active", "S2", 3, 0),
    ("New", "S1", 0, 2.5),
]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Publish both reports and return the output root and results. Corrupt the inputs so they cannot be reread."""
    root = tmp_path_factory.mktemp("sheets")
    data_dir = write_tables(
        root / "in",
        group_master=to_records(
            "group_id component component_status codenumber soi_status soi usage_qty",
            ("G1", "C1", "EOL", "N1", "New", "S1", 2),
            ("G1", "C1", "EOL", "N1", "New", "S1", 0.5),
            ("G1", "C1", "Active", "N2", "Active", "S2", 3),
            ("G2", "C2", "Active", "n3", "Active", "S1", 1),
            ("G2", "C2", "Active", "N3", "Active", "S1", 4),
        ),
        dispo_export=to_records(
            "codenumber figure cells",
            ("N1", "Stock", build_week_cells(10) + build_week_cells(5)),
            ("N2", "NetForecast", build_week_cells("n/a", 7)),
            ("N9", "Stock", [("W1.2025", "1")]),
        ),
        shipment_ledger=to_records(
            "group_id component supplier qty",
            ("G1", "C1", "Acme", 8),
            ("G1", None, None, None),
        ),
        soi_forecast=[],
    )
    results = published_group_sheets(spark, data_dir, root), planner_sheets(
        spark, data_dir, root
    )
    for file in Path(data_dir).glob("*/*"):
        file.write_bytes(b"spoilt for the test")
    return root, *results


def collect_with_header(df) -> list[tuple]:
    return [tuple(df.columns), *df.collect()]


def test_open_group_sheet_needs_only_the_overview_path(spark, output):
    sheet = open_group_sheet(spark, output[0] / OVERVIEW, "G1")
    assert collect_with_header(sheet.bom) == G1_SHEET
    assert [row[4:] for row in collect_with_header(sheet.figures)] == [
        ("codenumber", "figure", "W42.2024", "W43.2024", "W1.2025"),
        ("N2", "NetForecast", 0, 7, 0),
        ("N1", "Stock", 15, 0, 0),
    ]
    assert sheet.supply.columns == [
        "line_id",
        "codenumber",
        *list(LEDGER_LINE_SCHEMA)[1:],
    ]
    assert [row[:2] for row in sheet.supply.collect()] == [
        (1, "N1"),
        (1, "N2"),
        (2, None),
    ]


def test_all_cells_come_from_the_published_tables(output):
    assert rows(
        output[1]
        .where("group_id = 'G1' AND column_no = 1")
        .drop("group_id", "column_no")
    ) == [
        ("bom", 1, "S2", "Active", None, "Active/N2", 3),
        ("bom", 2, "S1", "New", None, "Active/N2", 0),
        ("figures", 1, "N2", "NetForecast", 2, "W42.2024", 0),
        ("figures", 2, "N1", "Stock", 1, "W42.2024", 15),
        ("supply", 1, "N1", "Acme", 1, "QTY", 8),
        ("supply", 2, "N2", "Acme", 1, "QTY", 8),
        ("supply", 3, None, None, 2, "QTY", None),
    ]


def test_cli_prints_block_rows_only_for_known_group(spark, output, capsys):
    for group_id, expected in (("G1", True), ("G9", False)):
        assert (
            cli.main(
                [
                    "group_sheet_block",
                    f"{output[0]}/{OVERVIEW}",
                    "--group-id",
                    group_id,
                    "--block=supply",
                ]
            )
            == 0
        )
        assert ("Acme" in capsys.readouterr().out) == expected


def test_planner_sheets_have_group_specific_columns(spark, output):
    root, _, profile_df = output
    assert (
        collect_with_header(published_bom_sheet(spark, root / SHEETS, "G1")) == G1_SHEET
    )
    assert published_bom_sheet(spark, root / SHEETS, "G2").columns[2:] == [
        "Active/N3",
        "Active/n3 (2)",
    ]
    assert rows(profile_df.where("sheet_name = 'BOM'").drop("sheet_name")) == [
        ("G1", 1, "Active/N2", 2, 1, 3),
        ("G1", 2, "EOL/N1", 2, 1, 2.5),
        ("G2", 1, "Active/N3", 1, 1, 4),
        ("G2", 2, "Active/n3", 1, 1, 1),
    ]


def test_sheet_over_column_limit_raises_instead_of_truncating(
    spark, output, monkeypatch
):
    monkeypatch.setattr(sheets, "WIDEST_SHEET", 1)
    with pytest.raises(InputError, match="'G1' has over 1 materials"):
        published_bom_sheet(spark, output[0] / SHEETS, "G1")


def test_large_sheet_is_densified_in_parallel_after_last_shuffle(spark, capsys):
    key_exprs = [
        "'G1' AS group_id",
        "'A' AS soi_status",
        "'A' AS component_status",
        "'S' || id AS soi",
    ]
    diagonal_df = spark.range(10, 40, 1, 1).selectExpr(
        *key_exprs, "'N' || id AS codenumber", "1D * id AS usage_qty"
    )
    row_chunks_df, headings_df = sheets.build_bom_sheets(diagonal_df, tile=7)
    row_chunks_df.explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange"
    )
    assert "transform(" in post_shuffle_plan and "transform(" not in pre_shuffle_plan

    row_chunks_df = row_chunks_df.withColumn("task", spark_partition_id()).checkpoint()
    assert row_chunks_df.agg(count_distinct("task"), F.max(size("usages"))).first() == (
        3,
        7,
    )
    sheet = [
        row[2:]
        for row in sheets.get_bom_sheet(row_chunks_df, headings_df, "G1").collect()
    ]
    assert sheet == [
        tuple(row * (row == column) for column in range(10, 40))
        for row in range(10, 40)
    ]
    profile_df = sheets.profile_bom_sheets(row_chunks_df, headings_df, "BOM")
    assert rows(profile_df, "column_no heading column_total") == [
        (n - 9, f"A/N{n}", n) for n in range(10, 40)
    ]
