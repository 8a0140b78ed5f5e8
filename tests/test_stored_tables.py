"""Tests that incremental loads give the same result regardless of batch order, failures or reruns."""

from datetime import timedelta

import pytest

from supplyplan.editions import Editions
from supplyplan.plans.exports import (
    dispo_clean,
    dispo_plan_upsert,
    material_attribute_history,
)
from supplyplan.plans.ledger import ledger_apply_edits, ledger_refresh
from supplyplan.settings import DEFAULT_SETTINGS, Settings
from supplyplan.sinks.versioned import ExportTables, KeyedTable
from supplyplan.storage import Folder
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_tables_equal,
    published,
    rows,
)
from tests.support.tables import to_records, build_week_cells, write_tables

MONDAY = DEFAULT_SETTINGS.monday
LAST_MONDAY = DEFAULT_SETTINGS.monday - timedelta(weeks=1)


def create_amounts_dataframe(spark, values: str):
    return spark.sql(
        f"SELECT string(key) AS key, bigint(amount) AS amount FROM VALUES {values} AS (key, amount)"
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        Folder(spark, tmp_path),
        {"key": "string", "amount": "bigint"},
        ["key"],
        max_changes=2,
    )


def test_changes_accumulate_and_compaction_preserves_history(spark, table):
    assert rows(table.read()) == []
    for version in range(5):
        table.add(
            create_amounts_dataframe(
                spark, f"(NULL, 1), ('k{version % 3}', 2), ('k{version % 3}', 3)"
            ),
            version,
        )

    assert rows(table.read()) == [(None, 5), ("k0", 10), ("k1", 10), ("k2", 5)]
    assert rows(table.read(before=3)) == [(None, 3), ("k0", 5), ("k1", 5), ("k2", 5)]
    assert [name.endswith("full") for name in Editions(table.folder).published()] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_version_writes_are_atomic_and_idempotent(spark, table):
    table.add(create_amounts_dataframe(spark, "('a', 1)"), 0)
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(
            spark.range(2).selectExpr(
                "'a' AS key", "bigint(raise_error('executor lost')) AS amount"
            ),
            1,
        )
    table.add(create_amounts_dataframe(spark, "('a', 1)"), 0)
    assert rows(table.read()) == [("a", 1)] and table.next_version() == 1


def test_reloading_export_overwrites_only_its_cells_and_rejects(spark, tmp_path):
    columns = "export_date codenumber cells"
    initial_rows = to_records(
        columns,
        (LAST_MONDAY, "N1", build_week_cells(1, "n/a")),
        (MONDAY, "N1", build_week_cells(2, "n/a")),
    )
    dispo_clean(
        spark, write_tables(tmp_path / "first", dispo_export=initial_rows), tmp_path
    )
    corrected_rows = to_records(columns, (MONDAY, "N1", build_week_cells(3, 4)))
    clean_df = dispo_clean(
        spark, write_tables(tmp_path / "second", dispo_export=corrected_rows), tmp_path
    )

    assert rows(clean_df, "export_date qty") == [
        (LAST_MONDAY, 1),
        (MONDAY, 3),
        (MONDAY, 4),
    ]
    rejects_df = ExportTables(Folder(spark, tmp_path / "dispo")).read("rejects")
    assert rows(rejects_df, "export_date val reason") == [
        (LAST_MONDAY, "n/a", "bad_quantity")
    ]


@pytest.mark.parametrize("job", [dispo_plan_upsert, material_attribute_history])
def test_load_handles_out_of_order_exports_late_rows_and_reruns(
    spark, awkward_dir, tmp_path, job
):
    exports = generate_edge_case_tables(seed=1)["dispo_export"]
    initial_rows = [row for row in exports[:250] if row["export_date"] != LAST_MONDAY]
    job(
        spark,
        write_tables(tmp_path / "early", dispo_export=initial_rows),
        tmp_path / "out",
        exports_per_load=2,
    )
    job(spark, awkward_dir, tmp_path / "out")
    files_before_rerun = set(tmp_path.rglob("*"))

    assert_matches_reference_sql(
        job(spark, awkward_dir, tmp_path / "out"), job.__name__, awkward_dir
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_ledger_edits_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    edits = sorted(
        tables["ledger_edits"], key=lambda edit: edit["edited_at"], reverse=True
    )
    for batch_id, batch in enumerate([edits[:70], edits[60:], edits[-30:]]):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            shipment_ledger=tables["shipment_ledger"],
            ledger_edits=batch,
        )
        ledger = ledger_apply_edits(spark, data_dir, tmp_path)
    assert_matches_reference_sql(ledger, "ledger_apply_edits", awkward_dir)


def test_ledger_refresh_keeps_previous_week_snapshot_readable(
    spark, awkward_dir, tmp_path
):
    last_week_settings = Settings(run_at=DEFAULT_SETTINGS.run_at - timedelta(weeks=1))
    previous_ledger = ledger_refresh(
        spark, awkward_dir, tmp_path, last_week_settings
    ).toArrow()
    assert_matches_reference_sql(
        ledger_refresh(spark, awkward_dir, tmp_path), "ledger_refresh", awkward_dir
    )
    snapshot_dir = published(tmp_path / "Components_supply_CW41_2024")
    assert_tables_equal(
        spark.read.parquet(f"{snapshot_dir}/Ledger").toArrow(), previous_ledger
    )


def test_edits_are_applied_to_latest_ledger_snapshot(spark, tmp_path):
    edits = to_records("line_id qty", (2, 8.0))
    for name, lines in (("old", [(1, 1.0)]), ("new", [(1, 5.0), (2, 7.0)])):
        data_dir = write_tables(
            tmp_path / name,
            shipment_ledger=to_records("line_id qty", *lines),
            ledger_edits=edits,
        )
        ledger = ledger_apply_edits(spark, data_dir, tmp_path / "out")
    assert rows(ledger, "line_id qty") == [(1, 5.0), (2, 8.0)]


def test_redelivered_export_retracts_removed_cells(spark, tmp_path):
    last_week_row = (LAST_MONDAY, "N2", "Stock", build_week_cells(1))
    initial_rows = [
        last_week_row,
        (MONDAY, "TYPO", "Stock", build_week_cells(2)),
        (MONDAY, "N2", "Stock", build_week_cells(3)),
    ]
    for name, batch in (
        ("first", initial_rows),
        ("second", [last_week_row, (MONDAY, "N1", "Stock", build_week_cells(2))]),
    ):
        export = to_records("export_date codenumber figure cells", *batch)
        plan = dispo_plan_upsert(
            spark, write_tables(tmp_path / name, dispo_export=export), tmp_path / "out"
        )
    assert rows(plan, "codenumber qty export_date versions") == [
        ("N1", 2, MONDAY, 1),
        ("N2", 1, LAST_MONDAY, 1),
    ]


def test_export_corrected_in_place_is_reloaded(spark, tmp_path):
    for codenumber in ("TYPO", "N1"):
        export = to_records(
            "codenumber figure cells", (codenumber, "Stock", build_week_cells(2))
        )
        plan = dispo_plan_upsert(
            spark,
            write_tables(tmp_path / codenumber, dispo_export=export),
            tmp_path / "out",
        )
    assert rows(plan, "codenumber") == [("N1",)]


def test_small_changes_avoid_full_table_scan_and_rewrite(split_spark, tmp_path):
    session = split_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        Folder(session, tmp_path),
        {"key": "string", "amount": "bigint"},
        ["key"],
        max_changes=2,
    )
    table.replace(
        session.range(400_000, numPartitions=2).selectExpr(
            "'k' || id AS key", "id AS amount"
        ),
        0,
    )
    for version in range(1, 7):
        table.add(create_amounts_dataframe(session, f"('k{version % 3}', 10)"), version)

    matched_df = table.matching(
        create_amounts_dataframe(session, "('k1', 0), ('k99999', 0)")
    )
    assert rows(matched_df) == [("k1", 21), ("k99999", 99999)]
    leaf_nodes = session._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    )
    scans = [node for node in leaf_nodes if node.nodeName().startswith("Scan parquet")]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 40_000
    )
    edition_types = [
        name.partition("-")[2] for name in Editions(table.folder).published()
    ]
    assert edition_types == [
        "full",
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
    ]
    assert rows(
        table.matching(create_amounts_dataframe(session, "('k1', 0)"), before=4)
    ) == [("k1", 11)]
