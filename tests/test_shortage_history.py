"""Tests that the shortage history keeps one row per export and group until running balances are computed."""

from datetime import timedelta

from supplyplan.plans.shortages import shortage_backfill
from supplyplan.settings import DEFAULT_SETTINGS
from tests.support.compare import assert_matches_reference_sql
from tests.support.stages import recorded_stages
from tests.support.tables import to_records, build_week_cells, write_tables


def test_backfill_distributes_groups_without_shuffling_exploded_weeks(spark, tmp_path):
    export_dates = [
        DEFAULT_SETTINGS.monday + timedelta(days=offset) for offset in (0, 7, 16)
    ]
    groups = range(40)
    export = [
        (day, f"N{n}", figure, build_week_cells(*[qty] * 26))
        for day in export_dates
        for n in groups
        for figure, qty in (
            ("Stock", 3 * n + day.day),
            ("NetForecast", 4),
            ("CustOrders RDD", 1),
            ("Supply LP", 9),
        )
    ]
    ledger = [
        (f"G{n}", DEFAULT_SETTINGS.monday + timedelta(days=5 * n - 10), 12.5)
        for n in groups
    ]
    data_dir = write_tables(
        tmp_path / "in",
        dispo_export=to_records("export_date codenumber figure cells", *export),
        group_master=to_records(
            "group_id codenumber", *((f"G{n}", f"N{n}") for n in groups)
        ),
        shipment_ledger=to_records("group_id etd qty", *ledger),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    with recorded_stages(session) as stages:
        history = shortage_backfill(session, data_dir, tmp_path / "out")

    # The group list, key figures and supply each contribute at most one row per export and group.
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 3 * len(
        export_dates
    ) * len(groups)
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [8]
    assert_matches_reference_sql(history, "shortage_backfill", data_dir)
