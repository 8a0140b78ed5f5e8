"""Tests that cleaned cells are written partitioned by export date without a sort, regardless of session config."""

from datetime import timedelta

import pytest

from supplyplan.plans.exports import dispo_clean
from supplyplan.settings import DEFAULT_SETTINGS
from tests.support.compare import assert_matches_reference_sql
from tests.support.stages import recorded_stages
from tests.support.tables import to_records, build_week_cells, write_tables

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_weekly_exports(folder, num_exports: int) -> str:
    mondays = (
        DEFAULT_SETTINGS.monday - timedelta(weeks=i % num_exports)
        for i in range(2 * num_exports)
    )
    records = to_records(
        "export_date codenumber cells",
        *((day, "N1", build_week_cells(1, "n/a", 3)) for day in mondays)
    )
    return write_tables(folder, dispo_export=records)


@pytest.mark.parametrize("writers", [None, "4"])
def test_interleaved_exports_are_written_without_a_sort(spark, tmp_path, writers):
    session = spark.newSession()
    data_dir = write_weekly_exports(tmp_path / "in", 6)
    if writers:
        session.conf.set(MAX_CONCURRENT_WRITERS_KEY, writers)
    with recorded_stages(session) as stages:
        clean_df = dispo_clean(session, data_dir, tmp_path / "out")

    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0, 0]
    assert len(list(tmp_path.glob("out/dispo/*/clean/export_date=*"))) == 6
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == writers
    assert_matches_reference_sql(clean_df, "dispo_clean", data_dir)


def test_no_cells_are_lost_when_exports_exceed_writer_limit(spark, tmp_path):
    data_dir = write_weekly_exports(tmp_path / "in", 70)
    assert_matches_reference_sql(
        dispo_clean(spark, data_dir, tmp_path / "out"), "dispo_clean", data_dir
    )
