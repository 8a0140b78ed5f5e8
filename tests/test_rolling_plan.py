"""Tests for the rolling plan, which is aggregated in multi-week blocks and stored as one row per week."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from supplyplan.plans.exports import dispo_plan_upsert
from supplyplan.settings import DEFAULT_SETTINGS
from tests.support.compare import assert_matches_reference_sql
from tests.support.stages import recorded_stages
from tests.support.tables import to_records, build_week_cells, write_tables

COLUMNS = "export_date codenumber figure cells"
MONDAY = DEFAULT_SETTINGS.monday
LAST_MONDAY = DEFAULT_SETTINGS.monday - timedelta(weeks=1)


def test_load_avoids_shuffling_exploded_cells_and_preserves_bucket_order(
    spark, tmp_path
):
    export_rows = [
        (day, f"N{material}", "Stock", build_week_cells(*range(26), first=day))
        for day in (LAST_MONDAY, MONDAY)
        for material in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        dispo_export=to_records(COLUMNS, *export_rows, *export_rows[:1] * 300),
    )
    with recorded_stages(spark) as stages:
        plan = dispo_plan_upsert(spark, data_dir, tmp_path / "out")

    assert max(stage.shuffleWriteRecords() for stage in stages) == len(export_rows)
    assert_matches_reference_sql(plan, "dispo_plan_upsert", data_dir)
    buckets_per_file = [
        pq.read_table(path)["_bucket"].to_pylist()
        for path in tmp_path.glob("out/plan/*/*.parquet")
    ]
    assert sum(map(len, buckets_per_file)) == 50 * 27 and all(
        buckets == sorted(buckets) for buckets in buckets_per_file
    )


@pytest.mark.parametrize("exports_per_load", [1, 8])
def test_upsert_handles_arbitrary_week_ranges_and_duplicate_weeks(
    spark, tmp_path, exports_per_load
):
    export = to_records(
        COLUMNS,
        (
            MONDAY - timedelta(days=5),
            "N1",
            "Stock",
            build_week_cells(*range(90), first=MONDAY - timedelta(weeks=40)),
        ),
        (
            MONDAY,
            "N1",
            "Stock",
            build_week_cells(0, "n/a", None, 4) * 2
            + build_week_cells(7, first=date(1969, 12, 22)),
        ),
        (MONDAY, "N2", "Stock", build_week_cells("n/a")),
    )
    data_dir = write_tables(tmp_path / "in", dispo_export=export)
    plan = dispo_plan_upsert(spark, data_dir, tmp_path / "out", exports_per_load)
    assert_matches_reference_sql(plan, "dispo_plan_upsert", data_dir)
