"""Tests that empty inputs produce empty results, except for jobs that must fail on a missing period."""

import pytest

from supplyplan.catalog import jobs
from supplyplan.schemas import TABLE_SCHEMAS
from tests.support.compare import run_concurrently
from tests.support.tables import write_tables

JOBS_REQUIRING_PERIOD = {
    "supply_ledger",
    "ledger_refresh",
    "forecast_check",
    "weekly_planning_run",
}
JOBS_REQUIRING_ARGUMENT = {
    "land_desk",
    "group_bom_sheet",
    "published_bom_sheet",
    "group_sheet_block",
    "remake_reports",
}
JOB_NAMES = [
    name
    for name in jobs()
    if name not in {*JOBS_REQUIRING_PERIOD, *JOBS_REQUIRING_ARGUMENT, "planner_sheets"}
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )
    return run_concurrently(
        lambda name: jobs()[name](spark, data_dir).collect(), JOB_NAMES
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_returns_no_rows(results, name):
    assert results[name].result() == []


def test_empty_sheets_have_only_week_columns(spark, tmp_path):
    profile = jobs()["planner_sheets"](
        spark, write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    ).collect()
    assert [(row.sheet_name, row.row_count, row.column_total) for row in profile] == [
        ("Groups_balances", 0, 0)
    ] * 26
