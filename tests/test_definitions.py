"""Test that every job with reference SQL matches it on both sample and edge-case data."""

import re
from pathlib import Path

import pytest

from supplyplan import definitions
from supplyplan.catalog import jobs
from tests.support.compare import (
    assert_tables_equal,
    run_reference_sql,
    run_concurrently,
)

JOBS_WITH_REFERENCE_SQL = [name for name in jobs() if name in definitions.names()]


def job_results(request, spark, data_dir):
    """Return a future of (actual, expected) tables for each job whose selected test uses the requesting fixture."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_concurrently(
        lambda name: (
            jobs()[name](spark, data_dir).toArrow(),
            run_reference_sql(name, data_dir),
        ),
        selected_jobs,
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_data):
    return job_results(request, spark, str(sample_data / "sf0.001"))


@pytest.fixture(scope="module")
def on_awkward(request, split_spark, awkward_dir):
    return job_results(request, split_spark, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_data(on_sample, name):
    assert_tables_equal(*on_sample[name].result())


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_case_data(on_awkward, name):
    actual, expected = on_awkward[name].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)


def test_docs_list_all_jobs():
    jobs_markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_markdown, re.MULTILINE)) == sorted(
        jobs()
    )
