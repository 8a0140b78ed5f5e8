"""Tests that sketch-based approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from supplyplan import definitions
from supplyplan.plans.exports import approx_export_profile
from supplyplan.plans.ledger import approx_transit_quantiles
from supplyplan.plans.orders import approx_vendor_materials
from tests.support.compare import connect_duckdb, rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.01")


def pair_with_exact_values(estimates_df, data_dir, exact_sql: str):
    """Return (estimated, exact) value pairs, matching rows on their first two columns."""
    exact_by_key = {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    estimated_rows = rows(estimates_df)
    assert estimated_rows and len(estimated_rows) == len(exact_by_key)
    return [(row[2:], exact_by_key[row[:2]]) for row in estimated_rows]


def assert_quantiles(estimates, probabilities, values) -> None:
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        left = bisect_left(values, estimate)
        right = bisect_right(values, estimate)
        assert (
            left < right
            and left / len(values) <= probability + 0.01
            and right / len(values) >= probability - 0.01
        )


def test_export_profile(spark, data_dir):
    exact_sql = f"""SELECT export_date, figure, count(DISTINCT codenumber), list(qty)
                FROM ({definitions.sql("dispo_clean")}) WHERE figure IS NOT NULL AND qty <> 0 GROUP BY ALL"""
    for estimate, (distinct_count, values) in pair_with_exact_values(
        approx_export_profile(spark, data_dir), data_dir, exact_sql
    ):
        cell_count, total, material_count, *quantiles = estimate
        assert (cell_count, total, material_count) == (
            len(values),
            sum(values),
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )
        assert_quantiles(quantiles, (0.5, 0.9, 0.99), values)


def test_rolling_vendor_materials(spark, data_dir):
    exact_sql = """WITH lines AS (SELECT *, entered_at::DATE AS day FROM po_lines WHERE pr_item IS NOT NULL)
               SELECT vendor, days.day, count(*), count(DISTINCT pr_item)
               FROM (SELECT DISTINCT vendor, day FROM lines) AS days JOIN lines USING (vendor)
               WHERE days.day - lines.day BETWEEN 0 AND 27 GROUP BY ALL"""
    for estimate, (line_count, distinct_count) in pair_with_exact_values(
        approx_vendor_materials(spark, data_dir), data_dir, exact_sql
    ):
        assert estimate == (line_count, pytest.approx(distinct_count, rel=0.05, abs=2))


def test_transit_quantiles(spark, data_dir):
    exact_sql = """WITH lines AS (FROM shipment_ledger WHERE kind = 'confirmed' AND eta >= etd)
               SELECT 'supplier', supplier, list(eta - etd) FROM lines WHERE supplier IS NOT NULL GROUP BY ALL
               UNION ALL SELECT 'total', NULL, list(eta - etd) FROM lines"""
    for (count, *quantiles), (days,) in pair_with_exact_values(
        approx_transit_quantiles(spark, data_dir), data_dir, exact_sql
    ):
        assert count == len(days)
        assert_quantiles(quantiles, (0.5, 0.8, 0.95), days)
