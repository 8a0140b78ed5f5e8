"""Projections of the group master, which maps materials, components and sales items to groups.

The master is many-to-many and has no primary key, so the projection that a report joins to determines
the join fan-out. ``scope`` lists extra key columns, such as the desk, whose data must stay separate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.operators.joins import filter_not_null
from supplyplan.operators.ordering import get_latest_per_key, number_rows

LISTING_COLUMNS = (
    "group_id",
    "component",
    "codenumber",
    "group_description",
    "group_status",
)


def select_distinct_non_null(master: DataFrame, *columns: str) -> DataFrame:
    """Select distinct combinations of the given columns, excluding any that contain a null."""
    return filter_not_null(master, *columns).select(*columns).distinct()


def get_distinct_listings(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct group-material listings. Balances count a material once per listing."""
    return (
        filter_not_null(master, "group_id").select(*scope, *LISTING_COLUMNS).distinct()
    )


def get_group_descriptions(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct descriptions of each group, including null."""
    return (
        filter_not_null(master, "group_id")
        .select(*scope, "group_id", "group_description")
        .distinct()
    )


def get_latest_component_material(
    master: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``codenumber`` of each component's most recently added listing."""
    valid_rows = filter_not_null(master, "group_id", "component")
    listings = valid_rows.groupBy(*scope, *LISTING_COLUMNS).agg(
        F.min("row_id").alias("added")
    )
    latest = get_latest_per_key(
        listings.select(*scope, "component", "codenumber", "added"),
        [*scope, "component"],
        ["added"],
    )
    return latest.drop("added")


def get_max_usage(master: DataFrame, part_column: str) -> DataFrame:
    """Return the maximum positive ``usage_qty`` per sales item and ``part_column`` (material or group)."""
    positive_usage = filter_not_null(master, "soi", part_column).where(
        "usage_qty > 0 AND NOT isnan(usage_qty)"
    )
    return positive_usage.groupBy("soi", part_column).agg(
        F.max("usage_qty").alias("usage_qty")
    )


def build_group_index(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """List groups with their descriptions and statuses, numbered in order of first appearance."""
    entries = (
        filter_not_null(master, "group_id")
        .groupBy(*scope, "group_id", "group_description", "group_status")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return number_rows(entries, scope, ["first_row_id"], "list_no")
