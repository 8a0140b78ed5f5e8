"""Graph analysis of groups connected by shared materials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from supplyplan.operators.graph import connected_components, find_nearest_sources
from supplyplan.operators.joins import equi_join
from supplyplan.operators.master import select_distinct_non_null
from supplyplan.operators.reshape import fill_grid


def find_group_families(master: DataFrame) -> DataFrame:
    """Assign each group to a family: a connected component of groups linked by shared materials.

    Each material links its groups to its owner, the group with the lowest ID, adding one edge per
    group rather than per pair. The material counts toward the family total through that owner.
    """
    memberships = select_distinct_non_null(master, "group_id", "codenumber")
    owners = memberships.groupBy("codenumber").agg(F.min("group_id").alias("owner"))
    edges = equi_join(memberships, owners, ["codenumber"]).where("group_id <> owner")
    roots = connected_components(edges.selectExpr("group_id AS a", "owner AS b"))
    owned_materials = owners.selectExpr("owner AS group_id", "1 AS materials")
    members = equi_join(
        fill_grid(select_distinct_non_null(master, "group_id"), owned_materials),
        roots.withColumnRenamed("node", "group_id"),
        ["group_id"],
        "left",
    ).selectExpr("group_id", "coalesce(root, group_id) AS family_id", "materials")
    family_sizes = members.groupBy("family_id").agg(
        expr("count(*) AS family_groups"), expr("sum(materials) AS family_materials")
    )
    return equi_join(members.drop("materials"), family_sizes, ["family_id"])


def reach(shortage_groups: DataFrame, master: DataFrame) -> DataFrame:
    """Compute each group's distance, in ``hops`` over shared materials, to the nearest group with a shortage.

    The group-material graph is bipartite, so one hop is two edges and group pairs are never materialized.
    """
    memberships = select_distinct_non_null(master, "group_id", "codenumber")
    shared_materials = (
        memberships.groupBy("codenumber").count().where("count > 1").drop("count")
    )
    edges = equi_join(
        memberships, shared_materials, ["codenumber"], "left_semi"
    ).selectExpr("'m' || codenumber AS a", "'g' || group_id AS b")
    nearest_sources = find_nearest_sources(
        edges, shortage_groups.selectExpr("'g' || group_id AS node")
    )
    return nearest_sources.where("startswith(node, 'g')").selectExpr(
        "substring(node, 2) AS group_id",
        "int(distance div 2) AS hops",
        "substring(source, 2) AS source_group",
    )
