"""Connected components and nearest sources in undirected graphs with edges from ``a`` to ``b``.

Both algorithms iterate joins and aggregations, shortening all paths by a constant factor each time.
Within an iteration, each task also solves its own bounded block of edges locally, which avoids
most of the iterations. A node's edges may be spread over any number of tasks.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from supplyplan.operators.joins import equi_join, union_all
from supplyplan.storage import checkpoint, scratch_tables

Node = str | int

MAX_EDGES_PER_BLOCK = 500_000

# Contracting a node of this degree increases the edge count by at most two.
MAX_CONTRACTION_DEGREE = 4


def connected_components(
    edges: DataFrame, edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which shorten paths geometrically.
    """
    with scratch_tables(edges.sparkSession) as materialize:

        def merge_and_materialize(links: DataFrame) -> DataFrame:
            return materialize(
                _merge_within_blocks(materialize(links), edges_per_block)
            )

        links = merge_and_materialize(
            edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        )
        while not _has_converged(links):
            links = merge_and_materialize(_small_star(_large_star(links)))
        return checkpoint(links.distinct())


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``distance``; ties go to the smallest source.

    Each iteration propagates distances within blocks of edges and stops if no node shared between
    blocks improved. Otherwise it contracts about a third of the nodes on every path into shortcut edges,
    so the iteration count is logarithmic in the path length and the component soon fits in one block.
    Finally, contracted nodes get their distances from their neighbours, in reverse contraction order.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.where("a <> b"))
        edges = materialize(with_components(edges).withColumn("length", lit(1)))
        best = materialize(
            sources.selectExpr("node", "0 AS distance", "node AS source")
        )
        contractions = []
        while True:
            blocks = materialize(_split_into_blocks(edges, edges_per_block))
            node_blocks = blocks.selectExpr(
                "block", "explode(array(a, b)) AS node"
            ).distinct()
            updated = materialize(
                _update_nearest_sources(
                    best,
                    _spread_within_blocks(
                        blocks, equi_join(node_blocks, best, ["node"])
                    ),
                )
            )
            best, boundary_nodes = updated.drop("improved"), node_blocks.groupBy(
                "node"
            ).count().where("count > 1")
            if (
                updated.where("improved")
                .join(boundary_nodes, "node", "left_semi")
                .isEmpty()
            ):
                break
            contractions.append(materialize(_select_contraction_arcs(edges)))
            best = materialize(
                _update_nearest_sources(
                    best, _propagate_distances(contractions[-1], best, "node", "other")
                ).drop("improved")
            )
            edges = materialize(_contract_nodes(edges, contractions[-1]))
        for arcs in reversed(contractions):
            best = materialize(
                _update_nearest_sources(
                    best, _propagate_distances(arcs, best, "other", "node")
                ).drop("improved")
            )
        return checkpoint(best)


def with_components(edges: DataFrame) -> DataFrame:
    """Add the component ``root`` to each edge. ``edges`` should already be materialized."""
    roots = connected_components(edges).withColumnRenamed("node", "a")
    return equi_join(edges, roots, ["a"], "left").withColumn(
        "root", coalesce("root", "a")
    )


def assign_block(rows: DataFrame, chunk_sql: str, rows_per_block: int) -> Column:
    """Build the ``block`` ID for a component chunk: first chunks share blocks, and every other chunk gets its own."""
    num_shared_blocks = max(
        rows.count() // rows_per_block + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return expr(
        f"IF({chunk_sql} = 0, pmod(xxhash64(root), {num_shared_blocks}), xxhash64(root, {chunk_sql})) AS block"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has a single root, treating each root as its own root."""
    roots = links.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        roots.groupBy("node")
        .agg(expr("min(root) <> max(root) AS torn"))
        .where("torn")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = equi_join(links, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = equi_join(links, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _merge_within_blocks(links: DataFrame, edges_per_block: int) -> DataFrame:
    """Run union-find on each block of materialized links, replacing it with stars that connect the same nodes."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict[Node, Node] = {}

        def find(node: Node) -> Node:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        pairs = chain.from_iterable(
            zip(batch["node"], batch["root"]) for batch in batches
        )
        for block in batched(pairs, edges_per_block):
            parents.clear()
            for pair in block:
                min_root, max_root = sorted(map(find, pair))
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pd.DataFrame(
                [(node, find(node)) for node in parents], columns=["node", "root"]
            )

    coalesced_links = links.coalesce(links.count() // edges_per_block + 1)
    return coalesced_links.sortWithinPartitions("root").mapInPandas(
        union_find, links.schema
    )


def _split_into_blocks(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Hash-partition each component into the fewest roughly equal chunks that fit into blocks."""
    chunk_counts = edges.groupBy("root").agg(
        expr(f"ceil(count(*) / {edges_per_block}) AS pieces")
    )
    block = assign_block(edges, "pmod(xxhash64(a, b), pieces)", edges_per_block)
    return equi_join(edges, chunk_counts, ["root"]).select(block, "a", "b", "length")


def _update_nearest_sources(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep each node's nearest source and flag whether a candidate ``improved`` on the current one."""
    combined = union_all(
        current.selectExpr("*", "false AS improved"),
        candidates.selectExpr("*", "true AS improved"),
    )
    nearest = expr("min(struct(distance, source, improved)) AS nearest")
    return combined.groupBy("node").agg(nearest).select("node", "nearest.*")


def _propagate_distances(
    arcs: DataFrame, best: DataFrame, start: str, end: str
) -> DataFrame:
    """Compute candidate distances by following each arc from its ``start`` node to its ``end`` node."""
    joined = equi_join(
        arcs.selectExpr(f"{start} AS node", f"{end} AS reached", "length"),
        best,
        ["node"],
    )
    return joined.selectExpr(
        "reached AS node", "distance + length AS distance", "source"
    )


def _select_contraction_arcs(edges: DataFrame) -> DataFrame:
    """Return the arcs from each low-degree ``node`` with a lower hash than all its low-degree neighbours.

    These nodes form an independent set. A node's hash includes its neighbours, so it changes whenever they do.
    """
    arcs = edges.selectExpr("root", "length", "stack(2, a, b, b, a) AS (node, other)")
    nodes = arcs.groupBy("node").agg(
        count("*").alias("degree"), expr("bit_xor(xxhash64(node, other)) AS draw")
    )
    low_degree_nodes = nodes.where(f"degree <= {MAX_CONTRACTION_DEGREE}").selectExpr(
        "node", "struct(draw, node) AS draw"
    )
    candidate_arcs = equi_join(
        equi_join(arcs, low_degree_nodes, ["node"]),
        low_degree_nodes.toDF("other", "rival"),
        ["other"],
        "left",
    )
    is_local_min_sql = (
        "every(rival IS NULL OR draw < rival) OVER (PARTITION BY node) AS wins"
    )
    return (
        candidate_arcs.selectExpr(*arcs.columns, is_local_min_sql)
        .where("wins")
        .drop("wins")
    )


def _contract_nodes(edges: DataFrame, arcs: DataFrame) -> DataFrame:
    """Remove each ``node`` in ``arcs`` from the graph and connect its neighbours with shortcut edges."""
    for endpoint in ("a", "b"):
        edges = equi_join(
            edges, arcs.selectExpr(f"node AS {endpoint}"), [endpoint], "left_anti"
        )
    shortcuts = arcs.join(
        arcs.selectExpr("node", "other AS b", "length AS onward"), "node"
    ).where("other < b")
    combined = union_all(
        edges,
        shortcuts.selectExpr("root", "other AS a", "b", "length + onward AS length"),
    )
    sorted_endpoints = (expr("least(a, b) AS a"), expr("greatest(a, b) AS b"))
    return combined.groupBy("root", *sorted_endpoints).agg(
        F.min("length").alias("length")
    )


def _spread_within_blocks(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run multi-source Dijkstra within each block, starting from the block's seeds."""

    def run_dijkstra(edges: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        neighbours = defaultdict(list)
        for a, b, length in zip(edges["a"], edges["b"], edges["length"]):
            neighbours[a].append((b, length))
            neighbours[b].append((a, length))
        queue = sorted(zip(start["distance"], start["source"], start["node"]))
        visited = []
        while queue:
            distance, source, node = heapq.heappop(queue)
            if node in neighbours:
                visited.append((node, distance, source))
                for neighbour, length in neighbours.pop(node):
                    heapq.heappush(queue, (distance + length, source, neighbour))
        return pd.DataFrame(visited, columns=["node", "distance", "source"])

    seeds = seeds.withColumnRenamed("block", "seeded_block")
    seeded_blocks = blocks.join(
        seeds.select("seeded_block").distinct(),
        expr("block = seeded_block"),
        "left_semi",
    )
    cogrouped = seeded_blocks.groupBy("block").cogroup(seeds.groupBy("seeded_block"))
    return cogrouped.applyInPandas(
        run_dijkstra, "node string, distance int, source string"
    )
