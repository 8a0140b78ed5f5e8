"""Tests for graph algorithms and fair-share allocation against pure-Python reference implementations."""

import random
from fractions import Fraction
from unittest.mock import patch

import pytest

from supplyplan import definitions
from supplyplan.operators import graph, rationing
from supplyplan.operators.graph import connected_components, find_nearest_sources
from supplyplan.plans.shortages import soi_fair_share
from tests.support.compare import connect_duckdb, rows
from tests.support.tables import create_dataframe, to_records


def generate_shuffled_names(count: int, seed: int) -> list[str]:
    return random.Random(seed).sample([f"n{i}" for i in range(count)], count)


def compute_shortest_distances(source: str, edges: list[tuple]) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {
            b if a == node else a for a, b in edges if node in (a, b)
        } - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_chains_and_hubs_across_partitions(split_spark):
    nodes = generate_shuffled_names(700, seed=1)
    chain, hub = nodes[:500], nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], spoke) for spoke in hub),
        (chain[1], chain[0]),
        ("loop", "loop"),
    ]

    result_df = connected_components(
        split_spark.createDataFrame(edges, "a string, b string"), edges_per_block=200
    )

    assert rows(result_df) == sorted(
        (node, min(component))
        for component in (chain, hub)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("edges_per_block", [1000, 45])
def test_finds_nearest_source_across_blocks(spark, edges_per_block):
    nodes = generate_shuffled_names(70, seed=2)
    sample = random.Random(3).sample
    edges = [tuple(sample(nodes, 2)) for _ in range(100)] + [("far", "away")]
    sources = [*nodes[:6], "alone"]

    result_df = find_nearest_sources(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame(zip(sources), "node string"),
        edges_per_block,
    )

    candidates = sorted(
        (hops, s, node)
        for s in sources
        for node, hops in compute_shortest_distances(s, edges).items()
    )
    nearest = {
        node: (node, hops, source) for hops, source, node in reversed(candidates)
    }
    assert rows(result_df) == sorted(nearest.values())


@pytest.mark.parametrize(
    "edges_per_block, most_passes", [(graph.MAX_EDGES_PER_BLOCK, 1), (250, 6)]
)
def test_nearest_source_search_converges_in_few_passes_on_long_chain(
    spark, edges_per_block, most_passes
):
    chain = generate_shuffled_names(1001, seed=4)
    edges_df = spark.createDataFrame(
        list(zip(chain, chain[1:])), "a string, b string"
    ).coalesce(1)
    with patch.object(
        graph, "_spread_within_blocks", wraps=graph._spread_within_blocks
    ) as pass_spy:
        result_df = find_nearest_sources(
            edges_df, spark.sql(f"SELECT '{chain[0]}' AS node"), edges_per_block
        )
    assert rows(result_df) == sorted(
        (node, hops, chain[0]) for hops, node in enumerate(chain)
    )
    assert pass_spy.call_count <= most_passes


def compute_fill_rates_and_passes(
    spark, needs: list[tuple], needs_per_block: int
) -> tuple[dict, int]:
    """Return the fill rates and pass count for (sales item, group, required quantity, group capacity) rows."""
    master_df = create_dataframe(
        spark,
        "group_master",
        to_records("soi group_id usage_qty", *(need[:3] for need in needs)),
    )
    stock_df = spark.createDataFrame(
        list({(need[1], need[3]) for need in needs}),
        "group_id string, opening_stock long",
    )
    demand_df = master_df.selectExpr("soi", "1D AS monthly_demand").distinct()
    with patch.object(
        rationing, "_follow_chains", wraps=rationing._follow_chains
    ) as pass_spy:
        shares_df = rationing.compute_fair_shares(
            demand_df, master_df, stock_df.coalesce(1), needs_per_block
        )
    return dict(rows(shares_df, "soi fill_rate")), pass_spy.call_count


@pytest.mark.parametrize(
    "needs_per_block, most_passes", [(rationing.MAX_NEEDS_PER_BLOCK, 1), (500, 5)]
)
def test_fair_shares_converge_in_few_passes_on_long_bottleneck_chain(
    spark, needs_per_block, most_passes
):
    items = generate_shuffled_names(1000, seed=5)
    groups = generate_shuffled_names(1001, seed=6)
    needs = [
        (soi, groups[i + offset], 2000, 2 * (i + offset) + 1)
        for i, soi in enumerate(items)
        for offset in (0, 1)
    ]
    fill_rates, num_passes = compute_fill_rates_and_passes(
        spark, needs, needs_per_block
    )
    assert fill_rates == pytest.approx(
        {soi: (i + 1) / 2000 for i, soi in enumerate(items)}, abs=1e-9
    )
    assert num_passes <= most_passes


def test_fair_shares_handle_groups_split_across_blocks_and_hot_group(spark):
    rng = random.Random(7)
    capacities = {f"g{i}": rng.randint(0, 25) for i in range(20)} | {"all": 95}
    item_group_pairs = (
        (f"s{item}", group)
        for item in range(50)
        for group in {"all", *rng.sample(sorted(capacities), 2)}
    )
    needs = [
        (soi, group, rng.randint(1, 9), capacities[group])
        for soi, group in sorted(item_group_pairs)
    ]
    expected = {soi: float(rate) for soi, rate in progressive_filling(needs).items()}
    assert compute_fill_rates_and_passes(spark, needs, needs_per_block=40)[
        0
    ] == pytest.approx(expected, abs=1e-9)


def progressive_filling(needs: list[tuple]) -> dict[str, Fraction]:
    """Compute max-min fair fill rates by raising all rates equally and freezing each group's items as it saturates."""
    rates = {}
    while pending := [need for need in needs if need[0] not in rates]:
        fill_levels = {}
        for _, group, _, capacity in pending:
            group_needs = [
                (soi, Fraction(qty))
                for soi, group_id, qty, _ in needs
                if group_id == group
            ]
            remaining_capacity = capacity - sum(
                qty * rates[soi] for soi, qty in group_needs if soi in rates
            )
            fill_levels[group] = remaining_capacity / sum(
                qty for soi, qty in group_needs if soi not in rates
            )
        bottleneck = min(fill_levels, key=fill_levels.get)
        rates |= {
            soi: min(fill_levels[bottleneck], 1)
            for soi, group, _, _ in pending
            if group == bottleneck
        }
    return rates


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_fill_rates_match_progressive_filling(spark, sample_data, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else str(sample_data / "sf0.001")
    needs = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT soi, group_id, demand * max(usage_qty), greatest(opening_stock, 0), demand
            FROM group_master
            JOIN (SELECT soi, sum(average_5mth) AS demand FROM ({definitions.sql("forward_mean")}) GROUP BY soi)
            USING (soi)
            JOIN ({definitions.sql("days_of_supply")}) USING (group_id)
            WHERE demand > 0 AND usage_qty > 0 AND NOT isnan(usage_qty)
            GROUP BY soi, group_id, demand, opening_stock"""
        )
        .fetchall()
    )
    expected = {
        soi: float(rate)
        for soi, rate in progressive_filling([need[:4] for need in needs]).items()
    }

    shares_df = soi_fair_share(spark, data_dir)

    assert any(0 < rate < 1 for rate in expected.values())
    assert dict(rows(shares_df, "soi fill_rate")) == pytest.approx(expected, abs=1e-9)
    assert rows(shares_df, "soi monthly_demand") == sorted(
        {(need[0], need[4]) for need in needs}
    )
