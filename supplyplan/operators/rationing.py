"""Max-min fair allocation of limited stock among sales items that each require several groups.

A group's *level* is the uniform fill rate it could give all its unallocated needs. Levels never
decrease as items are allocated. If none of a group's items has a lower level in another group, that
group is therefore their bottleneck, and its level is their final fill rate.
"""

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from supplyplan.operators.graph import assign_block, with_components
from supplyplan.operators.joins import equi_join, filter_not_null, union_all
from supplyplan.operators.master import get_max_usage
from supplyplan.operators.ordering import number_rows, get_top_n_per_key
from supplyplan.storage import checkpoint, scratch_tables

MAX_NEEDS_PER_BLOCK = 500_000

# Relative tolerance for comparing fill rates, to absorb floating-point error from summation order.
RATE_TOLERANCE = 1e-12


def compute_fair_shares(
    demand: DataFrame,
    master: DataFrame,
    stock: DataFrame,
    needs_per_block: int = MAX_NEEDS_PER_BLOCK,
) -> DataFrame:
    """Compute the max-min fair ``fill_rate`` of each sales item from each group's ``opening_stock``.

    Each iteration sorts the needs of every connected component by level and splits them into blocks.
    One task per block resolves all bottleneck chains within it. Joins resolve the current bottlenecks
    that span blocks, such as a group that most items require. A chain therefore takes one iteration
    per block rather than one per link. Items that no group constrains get a fill rate of 1.
    """
    item_usage = equi_join(
        get_max_usage(master, "group_id"), demand.where("monthly_demand > 0"), ["soi"]
    )
    needs = equi_join(item_usage, stock, ["group_id"], "left").selectExpr(
        "soi",
        "group_id",
        "monthly_demand",
        "monthly_demand * usage_qty AS need",
        "double(greatest(opening_stock, 0)) AS capacity",
        "double(NULL) AS fill_rate",
    )
    with scratch_tables(master.sparkSession) as save:
        needs = save(needs)
        edges = _get_constrained_needs(needs.drop("monthly_demand")).selectExpr(
            "*", "'s' || soi AS a", "'g' || group_id AS b"
        )
        contested = save(with_components(save(edges)).drop("a", "b"))
        rates = []
        while not contested.isEmpty():
            resolved_rates = union_all(
                _get_bottleneck_rates(contested),
                _follow_chains(contested, needs_per_block),
            )
            rates.append(
                save(
                    resolved_rates.groupBy("soi").agg(
                        F.min("fill_rate").alias("fill_rate")
                    )
                )
            )
            contested = save(
                _get_constrained_needs(equi_join(contested, rates[-1], ["soi"], "left"))
            )
        fill_rate = expr("coalesce(min(fill_rate), 1) AS fill_rate")
        items = union_all(needs, *rates).groupBy("soi")
        return checkpoint(
            items.agg(F.max("monthly_demand").alias("monthly_demand"), fill_rate)
        )


def _get_constrained_needs(needs: DataFrame) -> DataFrame:
    """Return needs with no ``fill_rate`` whose group is short, with its remaining ``capacity`` and ``level``."""
    remaining_sql = "greatest(max(capacity) - coalesce(sum(need * fill_rate), 0), 0)"
    levels = needs.groupBy("group_id").agg(
        expr(f"{remaining_sql} AS capacity"),
        expr(
            f"try_divide({remaining_sql}, sum(need) FILTER (WHERE fill_rate IS NULL)) AS level"
        ),
    )
    unallocated = needs.where("fill_rate IS NULL").drop(
        "fill_rate", "capacity", "level"
    )
    return equi_join(unallocated, levels.where("level < 1"), ["group_id"])


def _get_bottleneck_rates(contested: DataFrame) -> DataFrame:
    """Return item fill rates for the current bottleneck groups, which always include the lowest-level group."""
    item_min_levels = contested.groupBy("soi").agg(F.min("level").alias("offer"))
    bottlenecks = (
        equi_join(contested, item_min_levels, ["soi"])
        .groupBy("group_id")
        .agg(expr(f"every(offer >= level * (1 - {RATE_TOLERANCE})) AS binds"))
        .where("binds")
    )
    return equi_join(contested, bottlenecks, ["group_id"], "left_semi").selectExpr(
        "soi", "level AS fill_rate"
    )


def _follow_chains(contested: DataFrame, needs_per_block: int) -> DataFrame:
    """Return the fill rates that can be resolved from groups contained entirely in one block.

    Each need carries its item's lowest level outside the block as ``elsewhere``. A task cannot
    finalize a rate above that bound.
    """
    ranked = number_rows(contested, ["root"], ["level", "group_id", "soi"], "place")
    with_blocks = ranked.select(
        *contested.columns,
        assign_block(contested, f"(place - 1) div {needs_per_block}", needs_per_block),
    )
    group_blocks = with_blocks.groupBy("group_id").agg(
        expr("IF(min(block) = max(block), min(block), NULL) AS block")
    )
    assigned_needs = checkpoint(equi_join(contested, group_blocks, ["group_id"]))
    block_levels = assigned_needs.groupBy("soi", "block").agg(
        F.min("level").alias("level")
    )
    lowest_by_item = get_top_n_per_key(
        block_levels, ["soi"], ["level", "block"], 2, "rank"
    ).groupBy("soi")
    two_lowest = lowest_by_item.agg(
        expr("collect_list(struct(block, level)) AS offers")
    )
    external_level_sql = (
        "array_min(filter(offers, offer -> offer.block IS DISTINCT FROM block).level)"
    )
    local_needs = equi_join(
        filter_not_null(assigned_needs, "block"), two_lowest, ["soi"]
    ).selectExpr(
        "block",
        "soi",
        "group_id",
        "need",
        "capacity",
        "level",
        f"coalesce({external_level_sql}, 1) AS elsewhere",
    )

    def compute_block_rates(block: pd.DataFrame) -> pd.DataFrame:
        needs_by_group = defaultdict(list)
        for soi, group, need in zip(block["soi"], block["group_id"], block["need"]):
            needs_by_group[group].append((soi, need))
        upper_bounds = dict(zip(block["soi"], block["elsewhere"]))
        rates = {}
        queue = sorted(set(zip(block["level"], block["group_id"], block["capacity"])))
        while queue:
            _, group, capacity = heapq.heappop(queue)
            unallocated = {
                soi: need for soi, need in needs_by_group[group] if soi not in rates
            }
            if not unallocated:
                continue
            allocated_qty = math.fsum(
                need * rates.get(soi, 0) for soi, need in needs_by_group[group]
            )
            level = max(capacity - allocated_qty, 0) / math.fsum(unallocated.values())
            if queue and level > queue[0][0]:
                heapq.heappush(queue, (level, group, capacity))
            elif all(
                upper_bounds[soi] >= level * (1 - RATE_TOLERANCE) for soi in unallocated
            ):
                rates.update(dict.fromkeys(unallocated, level))
            else:
                upper_bounds.update(
                    {soi: min(upper_bounds[soi], level) for soi in unallocated}
                )
        return pd.DataFrame(rates.items(), columns=["soi", "fill_rate"])

    return (
        local_needs.groupBy("block")
        .applyInPandas(compute_block_rates, "soi string, fill_rate double")
        .where("fill_rate < 1")
    )
