"""Find edges between texts using the exact Jaccard similarity of their full shingle sets."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr

from supplyplan.llm.frames import join_by_size, make_text_udf
from supplyplan.llm.set_sketch import shingle_sets
from supplyplan.llm.words import CHUNK_BYTES, Ragged, concat_ranges, chunk_by_weight
from supplyplan.operators.graph import connected_components
from supplyplan.operators.joins import equi_join, repartition_fixed
from supplyplan.operators.ordering import add_window_columns

# Target shingle count and maximum text count per block. Each task compares two blocks.
BLOCK_SHINGLES = 500_000
BLOCK_TEXTS = 2000


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, given as ``percent``, over shingles of ``width`` words."""

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                f"{self} needs a percentage above 0 and a width of at least one word"
            )

    @property
    def share(self) -> float:
        return self.percent / 100

    def is_reached(self, overlap, size_a, size_b):
        """Check whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def confirmed(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``a`` and ``b`` for the pairs whose ``text_a`` and ``text_b`` meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[side]).to_numpy()
                for side in ("text_a", "text_b")
            )
            for chunk in chunk_by_weight(sizes + 1, CHUNK_BYTES):
                left, right = (
                    shingle_sets(batch[side][chunk], similarity.width)
                    for side in ("text_a", "text_b")
                )
                lookups = (
                    right[i].take(np.searchsorted(right[i], left[i]), mode="clip")
                    for i in range(len(left))
                )
                overlap = left.reduce(
                    np.add,
                    (np.concatenate(list(lookups)) == left.values).astype(np.int64),
                )
                yield batch[chunk].select(["a", "b"]).filter(
                    similarity.is_reached(overlap, left.sizes, right.sizes)
                )

    return pairs.mapInArrow(verify, "a long, b long")


def find_remaining_edges(
    nodes: DataFrame,
    similarity: Similarity,
    materialise: Callable[[DataFrame], DataFrame],
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges (``a``, ``b``) that merge all components connected by a pair of similar nodes.

    Each ``node`` has a ``text``, a shingle set ``size`` and the ``root`` of its current component. Nodes are
    partitioned into candidate groups that no edge can cross; each group is sorted by component and split
    into blocks. Each task compares two blocks, unless both lie in one component, and returns only a spanning
    forest. The cost is therefore linear for an already connected group of any size, and superlinear only
    in the nodes that fall just below the threshold.
    """
    candidate_groups = _build_candidate_groups(nodes, similarity, materialise)
    weight = f"greatest(size, {block_shingles // BLOCK_TEXTS})"
    running_totals = add_window_columns(
        candidate_groups, ["family"], ["root", "node"], totals={"so_far": weight}
    )
    node_blocks = materialise(
        running_totals.selectExpr(
            "node",
            "root",
            "family",
            f"(so_far - {weight}) div {block_shingles} AS block",
        )
    )
    block_pairs = _build_block_pairs(node_blocks).selectExpr(
        "*", "explode(array_distinct(array(p, q))) AS block"
    )
    texts = join_by_size(nodes.select("node", "text"), node_blocks, ["node"])

    def find_edges(block_pair: pa.Table) -> pa.Table:
        return _link_block_pair(block_pair, similarity)

    partitioned = repartition_fixed(
        join_by_size(texts, materialise(block_pairs), ["family", "block"]),
        "family",
        "p",
        "q",
    )
    return partitioned.groupBy("family", "p", "q").applyInArrow(
        find_edges, "a long, b long"
    )


def _build_candidate_groups(
    nodes: DataFrame,
    similarity: Similarity,
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each node that may match another component to a group (``family``) with all its candidates.

    Uses prefix filtering: with shingles sorted rarest first, the first shingle two similar sets share must
    be followed by enough of each set to reach the threshold. Similar sets therefore share a prefix shingle,
    while documents that share only frequent boilerplate do not.
    """
    shingle_udf = make_text_udf(
        lambda texts: shingle_sets(texts, similarity.width).to_arrow(), "array<long>"
    )
    shingles = nodes.select(
        "node", "root", "size", explode(shingle_udf("text")).alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("uses"),
        F.min("size").alias("smallest"),
        expr("min(root) < max(root) AS crosses"),
    )
    shared_shingles = join_by_size(
        shingles,
        materialise(shingle_stats.where("crosses").drop("crosses")),
        ["shingle"],
    )
    max_overlap_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY uses DESC, shingle DESC)"
    )
    min_candidate_size = expr(
        f"greatest(smallest, size * {similarity.percent} div 100)"
    )
    ranked = shared_shingles.withColumn("left", expr(max_overlap_sql).cast("long"))
    prefixes = ranked.where(
        similarity.is_reached(col("left"), col("size"), min_candidate_size)
    )
    prefixes = materialise(prefixes.select("node", "root", "size", "shingle"))

    buckets = prefixes.groupBy("shingle").agg(
        F.min("node").alias("first"), expr("min(root) < max(root) AS crosses")
    )
    candidate_edges = materialise(
        equi_join(prefixes, buckets.where("crosses"), ["shingle"])
        .drop("shingle", "crosses")
        .distinct()
    )
    groups = connected_components(
        candidate_edges.selectExpr("node AS a", "first AS b")
    ).toDF("node", "family")
    members = equi_join(
        candidate_edges.drop("first").distinct(), groups, ["node"], "left"
    )
    return members.withColumn("family", coalesce("family", "node"))


def _build_block_pairs(node_blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``p``, ``q``) in each candidate group that span more than one component.

    Blocks filled by a single component are collapsed into one range, so pairs among them are never generated.
    """
    blocks = node_blocks.groupBy("family", "block").agg(
        F.min("root").alias("low"), F.max("root").alias("high")
    )
    range_expr = expr("struct(min(block) AS first, max(block) AS last) AS run")
    block_ranges = blocks.groupBy("family", "low", "high").agg(range_expr)
    pairs = equi_join(
        block_ranges.drop("high"),
        block_ranges.selectExpr("family", "high", "run AS other"),
        ["family"],
    )
    cross_component = pairs.where("run <= other AND low < high").withColumn(
        "p", expr("explode(sequence(run.first, run.last))")
    )
    return cross_component.selectExpr(
        "family", "p", "explode(sequence(other.first, other.last)) AS q"
    )


def _link_block_pair(block_pair: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges that merge components in one or two blocks; with two, only cross-block pairs are compared."""
    sets = shingle_sets(block_pair["text"].combine_chunks(), similarity.width)
    codes, _ = pd.factorize(sets.values)
    is_shared = np.bincount(codes)[codes] > 1
    shared = Ragged.of_sizes(
        codes[is_shared], sets.reduce(np.add, is_shared.astype(np.int64))
    )
    sizes = sets.sizes
    shared_sizes = shared.sizes
    blocks = block_pair["block"].to_numpy()
    initial_component, roots = pd.factorize(block_pair["root"].to_numpy())
    component = initial_component.copy()
    is_unvisited = np.ones(len(sets), bool)
    in_current_set = np.zeros(len(codes), np.int32)
    is_single_block = blocks.min() == blocks.max()

    # Skip the largest component: every cross-component edge has an endpoint outside it.
    for row in np.flatnonzero(
        initial_component != np.bincount(initial_component).argmax()
    ):
        is_unvisited[row] = False
        passes_size_filter = similarity.is_reached(
            np.minimum(shared_sizes, shared_sizes[row]), sizes, sizes[row]
        )
        is_cross_pair = (component != component[row]) & (
            is_single_block | (blocks != blocks[row])
        )
        candidates = np.flatnonzero(is_unvisited & passes_size_filter & is_cross_pair)
        indices = concat_ranges(shared.bounds[candidates], shared_sizes[candidates])
        candidate_sets = Ragged.of_sizes(
            shared.values[indices], shared_sizes[candidates]
        )
        in_current_set[shared[row]] = 1
        overlap = candidate_sets.reduce(
            np.add, in_current_set[candidate_sets.values]
        ).astype(np.int64)
        in_current_set[shared[row]] = 0
        matches = candidates[
            similarity.is_reached(overlap, sizes[candidates], sizes[row])
        ]
        component[np.isin(component, component[matches])] = component[row]
    a, b = np.unique(
        np.stack((initial_component, component))[:, initial_component != component],
        axis=1,
    )
    return pa.table({"a": roots[a], "b": roots[b]})
