"""Near-duplicate clustering using LSH banding of SetSketches, verified against the full shingle sets.

No step generates all pairs within a bucket, so a cluster can cover a large part of the corpus:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node in an LSH bucket is paired only with the bucket's leader, its smallest node. Pairs that pass
   a joint-likelihood test on their sketches are verified, and the edges merged into connected components.
3. Any missing edge must now be in a bucket that still spans multiple components. The nodes in
   those buckets are searched exactly by ``find_remaining_edges``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from supplyplan.llm import set_sketch
from supplyplan.llm.frames import (
    fields,
    join_by_size,
    configure_arrow_batch_size,
    make_text_udf,
    row_key,
)
from supplyplan.llm.set_links import Similarity, confirmed, find_remaining_edges
from supplyplan.llm.words import mix64
from supplyplan.operators.graph import connected_components
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.storage import checkpoint, scratch_tables


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` flag and ``row_key``.

    Documents match if the shingle sets of their full ``text`` meet the similarity threshold. Each connected
    component is identified by its smallest ID, and that document is kept. A text that is null or has no words
    never matches. There are no false positives; see ``set_sketch.FALSE_NEGATIVE_RATE`` for missed matches.

    Rows that share an ID are treated as separate documents, and null IDs sort last. Rows with the
    same ID and text get the same result. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as save:
        keyed = docs.select(row_key().alias("row_key"), "text")
        sketches = keyed.select(
            "row_key", fields(_make_sketch_udf(similarity.width)("text"))
        )
        sketches = save(sketches.withColumn("row", monotonically_increasing_id()))
        by_fingerprint = sketches.where("size > 0").groupBy("fingerprint")
        nodes = save(
            by_fingerprint.agg(
                F.min("row").alias("node"), F.min("row_key").alias("row_key")
            )
        )
        node_sketches = by_fingerprint.agg(
            F.min("row").alias("node"), first("registers").alias("registers")
        )
        bucket_members = _find_shared_lsh_buckets(node_sketches, similarity, save)

        candidate_keys = save(
            equi_join(
                nodes.drop("fingerprint"),
                bucket_members.select("node").distinct(),
                ["node"],
            )
        )
        texts = (
            join_by_size(keyed, candidate_keys, ["row_key"])
            .groupBy("node")
            .agg(first("text").alias("text"))
        )
        candidates = save(
            texts.select(
                "node", "text", fields(_make_sketch_udf(similarity.width)("text"))
            )
        )
        roots = connected_components(
            _match_bucket_leaders(bucket_members, candidates, similarity)
        )

        members_with_roots = _with_component_roots(bucket_members, roots)
        unresolved_buckets = save(
            members_with_roots.groupBy("bucket")
            .agg(expr("min(root) < max(root) AS torn"))
            .where("torn")
        )
        unresolved_nodes = save(
            join_by_size(members_with_roots, unresolved_buckets, ["bucket"])
            .select("node", "root")
            .distinct()
        )
        remaining_edges = find_remaining_edges(
            join_by_size(candidates, unresolved_nodes, ["node"]), similarity, save
        )
        roots = connected_components(union_all(roots.toDF("a", "b"), remaining_edges))

        nodes_with_roots = _with_component_roots(nodes, roots)
        min_row_keys = nodes_with_roots.groupBy("root").agg(
            F.min("row_key").alias("smallest")
        )
        component_lookup = equi_join(
            nodes_with_roots.select("fingerprint", "root"), min_row_keys, ["root"]
        )
        rows = equi_join(
            sketches.select("row_key", "size", "fingerprint"),
            component_lookup,
            ["fingerprint"],
            "left",
        )
        return checkpoint(
            rows.selectExpr(
                "row_key.doc_id",
                "size AS n_shingles",
                "coalesce(smallest, row_key).doc_id AS component_id",
                "coalesce(smallest, row_key) = row_key AS kept",
                "row_key",
            )
        )


def _make_sketch_udf(width: int) -> Callable[..., Column]:
    """Create a UDF returning the ``size``, 128-bit ``fingerprint`` and sketch ``registers`` of a text's shingle set."""

    def sketch_texts(texts: pa.Array) -> pa.StructArray:
        shingles = set_sketch.shingle_sets(texts, width)
        fingerprints = np.column_stack(
            [
                shingles.reduce(np.add, hashes)
                for hashes in (shingles.values, mix64(shingles.values))
            ]
        )
        blobs = (
            pa.array([row.tobytes() for row in rows], pa.binary())
            for rows in (fingerprints, set_sketch.compute_sketches(shingles))
        )
        return pa.StructArray.from_arrays(
            [shingles.sizes, *blobs], ["size", "fingerprint", "registers"]
        )

    return make_text_udf(
        sketch_texts, "size long, fingerprint binary, registers binary"
    )


def _find_shared_lsh_buckets(
    nodes: DataFrame, similarity: Similarity, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for every member of an LSH bucket with more than one node."""
    band_bytes = 2 * set_sketch.registers_per_band(similarity.share)
    band_starts = range(1, 2 * set_sketch.NUM_REGISTERS - band_bytes + 2, band_bytes)
    bands = nodes.select(
        "node", "registers", explode(lit(list(band_starts))).alias("start")
    )
    bucket_members = bands.selectExpr(
        "node", f"xxhash64(start, substring(registers, start, {band_bytes})) AS bucket"
    )
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    return save(
        join_by_size(
            bucket_members, save(buckets.where("nodes > 1").drop("nodes")), ["bucket"]
        )
    )


def _match_bucket_leaders(
    bucket_members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges from bucket leader ``a`` to member ``b``. Texts are joined only for likely pairs."""

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            renamed = candidates.select(
                col("node").alias(side), *(col(c).alias(f"{c}_{side}") for c in columns)
            )
            pairs = equi_join(pairs, renamed, [side])
        return pairs

    @arrow_udf("boolean")
    def is_possible_match(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        sketches = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(len(side), -1)
            for side in (a, b)
        )
        _, may_match = set_sketch.estimate_jaccard(
            *sketches, size_a.to_numpy(), size_b.to_numpy(), similarity.share
        )
        return pa.array(may_match)

    pairs = (
        bucket_members.where("node <> leader")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )
    likely_pairs = join_both_sides(pairs, "registers", "size").where(
        is_possible_match("registers_a", "registers_b", "size_a", "size_b")
    )
    return confirmed(join_both_sides(likely_pairs.select("a", "b"), "text"), similarity)


def _with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_by_size(df, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
