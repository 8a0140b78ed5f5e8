"""Skew-tolerant join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from supplyplan.storage import checkpoint, checkpoint_with_stats

# Target number of rows per side in each tile (a pair of left and right salt buckets) of a salted join.
TILE_ROWS = 512

# Cap on a key's tiles per shuffle partition. Beyond it tiles grow instead, as more would only replicate more rows.
TILES_PER_PARTITION = 16


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays eligible for skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle. A side that was just aggregated by the join key reuses its partitioning instead,
    which sends all of the other side's rows for a hot key to one task. Joining with ``<=>``
    forces a new shuffle on both sides. Null keys still match nothing unless ``match_nulls`` is
    set. No join hints are added, so a side is broadcast only if Spark finds it small enough.
    """
    if not match_nulls:
        right = filter_not_null(right, *keys)
        if how in ("inner", "left_semi"):
            left = filter_not_null(left, *keys)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join whose right side may be heavily skewed.

    Spark can split only the left side of a left join. Padding the right side with a null row for each
    unmatched key lets an inner join, which can be split on both sides, produce the same result.
    """
    right = filter_not_null(right, *keys)
    tagged_keys = union_all(
        left.selectExpr(*keys, "false AS _matched"),
        right.selectExpr(*keys, "true AS _matched"),
    )
    unmatched_keys = (
        tagged_keys.groupBy(*keys)
        .agg(expr("any(_matched) AS _matched"))
        .where("NOT _matched")
    )
    return equi_join(
        left, union_all(right, unmatched_keys.drop("_matched")), keys, match_nulls=True
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join for keys that may have many rows on both sides.

    AQE detects skew by input bytes, so a key with a small input but millions of output rows stays in
    one task. This join first counts rows per key, reading only the key columns. A key whose output
    exceeds one tile is salted on both sides by row hash, and each pair of salt buckets is joined
    separately. Every other key is a single tile, so the rows are read and joined only once. The
    replication factor is bounded by the number of shuffle partitions, regardless of key size.
    """
    right = filter_not_null(right, *keys)
    salt_factors = checkpoint(_compute_salt_factors(left, right, keys))
    if salt_factors.isEmpty():
        return equi_join(left, right, keys, how)
    salt_factors = checkpoint_with_stats(salt_factors)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return equi_join(df, salt_factors, keys, "left", match_nulls=True).selectExpr(
            *df.columns,
            f"IF(_{side}_parts > 1, pmod(xxhash64({', '.join(df.columns)}), _{side}_parts), 0) AS _{side}_part",
            f"explode(sequence(0, coalesce(_{other_side}_parts, 1) - 1)) AS _{other_side}_part",
            f"coalesce(_{other_side}_parts, 1) AS _{side}_copies",
        )

    salted_keys = [*keys, "_left_part", "_right_part"]
    # Repartition both sides, since Spark may broadcast either of them.
    salted_left = repartition_fixed(add_salt(left, "left", "right"), *salted_keys)
    salted_right = repartition_fixed(add_salt(right, "right", "left"), *salted_keys)
    joined = salted_left.join(salted_right, salted_keys, how)
    # A replicated left row always has a match, so drop unmatched copies caused by empty right salt buckets.
    filtered = joined.where("_left_copies = 1 OR _right_copies IS NOT NULL")
    return filtered.select(
        *left.columns, *(column for column in right.columns if column not in keys)
    )


def _compute_salt_factors(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each side's salt bucket count for keys that exceed one tile, including null and unmatched keys."""
    tagged_keys = union_all(
        left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")
    )
    counts = tagged_keys.groupBy(*keys).agg(
        expr("count(_left) AS l"), expr("greatest(count(_right), 1) AS r")
    )
    max_tiles = TILES_PER_PARTITION * get_shuffle_partitions(left)
    pairs_per_tile = expr(f"greatest({TILE_ROWS**2}, double(l) * r / {max_tiles})")
    hot_keys = counts.where(f"double(l) * r > {TILE_ROWS**2}").withColumn(
        "_pairs", pairs_per_tile
    )
    return hot_keys.selectExpr(
        *keys,
        "ceil(l / greatest(sqrt(_pairs), _pairs / r)) AS _left_parts",
        "ceil(r / greatest(sqrt(_pairs), _pairs / l)) AS _right_parts",
    )


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before work that is expensive relative to its input size.

    An explicit partition count prevents AQE from coalescing the partitions by size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
