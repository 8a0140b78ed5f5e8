"""Row numbering, running totals and latest-row selection for groups too large for one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, row_number

from supplyplan.operators.joins import equi_join
from supplyplan.storage import checkpoint

BROADCAST_BYTES = 32 * 2**20


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), using partial aggregation before the shuffle."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _last"
    )
    columns = (column if column in keys else f"_last.{column}" for column in df.columns)
    return df.groupBy(*keys).agg(latest_row).selectExpr(*columns)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key with their rank. Spark applies a per-key limit before the shuffle."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_column} <= {n}")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Assign consecutive row numbers starting at 1 per key, or globally if ``keys`` is empty.

    Rows are range partitioned and sorted, so a hot key spans many partitions. A row's global index is
    its index within its partition plus the sizes of earlier partitions, which requires collecting one
    summary row per partition. With keys, the index of the key's first row is subtracted. The result keeps
    the sorted partitioning, and needs further shuffles only if the key offsets are too large to broadcast.
    """
    partitioned = _range_partition_and_sort(df, [*keys, *order_by])
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    )
    start_indexes = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_row_id
        for (partition_id, _, min_row_id), start in zip(partition_stats, start_indexes)
    }
    offset_literals = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    indexed = partitioned.withColumn(
        "_place", F.expr(f"_row + array({offset_literals})[_slice]")
    )
    if not keys:
        return indexed.selectExpr(*df.columns, f"_place + 1 AS {output_column}")
    key_offsets = checkpoint(
        indexed.groupBy(*keys).agg(F.min("_place").alias("_first"))
    )
    can_broadcast = (
        key_offsets.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()[0]
        <= BROADCAST_BYTES
    )
    joined = equi_join(
        indexed,
        broadcast(key_offsets) if can_broadcast else key_offsets,
        keys,
        "left",
        match_nulls=True,
    )
    if not can_broadcast:
        joined = joined.repartitionById(
            max(offsets) + 1, "_slice"
        ).sortWithinPartitions("_row")
    return joined.selectExpr(*df.columns, f"_place - _first + 1 AS {output_column}")


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lead values per key without sending an entire key to one task.

    ``totals`` maps output columns to non-null SQL expressions that are summed up to and including
    the current row. ``following`` maps output columns to expressions evaluated on the key's next row.

    Rows are range partitioned by key and sort order, so a hot key spans many partitions, each
    windowed in its own task. Carryover from the key's other partitions is applied afterwards.
    Only the first and last key of a partition can have carryover, which limits the broadcast to
    two rows per partition. The checkpoint ensures that both passes see the same partitions.
    """
    following = following or {}
    partitioned = _range_partition_and_sort(
        df.withColumn("_all", lit(0)), [*keys, *order_by]
    )
    keys = keys or ["_all"]
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    carryover = _compute_slice_carryover(
        partitioned if num_partitions > 1 else partitioned.limit(0),
        keys,
        totals,
        following,
    )
    window_spec = f"PARTITION BY _slice, {', '.join(keys)} ORDER BY _row"
    running_total_exprs = (
        f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) + coalesce(_before_{name}, 0) AS {name}"
        for name, expr in totals.items()
    )
    lead_exprs = (
        f"lead({expr}, 1, _after_{name}) OVER ({window_spec}) AS {name}"
        for name, expr in following.items()
    )
    joined = equi_join(
        partitioned, broadcast(carryover), ["_slice", *keys], "left", match_nulls=True
    )
    return joined.repartitionById(num_partitions, "_slice").selectExpr(
        *df.columns, *running_total_exprs, *lead_exprs
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range partition, sort and checkpoint, adding a partition ID (``_slice``) and increasing row ID (``_row``)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )


def _compute_slice_carryover(
    partitioned: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """For keys that span partitions, compute the totals before each partition and the first values after it."""
    key_window = f"PARTITION BY {', '.join(keys)}"
    ordered_window = f"{key_window} ORDER BY _slice"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_total_exprs = (
        f"sum(sum({expr})) OVER ({preceding_window}) AS _before_{name}"
        for name, expr in totals.items()
    )
    lead_exprs = (
        f"lead(min_by({expr}, _row)) OVER ({ordered_window}) AS _after_{name}"
        for name, expr in following.items()
    )
    agg_exprs = map(
        F.expr,
        (f"count(*) OVER ({key_window}) AS _slices", *prior_total_exprs, *lead_exprs),
    )
    return (
        partitioned.groupBy("_slice", *keys)
        .agg(*agg_exprs)
        .where("_slices > 1")
        .drop("_slices")
    )
