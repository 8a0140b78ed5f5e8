"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    xxhash64,
)

from supplyplan.llm.words import chunk_texts
from supplyplan.operators.joins import equi_join
from supplyplan.operators.ordering import get_top_n_per_key
from supplyplan.storage import checkpoint

# Broadcast threshold for tables with a few numeric columns: a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    The JVM and each Python worker hold several off-heap copies of a batch. At Spark's default batch
    size, these exceed the typical executor memory overhead.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def row_key() -> Column:
    """Return a key that identifies a document even with duplicate or null IDs. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add working columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``output_cols``, which replace input columns of the same name."""
    input_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def fields(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it only once regardless of later projections or filters."""
    return inline(array(struct))


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to one value, processing batches in bounded chunks."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    return arrow_udf(apply, return_type)


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, taking those with the smallest key hashes.

    Only the hashes are sorted, so the sampled rows are not shuffled.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    sample_key = xxhash64(lit("sample"), key) / 2.0**64 + 0.5
    candidates = df.where(sample_key < 2 * (max_rows + 20) / row_count)
    smallest_keys = (
        candidates.select(sample_key.alias("draw")).orderBy("draw").limit(max_rows + 1)
    )
    key_count, cutoff = smallest_keys.agg(count("*"), F.max("draw")).first()
    return candidates if key_count <= max_rows else df.where(sample_key < cutoff)


def sample_per_label(df: DataFrame, label: str, max_rows: int, key: str) -> DataFrame:
    """Take a ``bounded_sample`` per label, so rare labels keep all their rows. Equal keys are sampled together."""
    sample_key = xxhash64(lit("sample"), key) / 2.0**64 + 0.5
    frequent_labels = checkpoint(
        df.groupBy(label).count().where(col("count") > max_rows)
    )
    if frequent_labels.isEmpty():
        return df
    keyed = join_by_size(
        df.select(label, sample_key.alias("draw")), frequent_labels, [label]
    )
    candidates = keyed.where(
        col("draw") < 2 * (max_rows + 20) / col("count")
    ).distinct()
    cutoffs = (
        get_top_n_per_key(candidates, [label], ["draw"], max_rows, "rank")
        .groupBy(label)
        .agg(F.max("draw").alias("_cut"))
    )
    sampled = join_by_size(df, checkpoint(cutoffs), [label], "left").where(
        sample_key <= coalesce("_cut", lit(1.0))
    )
    return sampled.drop("_cut")


def join_by_size(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialised table, using a broadcast join if it has few rows and a shuffle join otherwise."""
    return equi_join(
        df,
        broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup,
        keys,
        how,
    )
