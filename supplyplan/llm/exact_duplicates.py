"""Exact deduplication in three stages: compare by length, then by prefix hash, then by SHA-256.

Each stage only groups the texts that the previous stage could not distinguish. The first scan stores
two hashes per text. Hashes that occur more than once are added to bounded-size Bloom filters, which
are broadcast to the second scan to avoid shuffling the texts. That scan normalises and hashes the
full content of the remaining candidates only. Bloom filter false positives, which become more common
from about ten million groups, cost an extra hash but are still identified as unique.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from supplyplan.llm.frames import pack_rows, unpack_rows
from supplyplan.storage import checkpoint

Normaliser = Callable[[Column], Column]

PREFIX_CHARS = 128

# Maximum number of 64-bit words per Bloom filter. Each value sets three bits in a single word.
FILTER_WORDS = 2**20


def fold_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. ``lower`` is faster, but only equivalent for ASCII text."""
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = fold_ascii,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Drop ``text`` and add the duplicate group's ``keep_id`` and ``group_size`` and a ``kept`` flag to each row.

    Texts of any length are duplicates if they are identical after ``normalise``, which must map each
    character to one of the same byte length. Null text is treated as empty. ``settled_by`` is the
    stage that resolved the row: ``length``, ``prefix`` or ``digest``.

    Exactly one row per group is kept, even among identical rows: one with the largest ``doc_id``,
    with nulls ordered first. Empty input returns no rows. Other input columns are preserved unless
    an output column has the same name.
    """
    keyed = _compute_dedup_keys(docs, normalise, prefix_chars).withColumn(
        "row", col("row").dropFields("text")
    )
    sort_key = struct(col("row.doc_id"), monotonically_increasing_id().alias("place"))
    rows = checkpoint(
        keyed.withColumns({"standing": sort_key, "part": spark_partition_id()})
    )
    singletons = rows.where("digest IS NULL").withColumns(
        {"best": col("standing"), "group_size": lit(1).cast("long")}
    )

    # Aggregate and join back by digest and partition ID to avoid skew: a huge group never lands in one task.
    hashed = rows.where("digest IS NOT NULL")
    digest_window = Window.partitionBy("digest")
    partition_stats = hashed.groupBy("digest", "part").agg(
        F.max("standing").alias("best"), count("*").alias("group_size")
    )
    group_stats = partition_stats.withColumns(
        {
            "best": F.max("best").over(digest_window),
            "group_size": F.sum("group_size").over(digest_window),
        }
    )
    combined = singletons.unionByName(hashed.join(group_stats, ["digest", "part"]))
    flagged = combined.withColumns(
        {"keep_id": col("best.doc_id"), "kept": expr("best.place = standing.place")}
    )
    return unpack_rows(flagged, "keep_id", "group_size", "kept", "settled_by")


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = fold_ascii,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with all columns unchanged.

    Only rows that reach the digest stage are shuffled, and at most one per group from each task.
    """
    rows = _compute_dedup_keys(docs, normalise, prefix_chars)
    deduplicated = (
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(max_by("row", struct("row.doc_id")).alias("row"))
    )
    return unpack_rows(
        rows.where("settled_by <> 'digest'")
        .select("row")
        .union(deduplicated.select("row"))
    )


def _compute_dedup_keys(
    docs: DataFrame, normalise: Normaliser, prefix_chars: int
) -> DataFrame:
    """Return each input ``row`` with its ``settled_by`` stage and, if it reaches the last stage, its ``digest``."""
    text = coalesce("text", lit(""))
    length = octet_length(text)
    prefix = normalise(substring(text, 1, prefix_chars))
    rows = pack_rows(
        docs, text=text, length=xxhash64(length), prefix=xxhash64(length, prefix)
    )

    hashes = checkpoint(rows.select("length", "prefix"))
    length_filter = _build_duplicate_bloom_filter(hashes, "length")
    prefix_filter = _build_duplicate_bloom_filter(
        _probe_bloom_filter(hashes, "length", length_filter).where("shares_length"),
        "prefix",
    )

    probed = _probe_bloom_filter(
        _probe_bloom_filter(rows, "length", length_filter), "prefix", prefix_filter
    )
    stage = (
        when(~col("shares_length"), "length")
        .when(~col("shares_prefix"), "prefix")
        .otherwise("digest")
    )
    digest = when(stage == "digest", unhex(sha2(normalise(col("text")), 256)))
    return probed.select("row", stage.alias("settled_by"), digest.alias("digest"))


def _build_duplicate_bloom_filter(hashes: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the hashes that occur more than once in column ``key``, as one row per word."""
    duplicates = hashes.groupBy(key).count().where("count > 1")
    return checkpoint(
        duplicates.groupBy(_bloom_word_index(key).alias("slot")).agg(
            bit_or(_bloom_bit_mask(key)).alias("word")
        )
    )


def _probe_bloom_filter(rows: DataFrame, key: str, words: DataFrame) -> DataFrame:
    """Add ``shares_<key>``, which is false only if the row's hash is definitely not in the Bloom filter."""
    joined = rows.withColumn("slot", _bloom_word_index(key)).join(
        broadcast(words), "slot", "left"
    )
    return joined.withColumn(
        f"shares_{key}",
        _bloom_bit_mask(key).eqNullSafe(col("word").bitwiseAND(_bloom_bit_mask(key))),
    ).drop("word")


def _bloom_word_index(key: str) -> Column:
    return pmod(shiftright(key, 18), lit(FILTER_WORDS))


def _bloom_bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
