"""Mix sources to target weights using capped water-filling.

Each source's target is a common level times its weight, capped at a maximum number of epochs.
The target is met by full passes over the source plus a seeded sample for the remainder. The sample is
defined by one cutoff per source, so the documents themselves are never sorted or grouped by source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    try_divide,
    when,
    xxhash64,
)

from supplyplan.llm.frames import pack_rows, unpack_rows
from supplyplan.operators.joins import equi_join
from supplyplan.operators.ordering import number_rows
from supplyplan.storage import checkpoint_with_stats, scratch_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A document's sample key (``draw``) is a seeded hash with this many digits in this base.
SAMPLE_KEY_DIGITS = 3
SAMPLE_KEY_BASE = 2048


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    whole_documents: bool = True,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of words ``taken`` from each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``. The
    sources share ``budget`` times the total corpus size, or get their caps if those sum to less.
    With ``whole_documents``, a source misses its target by at most half a document. Otherwise one
    document per source is truncated to meet the target word count exactly.

    Null is treated as a regular source. Duplicate weights for a source are summed; a source with a missing
    or non-positive weight gets no allocation. A null or negative size counts as 0. Rows with the same
    source and ID, including null IDs, are sampled together. The result depends on the seed but not on
    partitioning. Input columns are preserved unless an output column has the same name.
    """
    return apply_mix(
        docs, plan_mix(docs, weights, budget, max_epochs, seed), seed, whole_documents
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build and checkpoint the plan for ``mix_sources``: one row per source with its target, full passes and cutoff."""
    with scratch_tables(docs.sparkSession) as save:
        sample_keys = save(_with_sample_keys(docs, seed).drop("row"))
        sizes_and_weights = sample_keys.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        agg_exprs = (
            expr("coalesce(sum(size), 0) AS source_size"),
            expr("greatest(sum(weight), 0D) AS weight"),
        )
        targets = allocate_source_targets(
            save(sizes_and_weights.groupBy("source").agg(*agg_exprs)),
            budget,
            max_epochs,
        )
        passes = targets.selectExpr(
            "source",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        cutoffs = _compute_sampling_cutoffs(
            sample_keys, passes.select("source", "rest")
        )
        return checkpoint_with_stats(
            equi_join(passes, cutoffs, ["source"], "left", match_nulls=True)
        )


def apply_mix(
    docs: DataFrame, plan: DataFrame, seed: int = 0, whole_documents: bool = True
) -> DataFrame:
    """Apply the plan for ``mix_sources``. A whole document's repeat count does not depend on its ``size``."""
    cutoff_fraction_sql = "round(share)" if whole_documents else "share"
    sampled_words_sql = f"CASE WHEN draw < cut THEN size WHEN draw = cut THEN bigint(round(size * {cutoff_fraction_sql})) ELSE 0 END"
    joined = equi_join(
        _with_sample_keys(docs, seed), plan, ["source"], match_nulls=True
    )
    return unpack_rows(
        joined.withColumn("taken", expr(f"passes * size + {sampled_words_sql}")),
        "source_size",
        "target",
        "taken",
    )


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and non-negative ``weight``.

    Each iteration clamps the sources that reach their cap and redistributes the remaining budget.
    An iteration is one aggregation returning a single row, so this scales to any number of sources.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = next_level


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per repetition of a document, with a zero-based ``epoch``.

    Documents with no words taken are dropped. A partial repetition is truncated to its leading words.
    """
    repetitions = ceil(try_divide("taken", "size")).cast("int")
    rows = pack_rows(
        mix,
        text=col("text"),
        size=col("size"),
        taken=col("taken"),
        repetitions=repetitions,
    )
    repeated = rows.where("repetitions > 0").withColumn(
        "epoch", explode(expr("sequence(0, repetitions - 1)"))
    )
    remaining_words = col("taken") - col("epoch") * col("size")
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, remaining_words.cast("int")), ""
    )
    text = when(remaining_words < col("size"), truncated_text).otherwise(col("text"))
    return unpack_rows(
        repeated.withColumn("row", col("row").withField("text", text)), "epoch"
    )


def _with_sample_keys(docs: DataFrame, seed: int) -> DataFrame:
    return pack_rows(
        docs,
        source=col("source"),
        size=greatest(col("size").cast("long"), lit(0)),
        draw=pmod(
            xxhash64(lit(seed), "doc_id"), lit(SAMPLE_KEY_BASE**SAMPLE_KEY_DIGITS)
        ),
    )


def _compute_sampling_cutoffs(
    sample_keys: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's sample key ``cut`` at which ``rest`` words are reached, and the ``share`` to take at that key.

    The cutoff is found one digit at a time (radix select) from sums that are pre-aggregated before the
    shuffle. A window therefore holds at most one row per digit value, regardless of the source's size.
    """
    cutoffs = remainders.withColumn("cut", lit(0).cast("long"))
    for position in reversed(range(SAMPLE_KEY_DIGITS)):
        bucket_width = SAMPLE_KEY_BASE**position
        prefixes = sample_keys.selectExpr(
            "source",
            "size",
            f"draw div {bucket_width * SAMPLE_KEY_BASE} AS cut",
            f"draw div {bucket_width} AS finer",
        )
        candidates = equi_join(
            prefixes,
            cutoffs.select("source", "cut", "rest"),
            ["source", "cut"],
            match_nulls=True,
        )
        bucket_totals = candidates.groupBy("source", "rest", "finer").agg(
            F.sum("size").alias("words")
        )
        remainder_sql = "rest + words - sum(words) OVER (PARTITION BY source ORDER BY finer) AS rest"
        cutoffs = bucket_totals.selectExpr(
            "source", "finer AS cut", "words", remainder_sql
        ).where("rest >= 0 AND rest < words")
    return cutoffs.selectExpr("source", "cut", "rest / words AS share")
