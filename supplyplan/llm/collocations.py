"""Mine collocations: frequent phrases whose parts rarely occur independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    size,
    spark_partition_id,
    split,
    struct,
)

from supplyplan.llm.frames import join_by_size
from supplyplan.llm.phrases import SHARD_BYTES, count_frequent_phrases
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.ordering import number_rows, get_top_n_per_key

MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per language, from ``count_frequent_phrases``.

    A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Its ``score`` is the
    minimum of ``floor(1000000 * a * a / (l * r))`` over all splits, computed exactly; ties go to the
    first split. A phrase is dropped if a longer frequent phrase contains it and occurs at least
    ``nested_percent`` percent as often. ``rank`` is ordered by score, then by ``a``, both
    descending, then by the phrase's bytes. ``n`` is the language's total word count.

    Nulls, empty and very long texts, duplicate rows, empty tables and extra columns are handled as in
    ``count_frequent_phrases``.
    """
    counts = count_frequent_phrases(docs, min_count, max_words, shard_bytes)
    candidates = counts.phrases.where("contains(phrase, ' ')").withColumnRenamed(
        "count", "a"
    )
    scored = _score_weakest_splits(
        _drop_nested_phrases(candidates, nested_percent), counts.phrases
    )
    ranked = join_by_size(_top_n_per_language(scored, top), counts.languages, ["lang"])
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    subphrases_sql = """flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))))"""
    longer_phrases = candidates.withColumn("words", split("phrase", " ")).where(
        "size(words) > 2"
    )
    subphrases = longer_phrases.selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "a AS longer"
    )
    max_counts = (
        union_all(candidates, subphrases)
        .groupBy("lang", "phrase")
        .agg(*(F.max(c).alias(c) for c in ("a", "longer")))
    )
    return max_counts.where(f"longer IS NULL OR 100 * longer < {percent} * a").drop(
        "longer"
    )


def _score_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Every part of a frequent phrase is also frequent, so its count is always present in ``phrases``.
    """
    splits = candidates.withColumn("n_words", size(split("phrase", " ")))
    splits = splits.withColumn("k", expr("explode(sequence(1, n_words - 1))"))
    for side, index_sql in {"l": "k", "r": "k - n_words"}.items():
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        splits = equi_join(
            parts,
            phrases.selectExpr("lang", "phrase AS part", f"count AS {side}"),
            ["lang", "part"],
        )
    score = expr(
        f"(CAST(a AS DECIMAL(38)) * a * {MAX_SCORE}) div (CAST(l AS DECIMAL(38)) * r)"
    )
    min_split = F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _top_n_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language.

    Each partition emits only its local top N. These are ranked in evenly sized partitions rather than one per language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    local_top = get_top_n_per_key(
        scored.withColumn("task", spark_partition_id()),
        ["lang", "task"],
        order,
        top,
        "rank",
    )
    return number_rows(local_top.drop("rank"), ["lang"], order, "rank").where(
        col("rank") <= top
    )
