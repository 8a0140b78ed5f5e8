"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from supplyplan.llm.postings import find_phrases, index_terms, write_index
from supplyplan.llm.spans import total_span_length, merged
from supplyplan.storage import checkpoint, get_shared_folder


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Extract the distinct word n-grams from each item's ``text``, as phrases named by its ``item_id``.

    An item with fewer than ``ngram_size`` words yields one phrase; an item without words yields none.
    """
    items = benchmark.select(
        col("item_id").alias("name"), explode(array(index_terms("text"))).alias("terms")
    )
    start_positions = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(
        start_positions, lambda start: F.slice("terms", start, ngram_size)
    )
    return (
        items.where(size("terms") > 0)
        .select("name", explode(ngrams).alias("terms"))
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    ngram_size: int = 13,
    slop: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Match each document's full ``text`` against the benchmark's n-grams of ``ngram_size`` words.

    Returns one row per row of ``docs``, including duplicates and null keys, with:

    - the key and ``n_words``; a null or empty text has no words and is not contaminated,
    - ``hit_spans``, the word spans covered by exact n-gram matches, and ``n_hit``, their word count,
    - ``n_near``, the number of words covered by matches with up to ``slop`` inserted words,
    - ``items``, the sorted, distinct ids, as strings, of items with an exact match; an item with a
      null id counts toward the hits but is not listed, and
    - ``contaminated``, true if ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    The temporary index is deleted afterwards. To reuse an index across benchmarks, call ``write_index``.
    """
    with get_shared_folder(docs.sparkSession).scratch() as temp_dir:
        matches = find_phrases(
            write_index(docs, temp_dir, key),
            extract_benchmark_ngrams(benchmark, ngram_size),
            slop,
        )
        df = matches.withColumn(
            "exact", F.filter("matches", lambda match: match["exact"])
        )
        df = df.withColumn("hit_spans", merged(col("exact"))).withColumn(
            "n_hit", total_span_length(col("hit_spans"))
        )
        report = df.select(
            col("key").alias(key),
            "n_words",
            "hit_spans",
            "n_hit",
            total_span_length(merged(col("matches"))).alias("n_near"),
            sort_array(array_compact(array_distinct(col("exact")["name"]))).alias(
                "items"
            ),
            expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated"
            ),
        )
        return checkpoint(report)
