"""Toxicity scoring with two full-vocabulary interpolated Kneser-Ney trigram models, one per class.

For each class, given a context ``h`` and its lower-order context ``h'``::

    P(w | h) = (c(h w) + types(h) * P(w | h')) / (c(h *) + types(h))

``c`` is the class count: the class's share of an n-gram's count after a discount of one. As in
Kneser-Ney, lower-order n-grams use continuation counts (the number of distinct preceding words).
``types``, the number of distinct words following the context, is the backoff count for both classes.

A toxic document consists mostly of ordinary words, and sampling noise in their counts would outweigh
the few informative ones. Each n-gram's class proportions are therefore shrunk towards those of its
lower-order n-gram, and approach the observed proportions only as evidence accumulates. Rare n-grams
are about equally likely under both models, while insults stand out, whether words or fixed phrases.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    when,
)

from supplyplan.llm.frames import (
    fields,
    join_by_size,
    configure_arrow_batch_size,
    pack_rows,
    make_text_udf,
    sample_per_label,
    unpack_rows,
)
from supplyplan.llm.words import ALPHANUMERIC, Ragged, hash_words, chunk_texts, mix64
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.storage import checkpoint, scratch_tables

Checkpointer = Callable[[DataFrame], DataFrame]

# Columns holding a trigram's 64-bit word hashes. START pads the beginning of a text; ANY fills unused positions.
TRIGRAM_COLUMNS = ("first", "second", "third")
START, ANY = 0, 1

# Uniform word probability that unigrams back off to in both classes.
UNSEEN_WORD_PROBABILITY = 2.0**-24

# Prior odds that an n-gram is more toxic than its lower-order n-gram, and the latter's pseudo-count in that case.
DISTINCTIVE_PRIOR_ODDS = 1e-3
BACKOFF_WEIGHT = 2

# Models with up to this many entries (32 bytes each) are broadcast. Larger ones are joined to the texts.
MAX_BROADCAST_ENTRIES = 2_000_000

# One in this many labelled texts is held out from training for score calibration.
CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, plus a linear calibration from their log-likelihood ratio to the log-odds of toxicity.

    ``entries`` holds the ``ordinary`` and ``toxic`` class counts for each n-gram ``key``, and the
    summed class counts and ``types`` for each context. Missing keys have class counts of exactly 0.
    """

    entries: DataFrame
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 5_000
) -> ToxicityModel:
    """Fit a model on the full ``text`` of up to ``max_per_class`` document ids per ``toxic`` value in ``labels``.

    No words or n-grams are pruned. Null ids and labels are ignored, and an id with conflicting labels
    is treated as toxic. Texts are deduplicated, as are trigrams within a text. With only one class,
    every text scores roughly the fraction of toxic labels; with no labels, 0.12.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    with scratch_tables(spark) as save:
        valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
        doc_labels = save(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sample = broadcast(
            sample_per_label(doc_labels, "toxic", max_per_class, "doc_id")
        )
        labelled = save(
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        is_holdout = crc32("text") % CALIBRATION_MODULUS == 0
        entries = checkpoint(_estimate_ngram_entries(labelled.where(~is_holdout), save))

        # Weight each class by its inverse sampling rate to restore the original class balance.
        weights = {
            toxic: max(count / max_per_class, 1)
            for toxic, count in doc_labels.groupBy("toxic").count().collect()
        }
        holdout = _with_log_ratios(labelled.where(is_holdout), entries).select(
            "log_ratio", "toxic"
        )
        ratios, toxic = holdout.toArrow().drop_null().to_pandas().to_numpy(float).T
    return ToxicityModel(
        entries,
        *_calibrate(ratios, toxic, np.array([weights[label] for label in toxic])),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-word ``log_ratio`` and a ``toxicity`` score from 0 to 1, computed over each full ``text``.

    Texts that are null or have no words get a null ratio and a toxicity of 0. Rows are scored
    independently, including very long texts and duplicates. Input columns are preserved unless an
    output column has the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored = _with_log_ratios(pack_rows(docs, text=col("text")), model.entries)
    probability = 1 / (1 + exp(-(model.slope * col("log_ratio") + model.intercept)))
    return unpack_rows(
        scored.withColumn("toxicity", coalesce(probability, lit(0.0))),
        "log_ratio",
        "toxicity",
    )


def _estimate_ngram_entries(training: DataFrame, save: Checkpointer) -> DataFrame:
    """Build the model entries. Each step pre-aggregates before shuffling, so a frequent word costs one row per task."""
    counts = {3: save(_count_trigrams(training))}
    for order in (2, 1):
        by_suffix = counts[order + 1].groupBy(*TRIGRAM_COLUMNS[-order:])
        counts[order] = save(
            by_suffix.agg(F.count("*").alias("n"), expr("sum(toxic / n) AS toxic"))
        )
    base_rate = (
        counts[1]
        .agg(expr("coalesce((sum(toxic) + 0.5D) / (sum(n) + 1), 0.5D)"))
        .first()[0]
    )

    fractions, entries = {}, []
    for order in (1, 2, 3):
        repeated = counts[order].where("n > 1").withColumn("backoff", lit(base_rate))
        for lower_order, lower_fractions in fractions.items():
            joined = equi_join(
                repeated,
                lower_fractions.select(*TRIGRAM_COLUMNS[-lower_order:], "share"),
                TRIGRAM_COLUMNS[-lower_order:],
                "left",
            )
            repeated = joined.withColumn("backoff", coalesce("share", "backoff")).drop(
                "share"
            )
        fractions[order] = save(
            repeated.withColumn(
                "share",
                _estimate_toxic_fraction(col("n"), col("toxic"), col("backoff")),
            )
        )
        lifts = {
            "ordinary": (1 - col("share")) / (1 - base_rate),
            "toxic": col("share") / base_rate,
        }
        class_counts = fractions[order].withColumns(
            {name: (col("n") - 1) * lift for name, lift in lifts.items()}
        )
        entries += [
            class_counts.select(*TRIGRAM_COLUMNS[-order:], *lifts),
            _aggregate_context_counts(
                class_counts, counts[order], TRIGRAM_COLUMNS[-order:-1]
            ),
        ]

    @arrow_udf("long")
    def compute_key(first: pa.Array, second: pa.Array, third: pa.Array) -> pa.Array:
        return pa.array(
            _hash_ngram(first.to_numpy(), second.to_numpy(), third.to_numpy())
        )

    all_entries = union_all(*entries).fillna(ANY, TRIGRAM_COLUMNS).fillna(1, "types")
    return all_entries.select(
        compute_key(*TRIGRAM_COLUMNS).alias("key"), "ordinary", "toxic", "types"
    )


def _aggregate_context_counts(
    class_counts: DataFrame, ngram_counts: DataFrame, context_cols: tuple[str, ...]
) -> DataFrame:
    """For each context in ``class_counts``, sum the counts and add ``types``, its number of distinct next words."""
    sums = class_counts.groupBy(*context_cols).agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    if not context_cols:
        return sums.dropna().withColumn("types", lit(ngram_counts.count()))
    joined = join_by_size(
        ngram_counts.select(*context_cols), checkpoint(sums), context_cols
    )
    return joined.groupBy(*sums.columns).agg(F.count("*").alias("types"))


def _estimate_toxic_fraction(n: Column, toxic: Column, backoff: Column) -> Column:
    """Estimate an n-gram's toxic fraction by shrinking ``toxic / n`` towards the lower-order fraction ``backoff``.

    The Bayesian information criterion (BIC) gives the odds that the n-gram differs from its lower-order
    n-gram. The estimate is floored at ``backoff``, since harmless phrases should not offset an insult.
    """

    def log_ratio_term(count: Column, expected_fraction: Column) -> Column:
        return when(count > 0, count * log(count / (n * expected_fraction))).otherwise(
            0.0
        )

    log_odds = (
        log_ratio_term(toxic, backoff)
        + log_ratio_term(n - toxic, 1 - backoff)
        - log1p(n) / 2
        + math.log(DISTINCTIVE_PRIOR_ODDS)
    )
    distinctive_fraction = greatest(
        (toxic + BACKOFF_WEIGHT * backoff) / (n + BACKOFF_WEIGHT), backoff
    )
    return least(
        backoff + (distinctive_fraction - backoff) / (1 + exp(-log_odds)), lit(1 - 1e-9)
    )


def _count_trigrams(labelled: DataFrame) -> DataFrame:
    """Return each trigram's document frequency across all texts (``n``) and toxic texts (``toxic``)."""

    def extract_distinct_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = hash_words(batch["text"][chunk], ALPHANUMERIC)
                trigrams = pa.table(
                    [words.rows, *_extract_trigrams(words)], ["text", *TRIGRAM_COLUMNS]
                )
                distinct = trigrams.group_by(
                    trigrams.column_names, use_threads=False
                ).aggregate([])
                labels = batch["toxic"][chunk].take(distinct["text"])
                yield from distinct.select(TRIGRAM_COLUMNS).append_column(
                    "toxic", labels
                ).to_batches()

    doc_trigrams = labelled.mapInArrow(
        extract_distinct_trigrams, "first long, second long, third long, toxic boolean"
    )
    return doc_trigrams.groupBy(*TRIGRAM_COLUMNS).agg(
        F.count("*").alias("n"), count_if("toxic").cast("double").alias("toxic")
    )


def _with_log_ratios(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``log_ratio`` for each ``text``. If the model is too large to broadcast, join each text to the entries it needs."""
    if entries.count() <= MAX_BROADCAST_ENTRIES:
        broadcast_table = docs.sparkSession.sparkContext.broadcast(
            _build_lookup_table(entries.toArrow())
        )
        ratio = make_text_udf(
            lambda texts: _compute_log_ratios(texts, broadcast_table.value), "double"
        )("text")
        return docs.select("*", fields(struct(ratio.alias("log_ratio"))))

    def extract_lookup_keys(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, ALPHANUMERIC)
        keys = np.column_stack(
            [key for pair in _iter_context_and_ngram_keys(words) for key in pair]
        )
        return Ragged(keys.ravel(), words.bounds * keys.shape[1]).to_arrow()

    @arrow_udf("double")
    def score_batch(texts: pa.Array, doc_entries: pa.Array) -> pa.Array:
        return _compute_log_ratios(
            texts,
            _build_lookup_table(pa.Table.from_struct_array(doc_entries.flatten())),
        )

    indexed_docs = checkpoint(docs.withColumn("place", monotonically_increasing_id()))
    keys = array_distinct(make_text_udf(extract_lookup_keys, "array<long>")("text"))
    matched = equi_join(
        indexed_docs.select("place", explode(keys).alias("key")), entries, ["key"]
    )
    doc_entries = matched.groupBy("place").agg(
        collect_list(struct(*entries.columns)).alias("entries")
    )
    return indexed_docs.join(doc_entries, "place", "left").select(
        *docs.columns, score_batch("text", "entries").alias("log_ratio")
    )


def _build_lookup_table(entries: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Return a key index and a count matrix whose last row is the default for missing keys."""
    keys, first_indices = np.unique(entries["key"], return_index=True)
    counts = np.column_stack(
        [
            entries[name].to_numpy()[first_indices]
            for name in ("ordinary", "toxic", "types")
        ]
    )
    return pd.Index(keys), np.vstack((counts, [0, 0, 1]))


def _compute_log_ratios(
    texts: pa.Array, table: tuple[pd.Index, np.ndarray]
) -> pa.Array:
    """Return each text's per-word log-likelihood ratio of toxic to ordinary, or null if it has no words."""
    (keys, counts), words, probabilities = (
        table,
        hash_words(texts, ALPHANUMERIC),
        UNSEEN_WORD_PROBABILITY,
    )
    for pair in _iter_context_and_ngram_keys(words):
        context, ngram = (
            counts.take(keys.get_indexer(lookup_keys), axis=0) for lookup_keys in pair
        )
        probabilities = (ngram[:, :2] + context[:, 2:] * probabilities) / (
            context[:, :2] + context[:, 2:]
        )
    sums = words.reduce(np.add, np.log(probabilities[:, 1] / probabilities[:, 0]))
    # Round so that floating-point error does not rank texts with equal per-word ratios by length.
    return pa.array(
        np.round(sums / np.maximum(words.sizes, 1), 9), mask=words.sizes == 0
    )


def _iter_context_and_ngram_keys(
    words: Ragged,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of each word's context and of the n-gram ending at that word, from unigrams to trigrams."""
    first, second, third = _extract_trigrams(words)
    wildcard = np.full_like(third, ANY)
    for context in ((wildcard, wildcard), (wildcard, second), (first, second)):
        context_hash = _hash_ngram(*context, 0)
        yield context_hash + ANY, context_hash + third


def _hash_ngram(
    first: np.ndarray, second: np.ndarray, third: np.ndarray | int
) -> np.ndarray:
    return mix64(mix64(first) + second) + third


def _extract_trigrams(words: Ragged) -> list[np.ndarray]:
    """Return the trigram ending at each word as three columns, left-padding each text with ``START``."""
    columns = [words.values]
    for _ in TRIGRAM_COLUMNS[1:]:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][words.bounds[:-1][words.sizes > 0]] = START
    return columns


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept. A small L2 penalty keeps them finite for separable classes."""
    if not len(ratios):
        return 0.0, -2.0
    centre = np.median(ratios)
    scale = max(ratios.std(), 1e-3)
    design = np.column_stack(((ratios - centre) / scale, np.ones(len(ratios))))
    l2_penalty = 0.01

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * coef @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ coef))
        hessian = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probabilities)) - l2_penalty * coef
        )
        coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coef[0] / scale), float(coef[1] - coef[0] * centre / scale)
