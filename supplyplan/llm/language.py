"""Language identification that combines a document's text with its source metadata.

By Bayes' rule, the posterior of a language is proportional to the product of

- the likelihood of the text under the language's byte-trigram model,
- a prior from the other documents on the same host, smoothed towards the priors of its domain, its
  top-level domain and the whole corpus, and
- the likelihood of the language tag declared in the markup, estimated from the corpus.

The text likelihood dominates for long texts, while the metadata matters more for short ones.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from supplyplan.llm.addresses import extract_host, extract_host_suffix
from supplyplan.llm.frames import (
    fields,
    configure_arrow_batch_size,
    pack_rows,
    make_text_udf,
    sample_per_label,
    unpack_rows,
)
from supplyplan.llm.spans import bind
from supplyplan.llm.words import LETTERS, Ragged, chunk_texts, translate_bytes
from supplyplan.operators.joins import equi_join
from supplyplan.storage import checkpoint_with_stats

UNDETERMINED = "und"

# Trigrams are hashed to this many bits. An extra sentinel bucket marks positions outside any word.
BUCKET_BITS = 16
NO_TRIGRAM_BUCKET = 2**BUCKET_BITS

# Size limit for the broadcast model. A label set that would exceed it is rejected, never truncated.
MAX_MODEL_BYTES = 2**29

# Fraction of each language's probability mass that is spread uniformly to cover unseen trigrams.
SMOOTHING = 0.05

# Each byte appears in three overlapping trigrams, so they are strongly correlated.
TRIGRAM_WEIGHT = 1 / 3

MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,8};"
)
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, one row per language. The last row, ``und``, is a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled: DataFrame, max_documents: int = 20_000
) -> LanguageModel:
    """Fit a trigram model on the full ``text`` of at most ``max_documents`` document IDs per ``lang``.

    Every label, however rare, becomes a language and adds 256 KB to the model. Null and ``und`` labels
    are ignored, as are labels with no text. If no labels remain, every text is classified as undetermined.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(NO_TRIGRAM_BUCKET + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_texts(texts):
                    counts[language.as_py()] += np.bincount(
                        _hash_trigrams(texts[chunk]).values,
                        minlength=NO_TRIGRAM_BUCKET + 1,
                    )
        for language, trigram_counts in counts.items():
            seen = np.flatnonzero(trigram_counts[:NO_TRIGRAM_BUCKET])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "trigram": seen,
                    "count": trigram_counts[seen],
                }
            )

    configure_arrow_batch_size(labelled.sparkSession)
    training_docs = labelled.select("doc_id", "lang", "text").where(
        col("lang") != UNDETERMINED
    )
    if (
        num_labels := training_docs.select("lang").distinct().count()
    ) * 4 * NO_TRIGRAM_BUCKET > MAX_MODEL_BYTES:
        raise ValueError(
            f"lang has {num_labels} different labels, whose model would take over {MAX_MODEL_BYTES} bytes"
        )
    sample = sample_per_label(training_docs, "lang", max_documents, "doc_id")
    partial_counts = sample.select("lang", "text").mapInArrow(
        count_trigrams, "lang string, trigram long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages) + 1, NO_TRIGRAM_BUCKET))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["trigram"].to_numpy()
    ] = totals["count"].to_numpy()
    counts[-1] = 1
    probabilities = (1 - SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / NO_TRIGRAM_BUCKET
    log_probabilities = np.pad(np.log(probabilities), ((0, 0), (0, 1))).astype(
        np.float32
    )
    return LanguageModel((*languages.to_pylist(), UNDETERMINED), log_probabilities)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Add the visible ``text``, ``host`` and ``declared`` language, extracted from ``url`` and ``html``.

    A null URL gives an empty host. Null HTML gives null ``text`` and ``declared``; HTML without a
    language tag gives an empty ``declared``. Pages are never truncated, and duplicate rows are
    retained. Input columns are preserved unless an output column has the same name.
    """
    features = pack_rows(
        pages,
        text=regexp_replace("html", MARKUP_PATTERN, " "),
        host=regexp_replace(extract_host(col("url")), r"^.*@|:\d*$", ""),
        declared=regexp_extract("html", HTML_LANG_PATTERN, 1),
    )
    return unpack_rows(features, "text", "host", "declared")


def with_text_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_trigrams`` and ``likelihoods``, the log-likelihood of the full ``text`` under each language.

    Digits, ASCII punctuation and ASCII case are ignored. A text that is null or has no letters
    has no trigrams and scores equally for all languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_texts(texts: pa.Array) -> pa.StructArray:
        trigrams = _hash_trigrams(texts)
        sums = [
            trigrams.reduce(np.add, log_probs.take(trigrams.values))
            for log_probs in broadcast_log_probs.value
        ]
        flat_scores = TRIGRAM_WEIGHT * np.stack(sums, axis=1).astype(np.float64).ravel()
        likelihoods = Ragged.of_sizes(
            flat_scores, np.full(len(texts), len(sums))
        ).to_arrow()
        counts = trigrams.reduce(
            np.add, (trigrams.values != NO_TRIGRAM_BUCKET).astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [counts, likelihoods], ["n_trigrams", "likelihoods"]
        )

    scores = make_text_udf(score_texts, "n_trigrams int, likelihoods array<double>")(
        "text"
    )
    return unpack_rows(
        pack_rows(docs, text=col("text")).select("row", fields(scores)),
        "n_trigrams",
        "likelihoods",
    )


def predict_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Add the most likely ``language``, its posterior ``confidence`` and an ``accepted`` flag.

    ``docs`` is scanned twice and must have text likelihoods, a ``host`` and a ``declared`` language
    tag; the last two may be null or empty. Priors are leave-one-out estimates from all rows with text,
    and each level is smoothed towards its parent with a pseudocount of ``prior_strength`` documents.

    A row is accepted if it has letters, fits a known language better than ``und`` and reaches
    ``min_confidence``. Ties go to the language that sorts first. Duplicate rows each count towards the
    priors and get the same result. Input columns are preserved unless an output column has the same name.
    """
    num_languages = len(model.languages)
    text_probs = when(col("n_trigrams") > 0, _softmax(col("likelihoods"))).otherwise(
        array_repeat(lit(0.0), num_languages)
    )
    tag = regexp_extract(lower("declared"), "^([a-z]{2,3})(?![a-z])", 1)
    features = pack_rows(
        docs,
        host=coalesce("host", lit("")),
        declared=coalesce(tag, lit("")),
        n_trigrams=col("n_trigrams"),
        likelihoods=col("likelihoods"),
        votes=text_probs,
    )

    def sum_votes(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            array(*(F.sum(col("votes")[i]) for i in range(num_languages))).alias(
                output_col
            )
        )

    def smooth_prior(level: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            f"{level}_votes",
            "votes",
            lambda total, row_vote: greatest(total - row_vote, lit(0.0)),
        )
        return _normalise_weights(
            zip_with(
                other_votes,
                parent_prior,
                lambda count, parent_prob: count + prior_strength * parent_prob,
            )
        )

    levels = {
        "domain": extract_host_suffix(col("host"), 2),
        "suffix": extract_host_suffix(col("host"), 1),
    }
    grouped_votes = checkpoint_with_stats(
        sum_votes(features, "votes", "host", "declared")
    ).withColumns(levels)
    host_votes = sum_votes(grouped_votes, "host_votes", "host", *levels)
    for level in levels:
        host_votes = equi_join(
            host_votes, sum_votes(grouped_votes, f"{level}_votes", level), [level]
        )
    corpus_votes = np.array(
        [
            (votes or 0) + 1 / num_languages
            for votes in sum_votes(grouped_votes, "votes").first()[0]
        ]
    )
    corpus_prior = lit((corpus_votes / corpus_votes.sum()).tolist())

    # Safe to broadcast: tags have two or three letters, so there are fewer than 20,000.
    tag_votes = broadcast(sum_votes(grouped_votes, "declared_votes", "declared"))
    joined = equi_join(features, checkpoint_with_stats(host_votes), ["host"]).join(
        tag_votes, "declared"
    )
    host_prior = smooth_prior(
        "host", smooth_prior("domain", smooth_prior("suffix", corpus_prior))
    )
    prior = when(col("host") == "", corpus_prior).otherwise(host_prior)
    probs_given_tag = when(col("declared") == "", corpus_prior).otherwise(
        smooth_prior("declared", corpus_prior)
    )
    tag_likelihood = zip_with(
        probs_given_tag,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    metadata_scores = zip_with(prior, tag_likelihood, lambda a, b: log(a * b))
    scored = joined.withColumn(
        "posterior",
        _softmax(zip_with("likelihoods", metadata_scores, lambda a, b: a + b)),
    )
    confidence = array_max("posterior")
    language = element_at(
        lit(list(model.languages)), array_position("posterior", confidence).cast("int")
    )
    accepted = (
        (col("n_trigrams") > 0)
        & (language != UNDETERMINED)
        & (confidence >= min_confidence)
    )
    prediction = struct(
        language.alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
    )
    return unpack_rows(
        scored.select("row", fields(prediction)), "language", "confidence", "accepted"
    )


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of the trigram centred on each byte of a word."""
    text = translate_bytes(texts, LETTERS)
    padded = np.pad(text.values, 1, constant_values=ord(" ")).astype(np.uint32)
    codes = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = codes * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return Ragged(
        np.where(text.values == ord(" "), NO_TRIGRAM_BUCKET, buckets).astype(np.intp),
        text.bounds,
    )


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shift_and_exponentiate(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return _normalise_weights(bind(logits, shift_and_exponentiate))
