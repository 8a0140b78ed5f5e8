"""Licence detection using a positional inverted index of the templates' rarest terms.

The first pass computes the document frequency of each template term. Each template is then indexed
by its anchors, the highest-IDF terms of its first key phrase. The second pass looks up the anchors in
each document and verifies only the candidate positions where all of a template's anchors align.
Neither pass shuffles any text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from supplyplan.llm.frames import (
    fields,
    configure_arrow_batch_size,
    pack_rows,
    make_text_udf,
    unpack_rows,
)
from supplyplan.llm.license_templates import TEMPLATES, LicenseTemplate
from supplyplan.llm.words import (
    ALPHANUMERIC,
    Ragged,
    hash_words,
    chunk_texts,
    concat_ranges,
)

ANCHORS_PER_TEMPLATE = 3
POSITIONS_PER_BATCH = 2048

SCAN_SCHEMA = "n_words long, licenses array<struct<template string, label string, start long, end long, score double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the template matches in the full ``text`` ordered by position.

    Case and ASCII punctuation are ignored. A template matches where all its key phrases appear
    verbatim and ``score``, the IDF-weighted fraction of its words found, reaches ``min_score``. Words and
    phrases may be up to ``slack`` words from their position in the template. ``start`` and ``end`` are
    the zero-based word offsets of the template's first key phrase. Every occurrence is reported.

    Rows are scanned independently, including duplicates. A null or empty text has no words and no
    matches. Input columns are preserved unless an output column has the same name.
    """
    hashed_templates = [
        hash_words(re.split("[{}]", template.text), ALPHANUMERIC)
        for template in templates
    ]
    for template, segments in zip(templates, hashed_templates):
        if len(segments) < 3 or not segments.sizes[1::2].all():
            raise ValueError(
                f"the template {template.name!r} needs key phrases, each with a word"
            )
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary = pd.Index(
        np.unique(np.concatenate([segments.values for segments in hashed_templates]))
    )
    index = _TemplateIndex(
        templates, hashed_templates, vocabulary, _compute_idf(docs, vocabulary)
    )
    scan_udf = make_text_udf(
        lambda texts: index.scan(texts, min_score, slack), SCAN_SCHEMA
    )
    scanned = pack_rows(docs, text=col("text")).select("row", fields(scan_udf("text")))
    return unpack_rows(scanned, "n_words", "licenses")


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the IDF of each vocabulary term over all documents. Collects one row per term to the driver."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = hash_words(batch["text"][chunk], ALPHANUMERIC)
                terms = vocabulary.get_indexer(words.values)
                doc_term_pairs = pd.unique(
                    (words.rows * vocab_size + terms)[terms >= 0]
                )
                doc_counts += np.append(
                    np.bincount(doc_term_pairs % vocab_size, minlength=vocab_size),
                    len(words),
                )
        yield pa.record_batch(
            {"term": np.arange(vocab_size + 1), "documents": doc_counts}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_doc_frequencies, "term long, documents long")
        .groupBy("term")
        .sum("documents")
    )
    doc_counts = np.zeros(vocab_size + 1)
    for term, total in totals.collect():
        doc_counts[term] = total
    return np.log1p((doc_counts[-1] + 1) / (doc_counts[:-1] + 1))


class _TemplateIndex:
    """Templates encoded as term IDs, with an inverted index from anchor term to (template, offset) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        hashed_templates: list[Ragged],
        vocabulary: pd.Index,
        idf: np.ndarray,
    ):
        self.names = pa.array([template.name for template in templates])
        self.labels = pa.array([template.label for template in templates])
        self.vocabulary, self.idf = vocabulary, idf
        self.wordings = [
            Ragged(vocabulary.get_indexer(segments.values), segments.bounds)
            for segments in hashed_templates
        ]
        postings = sorted(
            (segments[1][offset], template_id, offset)
            for template_id, segments in enumerate(self.wordings)
            for offset in np.argsort(-idf[segments[1]], kind="stable")[
                :ANCHORS_PER_TEMPLATE
            ]
        )
        terms, self.posted_templates, self.posted_offsets = np.array(postings).T
        # The extra last row is an empty posting list, selected by out-of-vocabulary words (term ID -1).
        self.postings = Ragged.of_sizes(
            terms, np.bincount(terms, minlength=len(vocabulary) + 1)
        )
        self.anchor_counts = np.bincount(self.posted_templates)

    def scan(self, texts: pa.Array, min_score: float, slack: int) -> pa.StructArray:
        words = hash_words(texts, ALPHANUMERIC)
        terms = Ragged(self.vocabulary.get_indexer(words.values), words.bounds)
        positions, template_ids = self._agreed_places(terms.values)
        scores = np.zeros(len(positions))
        for template_id in np.unique(template_ids):
            candidate_indices = np.flatnonzero(template_ids == template_id)
            for batch_indices in np.array_split(
                candidate_indices, len(candidate_indices) // POSITIONS_PER_BATCH + 1
            ):
                scores[batch_indices] = self._verify(
                    self.wordings[template_id], terms, positions[batch_indices], slack
                )
        is_match = (scores > 0) & (scores >= min_score)
        positions, template_ids, rows = (
            positions[is_match],
            template_ids[is_match],
            terms.row_at(positions[is_match]),
        )
        starts = positions - terms.bounds[rows]
        lengths = np.array([len(segments[1]) for segments in self.wordings])[
            template_ids
        ]
        matches = pa.StructArray.from_arrays(
            [
                self.names.take(template_ids),
                self.labels.take(template_ids),
                starts,
                starts + lengths,
                scores[is_match],
            ],
            ["template", "label", "start", "end", "score"],
        )
        matches_per_row = Ragged.of_sizes(
            matches, np.bincount(rows, minlength=len(terms))
        )
        return pa.StructArray.from_arrays(
            [terms.sizes, matches_per_row.to_arrow()], ["n_words", "licenses"]
        )

    def _agreed_places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase's start position and the template ID wherever all of a template's anchors align."""
        counts = self.postings.sizes[terms]
        anchor_positions = np.flatnonzero(counts)
        postings = concat_ranges(
            self.postings.bounds[terms[anchor_positions]], counts[anchor_positions]
        )
        starts = (
            np.repeat(anchor_positions, counts[anchor_positions])
            - self.posted_offsets[postings]
        )
        candidates, anchor_hits = np.unique(
            starts * len(self.wordings) + self.posted_templates[postings],
            return_counts=True,
        )
        positions, template_ids = np.divmod(candidates, len(self.wordings))
        is_aligned = (anchor_hits == self.anchor_counts[template_ids]) & (
            positions >= 0
        )
        return positions[is_aligned], template_ids[is_aligned]

    def _verify(
        self, segments: Ragged, terms: Ragged, positions: np.ndarray, slack: int
    ) -> np.ndarray:
        """Score one template at each candidate position, returning 0 where a key phrase is missing."""
        rows = terms.row_at(positions)[:, None]
        window_positions = (
            positions[:, None]
            - segments.bounds[1]
            + np.arange(-slack, len(segments.values) + slack)
        )
        in_bounds = (window_positions >= terms.bounds[rows]) & (
            window_positions < terms.bounds[rows + 1]
        )
        window_terms = np.where(
            in_bounds, terms.values.take(window_positions, mode="clip"), -1
        )
        term_matches = (
            sliding_window_view(window_terms, len(segments.values), axis=1)
            == segments.values
        )
        phrase_matches = [
            term_matches[:, :, start:end].all(axis=2)
            for start, end in zip(segments.bounds[1::2], segments.bounds[2::2])
        ]
        has_all_phrases = phrase_matches[0][:, slack] & np.all(
            [phrase.any(axis=1) for phrase in phrase_matches], axis=0
        )
        weights = self.idf[segments.values]
        return has_all_phrases * (
            1 - ~term_matches.any(axis=1) @ weights / weights.sum()
        )
