"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each row is a shard holding the postings for a few megabytes
of complete documents. As a result, frequent terms are spread across all shards, a phrase never spans
two shards, and postings are never shuffled during indexing or search.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType, StructType

from supplyplan.llm.frames import (
    ARROW_BATCH_BYTES,
    configure_arrow_batch_size,
    make_text_udf,
)
from supplyplan.llm.words import (
    ALPHANUMERIC,
    Ragged,
    hash_words,
    chunk_texts,
    concat_ranges,
    chunk_by_weight,
)
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.operators.ordering import add_window_columns
from supplyplan.storage import Folder, checkpoint

CANDIDATES_PER_STEP = 500_000

# Phrases are broadcast in blocks of this many words (about 30 MB). Each block requires a full index scan.
BLOCK_WORDS = 4_000_000

# Shard rows are large, so the Parquet writer must check its buffer size after every row.
INDEX_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

MATCHES_SCHEMA = "array<struct<start long, end long, name string, exact boolean>>"
SENTINEL_POSITION = 2**31

# Phrases of equal length: their names, and a matrix of term codes with one row per phrase.
PhraseGroup = tuple[pa.Array, np.ndarray]


def write_index(
    docs: DataFrame,
    location: Folder,
    key: str = "doc_id",
    shard_bytes: int = ARROW_BATCH_BYTES,
) -> DataFrame:
    """Index the full ``text`` of every row into a new ``shards`` table under ``location`` and return it.

    Each shard stores its document ``keys`` and ``sizes`` (in words), its ``terms`` and their ``counts``,
    and a flat ``places`` array of shard-relative positions grouped by term. Every row is a separate
    document, even if its key is duplicated or null. Null text is treated as empty.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in chunk_texts(batch["text"], shard_bytes):
                words = hash_words(batch["text"][shard], ALPHANUMERIC)
                term_ids, terms = pd.factorize(words.values)
                positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
                    np.int32
                )
                counts = np.bincount(term_ids).astype(np.int32)
                arrays = (words.sizes, terms, counts, positions, batch["key"][shard])
                yield pa.record_batch(
                    [pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays],
                    schema.names,
                )

    configure_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(
        "sizes array<long>, terms array<long>, counts array<int>, places array<int>"
    )
    schema.add("keys", ArrayType(docs.schema[key].dataType))
    shards = docs.select(col(key).alias("key"), "text").mapInArrow(
        index_partition, schema
    )
    return location.write_table(
        "shards",
        shards.withColumn("shard", monotonically_increasing_id()),
        **INDEX_WRITE_OPTIONS,
    )


def index_terms(text_col: str) -> Column:
    """Tokenize a text column into hashed index terms, ignoring case and ASCII punctuation."""
    return make_text_udf(
        lambda texts: hash_words(texts, ALPHANUMERIC).to_arrow(), "array<long>"
    )(text_col)


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the ``key``, ``n_words`` and sorted phrase ``matches`` of every indexed document.

    Each phrase has a ``name`` and ``terms`` from ``index_terms``; phrases with no terms never match. A
    phrase matches wherever its terms occur in order with at most ``slop`` intervening words in total,
    and the match is ``exact`` if there are none. ``start`` and ``end`` are zero-based word offsets.
    """
    configure_arrow_batch_size(index.sparkSession)
    valid_phrases = phrases.where(size("terms") > 0).select(
        col("name").cast("string"), "terms"
    )
    weight = "size(terms) + coalesce(octet_length(name), 0) div 8"
    with_totals = add_window_columns(
        valid_phrases, [], ["name", "terms"], totals={"words": weight}
    )
    blocks = checkpoint(
        with_totals.withColumn("block", expr(f"(words - 1) div {block_words}"))
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    results = [
        _search_phrase_block(index, blocks.where(col("block") == block), slop)
        for block in range(last_block + 1)
    ]
    matches = (
        union_all(*results)
        .groupBy("shard", "place")
        .agg(flatten(collect_list("matches")).alias("matches"))
    )
    documents = index.select(
        "shard", posexplode(arrays_zip("keys", "sizes")).alias("place", "document")
    )
    return equi_join(documents, matches, ["shard", "place"], "left").select(
        col("document.keys").alias("key"),
        col("document.sizes").alias("n_words"),
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def _search_phrase_block(index: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    """Broadcast one block of phrases, scan the index for matches, then unpersist the broadcast."""
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        _group_phrases_by_length(block.select("name", "terms").toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, *arrays in zip(*batch.columns):
                shard = _IndexShard(*(arr.values.to_numpy() for arr in arrays))
                for doc_idx, matches in shard.find(*broadcast_phrases.value, slop):
                    columns = [pa.repeat(shard_id, len(doc_idx)), doc_idx, matches]
                    yield pa.record_batch(columns, ["shard", "place", "matches"])

    shards = index.select("shard", "sizes", "terms", "counts", "places")
    matches_df = checkpoint(
        shards.mapInArrow(
            search_partition, f"shard long, place long, matches {MATCHES_SCHEMA}"
        )
    )
    broadcast_phrases.unpersist()
    return matches_df


def _group_phrases_by_length(block: pa.Table) -> tuple[np.ndarray, list[PhraseGroup]]:
    """Return a block's distinct terms and its phrases grouped by length."""
    term_lists = block["terms"].combine_chunks()
    names = block["name"].combine_chunks()
    codes, terms = pd.factorize(term_lists.flatten().to_numpy())
    phrases = Ragged.of_sizes(
        codes.astype(np.int32), term_lists.value_lengths().to_numpy()
    )
    groups = (
        (np.flatnonzero(phrases.sizes == length), np.arange(length))
        for length in np.unique(phrases.sizes)
    )
    return terms, [
        (names.take(rows), phrases.values[phrases.bounds[rows, None] + offsets])
        for rows, offsets in groups
    ]


class _IndexShard:
    """A searchable in-memory representation of one index row."""

    def __init__(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        positions: np.ndarray,
    ):
        self.documents = Ragged.of_sizes(positions, sizes)
        self.terms = pd.Index(terms)
        self.postings = Ragged.of_sizes(positions, counts)
        self.sorted_postings = np.append(
            self.postings.rows << 32 | positions, len(terms) << 32
        )

    def find(
        self, terms: np.ndarray, groups: list[PhraseGroup], slop: int
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield the indices of matching documents and their matches, in chunks of bounded size."""
        code_to_term_id = self.terms.get_indexer(terms)
        for names, codes in groups:
            candidates = np.flatnonzero((code_to_term_id >= 0)[codes].all(axis=1))
            term_ids = code_to_term_id[codes[candidates]]
            frequencies = self.postings.sizes[term_ids]
            for chunk in chunk_by_weight(
                frequencies.min(axis=1) * (slop + 1), CANDIDATES_PER_STEP
            ):
                phrase_idx, start, end = self._intersect(
                    term_ids[chunk], np.argsort(frequencies[chunk], axis=1), slop
                )
                doc_idx = self.documents.row_at(start)
                doc_start = self.documents.bounds[doc_idx]
                is_exact = end - start == term_ids.shape[1]
                matches = pa.StructArray.from_arrays(
                    [
                        start - doc_start,
                        end - doc_start,
                        names.take(candidates[chunk][phrase_idx]),
                        is_exact,
                    ],
                    ["start", "end", "name", "exact"],
                )
                matched_docs, counts = np.unique(doc_idx, return_counts=True)
                yield matched_docs, Ragged.of_sizes(matches, counts).to_arrow()

    def _intersect(
        self, term_ids: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the phrase index, start and end of every match for equal-length phrases, ordered by start.

        Candidate starts are the postings of each phrase's rarest term, minus its offset. The other terms
        filter them in order of increasing frequency, so frequent terms are probed only for the few remaining.
        """
        anchors = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        counts = self.postings.sizes[anchors]
        phrase_idx = np.repeat(np.arange(len(term_ids)), counts)
        exact_starts = (
            self.postings.values[concat_ranges(self.postings.bounds[anchors], counts)]
            - rarest_first[phrase_idx, 0]
        )
        candidate_starts = np.maximum(exact_starts - np.arange(slop + 1)[:, None], 0)
        start, phrase_idx = np.divmod(
            np.unique(candidate_starts * len(term_ids) + phrase_idx), len(term_ids)
        )
        for offsets in rarest_first.T:
            offset = offsets[phrase_idx]
            within_slop = self._next_place(
                term_ids[phrase_idx, offset], start + offset
            ) <= start + offset + slop * (offset > 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        end = start
        for column in term_ids.T:
            end = self._next_place(column[phrase_idx], end) + 1
        limit = np.minimum(
            start + term_ids.shape[1] + slop,
            self.documents.bounds[self.documents.row_at(start) + 1],
        )
        return phrase_idx[end <= limit], start[end <= limit], end[end <= limit]

    def _next_place(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the position of each term's first occurrence at or after the given position."""
        next_postings = self.sorted_postings[
            np.searchsorted(self.sorted_postings, term_ids << 32 | positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), SENTINEL_POSITION)
