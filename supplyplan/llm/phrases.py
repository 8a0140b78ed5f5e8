"""Exact frequent phrase counts using the Savasere-Omiecinski-Navathe (SON) partition algorithm.

1. Split each language's text into shards that fit in memory.
2. Mine each shard fully, with the support threshold scaled down to its share of the words.
   A phrase that is not frequent in any shard cannot be globally frequent.
3. Union the locally frequent phrases to form the candidate set.
4. Count the candidates exactly in every shard that may contain them. Shards are processed in small
   groups (the ``team`` column), which receive each candidate once and pre-aggregate before the shuffle.

With a low threshold and many shards, the local threshold drops to 1 and the union becomes very large.
It is therefore computed per bucket on short, delta-encoded fingerprints, pruning those whose local
counts cannot sum to the global threshold. Fingerprint collisions can add candidates but never drop
them, and the final step counts actual words rather than fingerprints. Candidates are never collected
or broadcast.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from supplyplan.llm.frames import join_by_size, configure_arrow_batch_size
from supplyplan.llm.packing import (
    compress,
    decompress,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from supplyplan.llm.words import NON_SPACE, Ragged, hash_words, mix64, translate_bytes
from supplyplan.operators.joins import repartition_fixed
from supplyplan.storage import checkpoint

UNDETERMINED_LANGUAGE = "und"

# Phrases never span these delimiters. Within a segment, words are separated by spaces and tabs.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
TRANSLATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
        )
    )
)

SHARD_BYTES = 8 * 2**20

# A task buffers partial shards for multiple languages, up to the total size of this many full shards.
MAX_OPEN_SHARDS = 3

# Maximum number of same-language shards in a group, drawn from the same number of adjacent tasks.
SHARDS_PER_GROUP = 4

# Size of each bucket's fingerprint space: about three fingerprints per phrase received, for typical prose.
PRINTS = 2**22

SHARD_SCHEMA = (
    "lang string, number long, n_words long, vocabulary binary, tokens binary"
)
LOCAL_CANDIDATES_SCHEMA = (
    "lang string, bucket long, team long, slack long, prints binary"
)
COUNT_REQUEST_SCHEMA = "lang string, team long, bucket long, prints binary"
PARTIAL_COUNTS_SCHEMA = "lang string, bucket long, phrases binary, counts binary"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent ``phrases`` (``lang``, ``phrase``, ``count``) and word totals for all ``languages`` (``lang``, ``n``)."""

    phrases: DataFrame
    languages: DataFrame


@dataclass(frozen=True)
class Shard:
    """Dictionary-encoded text: ``words`` indexes into ``vocabulary``, and ``opens`` flags segment starts."""

    vocabulary: pa.Array
    words: np.ndarray
    opens: np.ndarray

    @classmethod
    def of_text(cls, text: bytes) -> "Shard":
        """Build a shard from text that is normalized with ``TRANSLATION_TABLE`` and ends on a segment boundary."""
        text_bytes = np.frombuffer(text, np.uint8)
        in_word = (text_bytes != ord(" ")) & (text_bytes != ord("\n"))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        words = (
            Ragged.of_sizes(text_bytes[in_word], ends - starts)
            .to_binary()
            .dictionary_encode()
        )
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(text_bytes == ord("\n")))
        ] = True
        return cls(
            words.dictionary.view(pa.string()),
            words.indices.to_numpy(),
            is_segment_start[:-1],
        )

    @classmethod
    def of_row(cls, rows: pa.RecordBatch | pa.Table, row: int) -> "Shard":
        joined_vocab, byte_planes = (
            zstandard.decompress(rows[name][row].as_buffer())
            for name in ("vocabulary", "tokens")
        )
        tokens = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        )
        return cls(
            pc.split_pattern(joined_vocab, " ").values.view(pa.string()),
            tokens >> 1,
            tokens & 1 == 1,
        )

    def as_row(self, lang: str, number: int) -> pa.RecordBatch:
        """Serialize the shard to one row, splitting tokens into byte planes for better compression."""
        joined_vocab = pc.binary_join(
            pa.ListArray.from_arrays([0, len(self.vocabulary)], self.vocabulary), " "
        )
        byte_planes = (
            (self.words << 1 | self.opens).view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        compressed = (
            [zstandard.compress(payload)]
            for payload in (joined_vocab[0].as_buffer(), byte_planes)
        )
        names = ["lang", "number", "n_words", "vocabulary", "tokens"]
        return pa.record_batch(
            [[lang], [number], [len(self.words)], *compressed], names
        )

    def phrases(
        self, max_words: int, num_buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase start positions and packed (bucket, fingerprint) keys for each length up to ``max_words``."""
        word_hashes = hash_words(self.vocabulary, NON_SPACE).values[self.words]
        continues_segment = np.append(~self.opens, False)
        starts = np.arange(len(self.words))
        hashes = word_hashes
        for length in range(1, max_words + 1):
            yield starts, _pack_bucket_keys((hashes >> 32) % num_buckets, hashes)
            if length < max_words:
                extendable = np.flatnonzero(continues_segment[starts + length])
                starts = starts[extendable]
                hashes = mix64(hashes[extendable]) + word_hashes[starts + length]

    def tally(self, candidates: pa.Array, max_words: int, num_buckets: int) -> pa.Table:
        """Return the ``bucket`` and exact ``count`` of each ``phrase`` whose key is in ``candidates``."""
        counts_by_length = []
        for length, (starts, keys) in enumerate(
            self.phrases(max_words, num_buckets), 1
        ):
            match_idx = np.flatnonzero(pc.is_in(keys, candidates))
            word_cols = {
                str(offset): self.words[starts[match_idx] + offset]
                for offset in range(length)
            }
            matches = pa.table({"bucket": keys[match_idx] // PRINTS, **word_cols})
            groups = matches.group_by(
                matches.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            phrases = pc.binary_join_element_wise(
                *(self.vocabulary.take(groups[name]) for name in word_cols), " "
            )
            counts_by_length.append(
                pa.table(
                    {
                        "bucket": groups["bucket"],
                        "phrase": phrases,
                        "count": groups["count_all"],
                    }
                )
            )
        return pa.concat_tables(counts_by_length)


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in ``text``, per ``lang``.

    ASCII letters are lowercased, words are joined by a single space, and occurrences may overlap. A null
    language becomes ``und``. Texts that are null or have no words are skipped and do not contribute
    to ``languages``. Rows are not deduplicated, other columns are ignored, and empty input returns
    no rows. Very long texts are split across shards, but a single segment is never split, even if
    it exceeds ``shard_bytes``.
    """
    if min(min_count, max_words, shard_bytes) < 1:
        raise ValueError("min_count, max_words and shard_bytes must be 1 or more")
    configure_arrow_batch_size(docs.sparkSession)
    shards = checkpoint(_build_shards(docs, shard_bytes))
    languages = checkpoint(
        shards.groupBy("lang").agg(
            F.sum("n_words").alias("n"), count("*").alias("buckets")
        )
    )
    shards = join_by_size(shards, languages, ["lang"])
    requests = _merge_candidates(_mine_shards(shards, min_count, max_words), min_count)
    totals = _sum_partial_counts(
        _count_candidates(shards, requests, max_words), min_count
    )
    return PhraseCounts(checkpoint(totals), languages.drop("buckets"))


def _build_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Split each partition's texts into single-language shards at segment boundaries and assign groups (``team``)."""

    def iter_shard_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        buffers = defaultdict(bytearray)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                normalized = translate_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    TRANSLATION_TABLE,
                )
                normalized.values[normalized.bounds[1:] - 1] = ord("\n")
                text = buffers[lang]
                text.extend(normalized.values.data)
                while end := text.find(b"\n", shard_bytes - 1) + 1:
                    yield lang, text[:end]
                    del text[:end]
            while sum(map(len, buffers.values())) > MAX_OPEN_SHARDS * shard_bytes:
                largest_lang = max(buffers, key=lambda lang: len(buffers[lang]))
                yield largest_lang, buffers.pop(largest_lang)
        yield from buffers.items()

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_counts = Counter()
        for lang, text in iter_shard_texts(batches):
            if text.strip():
                shard_counts[lang] += 1
                yield Shard.of_text(text).as_row(lang, shard_counts[lang])

    shards = docs.select(
        coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang"), "text"
    ).mapInArrow(encode_shards, SHARD_SCHEMA)
    return shards.selectExpr(
        "* EXCEPT (number)",
        f"((spark_partition_id() div {SHARDS_PER_GROUP}) << 32) + number AS team",
    )


def _mine_shards(shards: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return the fingerprints that meet the local support threshold, per shard and bucket.

    ``slack`` is the maximum local count of an unreported phrase. A fingerprint is repeated once per
    occurrence above the slack, capped at ``min_count``, which alone meets the global threshold. A shard
    with nonzero slack emits a row for every bucket, even empty ones; fewer than ``min_count`` shards
    per language can have nonzero slack.
    """

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, metadata in enumerate(
                batch.select(["lang", "team", "slack", "buckets"]).to_pylist()
            ):
                ngrams = Shard.of_row(batch, row).phrases(
                    max_words, metadata["buckets"]
                )
                keys, counts = np.unique(
                    np.concatenate([keys for _, keys in ngrams]), return_counts=True
                )
                keys = np.repeat(keys, (counts - metadata["slack"]).clip(0, min_count))
                buckets = (
                    np.arange(metadata["buckets"])
                    if metadata["slack"]
                    else pc.unique(keys // PRINTS).to_numpy()
                )
                bounds = np.append(np.searchsorted(keys, buckets * PRINTS), len(keys))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(metadata["lang"], len(buckets)),
                        "bucket": buckets,
                        "team": pa.repeat(metadata["team"], len(buckets)),
                        "slack": pa.repeat(metadata["slack"], len(buckets)),
                        "prints": compress(pack_sorted(Ragged(keys % PRINTS, bounds))),
                    }
                )

    local_support = expr(f"({min_count} * n_words + n - 1) div n")
    return shards.withColumn("slack", local_support - 1).mapInArrow(
        mine_partition, LOCAL_CANDIDATES_SCHEMA
    )


def _merge_candidates(reports: DataFrame, min_count: int) -> DataFrame:
    """Merge and prune local candidates, returning the ones each shard group must count.

    A group counts the candidates its shards reported, or all candidates if any of its shards has
    nonzero slack. Each language has as many buckets as shards and repeats per phrase are capped, so
    a bucket stays about the size of a shard even when phrase frequencies are skewed.
    """

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        reported = unpack_sorted(decompress(bucket["prints"].combine_chunks()))
        slack = bucket["slack"].to_numpy()
        is_candidate = np.bincount(reported.values) >= min_count - slack.sum()
        candidates = reported.where(is_candidate[reported.values])
        _, first_rows, group_idx = np.unique(
            bucket["team"], return_index=True, return_inverse=True
        )
        keys = np.sort(_pack_bucket_keys(group_idx[candidates.rows], candidates.values))
        by_group = Ragged(
            keys % PRINTS,
            np.searchsorted(keys, np.arange(len(first_rows) + 1) * PRINTS),
        )
        group_candidates = pack_sorted(by_group.where(np.diff(keys, prepend=-1)))
        all_candidates = pack_sorted(
            Ragged.of_sizes(np.flatnonzero(is_candidate), [is_candidate.sum()])
        )[0]
        fingerprints = pc.if_else(
            np.bincount(group_idx, slack) > 0, all_candidates, group_candidates
        )
        return (
            bucket.select(["lang", "team", "bucket"])
            .take(first_rows)
            .append_column("prints", fingerprints)
        )

    return (
        _group_by_bucket(reports)
        .applyInArrow(merge_bucket, COUNT_REQUEST_SCHEMA)
        .where("length(prints) > 0")
    )


def _count_candidates(
    shards: DataFrame, requests: DataFrame, max_words: int
) -> DataFrame:
    """Count the phrases that match a requested fingerprint, per shard group and bucket.

    Each row holds newline-delimited ``phrases`` and their exact ``counts``.
    """

    def count_group(group_shards: pa.Table, group_requests: pa.Table) -> pa.Table:
        fingerprints = unpack_sorted(group_requests["prints"].combine_chunks())
        candidates = pa.array(
            _pack_bucket_keys(
                group_requests["bucket"].to_numpy()[fingerprints.rows],
                fingerprints.values,
            )
        )
        decoded = (Shard.of_row(group_shards, row) for row in range(len(group_shards)))
        counts = pa.concat_tables(
            shard.tally(candidates, max_words, group_shards["buckets"][0].as_py())
            for shard in decoded
        )
        totals = counts.group_by(["bucket", "phrase"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        sorted_totals = totals.sort_by(
            [("bucket", "ascending"), ("phrase", "ascending")]
        )
        buckets, bucket_starts = np.unique(sorted_totals["bucket"], return_index=True)
        bounds = np.append(bucket_starts, len(sorted_totals)).astype(np.int32)
        lines = pc.binary_join(
            pa.ListArray.from_arrays(bounds, sorted_totals["phrase"].combine_chunks()),
            "\n",
        )
        return pa.table(
            {
                "lang": pa.repeat(group_shards["lang"][0], len(buckets)),
                "bucket": buckets,
                "phrases": compress(lines.view(pa.binary())),
                "counts": compress(
                    pack(Ragged(sorted_totals["count_sum"].to_numpy(), bounds))
                ),
            }
        )

    grouped = (
        repartition_fixed(df, "lang", "team").groupBy("lang", "team")
        for df in (shards, requests)
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(count_group, PARTIAL_COUNTS_SCHEMA)
    )


def _sum_partial_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Return each ``phrase`` whose total ``count`` across all shards is at least ``min_count``."""

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        lines, counts = (
            decompress(bucket[name].combine_chunks()) for name in ("phrases", "counts")
        )
        phrases = pc.split_pattern(lines.view(pa.string()), "\n").flatten()
        phrase_counts = pa.table({"phrase": phrases, "count": unpack(counts).values})
        totals = phrase_counts.group_by("phrase", use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
        lang = pa.repeat(bucket["lang"][0], len(frequent))
        return pa.table(
            {"lang": lang, "phrase": frequent["phrase"], "count": frequent["count_sum"]}
        )

    return _group_by_bucket(partial_counts).applyInArrow(
        sum_bucket, "lang string, phrase string, count long"
    )


def _group_by_bucket(rows: DataFrame) -> GroupedData:
    return repartition_fixed(rows, "lang", "bucket").groupBy("lang", "bucket")


def _pack_bucket_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets * PRINTS + (hashes & PRINTS - 1)
