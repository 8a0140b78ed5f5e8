"""Test frequent phrase counting and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit, repeat

from supplyplan.llm import collocations, phrases, queries
from supplyplan.llm.collocations import mine_collocations
from supplyplan.llm.phrases import PhraseCounts, count_frequent_phrases
from tests.llm.corpus import ASCII_LOWERCASE_TABLE, with_conflicting_columns
from tests.support.compare import assert_tables_equal, connect_duckdb, rows


def reference_ngram_counts(docs, max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_frequent_ngrams(docs, min_count: int) -> list[tuple]:
    counts_by_lang = reference_ngram_counts(docs, 3).items()
    return sorted(
        (lang, " ".join(words), freq)
        for lang, freqs in counts_by_lang
        for words, freq in freqs.items()
        if freq >= min_count
    )


def reference_collocations(
    docs, min_count: int, max_words: int, top: int
) -> list[tuple]:
    result = []
    for lang, freqs in sorted(reference_ngram_counts(docs, max_words).items()):
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(words): words
            for words, freq in freqs.items()
            if len(words) > 1 and freq >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq = freqs[words]
            superphrases = (
                ngram
                for longer, ngram in candidates.items()
                if f" {phrase} " in f" {longer} " and ngram != words
            )
            if not any(100 * freqs[longer] >= 50 * freq for longer in superphrases):
                score, k = min(
                    (10**6 * freq * freq // (freqs[words[:k]] * freqs[words[k:]]), k)
                    for k in range(1, len(words))
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        freqs[words[:k]],
                        freqs[words[k:]],
                        total_words,
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


def table(spark, docs, num_partitions: int = 2):
    return spark.createDataFrame(docs, "lang string, text string").coalesce(
        num_partitions
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(13)
    words = [
        "a",
        "B",
        "c",
        "New York",
        "new york city",
        "É",
        "é",
        "￮",
        "\U0001f642",
        "x y",
        "n\0l",
        "-",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]

    def random_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        ).rstrip(" ")

    random_docs = [
        (rng.choice(["en", "en", "de", None, "und", ""]), random_text())
        for _ in range(150)
    ]
    return [
        *random_docs,
        *random_docs[:10],
        ("en", None),
        ("fr", None),
        ("es", " .. "),
        ("it", "la " * 9),
    ]


@pytest.mark.parametrize("shard_bytes", [40, 3000, phrases.SHARD_BYTES])
def test_counts_are_exact_for_any_shard_size(spark, docs, shard_bytes):
    counts = count_frequent_phrases(
        table(spark, docs), min_count=7, shard_bytes=shard_bytes
    )
    assert rows(counts.phrases) == reference_frequent_ngrams(docs, 7)
    assert rows(counts.languages) == sorted(
        (lang, freqs.total())
        for lang, freqs in reference_ngram_counts(docs, 1).items()
        if freqs
    )


def test_counts_include_shards_where_candidate_is_infrequent(spark):
    docs = [
        ("en", "rare pair." * 8 + "x y." * 2),
        ("en", "rare pair." * 2 + "this that." * 7 + "x y."),
    ]
    counts = count_frequent_phrases(table(spark, docs, 1), shard_bytes=len(docs[0][1]))
    assert rows(counts.phrases, "phrase count") == [
        ("pair", 10),
        ("rare", 10),
        ("rare pair", 10),
    ]


@pytest.mark.parametrize("shard_bytes", [300, phrases.SHARD_BYTES])
def test_counts_are_exact_for_shard_groups_with_and_without_slack(
    spark, docs, shard_bytes
):
    docs = [*docs, ("en", " ".join(text or "" for _, text in docs[:40]))]
    repartitioned_df = table(spark, docs).repartition(9)
    group_sizes = (
        phrases._build_shards(repartitioned_df, shard_bytes)
        .groupBy("lang", "team")
        .count()
    )
    assert (
        max(row["count"] for row in group_sizes.collect()) == phrases.SHARDS_PER_GROUP
    )
    assert rows(
        count_frequent_phrases(repartitioned_df, 7, shard_bytes=shard_bytes).phrases
    ) == reference_frequent_ngrams(docs, 7)


def test_fingerprint_collisions_do_not_affect_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(phrases, "PRINTS", 256)
    assert rows(
        count_frequent_phrases(table(spark, docs), 7, shard_bytes=3000).phrases
    ) == reference_frequent_ngrams(docs, 7)


@pytest.mark.parametrize(
    ("min_count", "max_words", "top"), [(3, 3, 25), (2, 4, 2000), (1, 2, 10)]
)
def test_collocations_match_reference(split_spark, docs, min_count, max_words, top):
    result = mine_collocations(
        table(split_spark, docs), min_count, max_words, top=top, shard_bytes=2000
    )
    assert rows(result) == reference_collocations(docs, min_count, max_words, top)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**14
    left_count = 10**14
    right_count = 10**14 + 1
    phrase_rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    counts = PhraseCounts(
        spark.createDataFrame(phrase_rows, "lang string, phrase string, count long"),
        spark.createDataFrame(
            [("en", left_count + right_count)], "lang string, n long"
        ),
    )
    monkeypatch.setattr(collocations, "count_frequent_phrases", lambda *_: counts)
    assert rows(mine_collocations(table(spark, [])), "phrase score") == [
        ("x y", 999_999)
    ]


def test_counts_all_overlapping_ngrams_in_very_long_texts(spark):
    text = concat(repeat(lit("la "), 500_000), repeat(lit(". The end"), 100_000))
    result = mine_collocations(
        spark.range(1).select(lit("en").alias("lang"), text.alias("text")),
        shard_bytes=2**18,
    )
    assert rows(result, "rank phrase a n") == [
        (1, "the end", 100_000, 700_000),
        (2, "la la la", 499_998, 700_000),
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert mine_collocations(table(spark, [])).collect() == []
    assert (
        mine_collocations(table(spark, [("en", "too rare"), ("de", None)])).collect()
        == []
    )
    docs = with_conflicting_columns(
        table(spark, [(None, "ad hoc")] * 10),
        "phrase",
        "count",
        "shard",
        "a",
        "n",
        "rank",
    )
    assert rows(mine_collocations(docs)) == [
        ("und", 1, "ad hoc", 10, 10, 10, 20, 1_000_000)
    ]


def test_top_collocations_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = pa.table(connect_duckdb(data_dir).sql(queries.TOP_COLLOCATIONS_SQL))
    assert expected.num_rows > 100
    assert_tables_equal(queries.top_collocations(spark, data_dir).toArrow(), expected)
