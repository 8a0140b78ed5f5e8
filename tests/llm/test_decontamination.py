"""Tests for phrase search and contamination detection against a naive word scan."""

import hashlib
import random

import pytest

from supplyplan.llm.decontamination import find_contamination
from supplyplan.llm.postings import find_phrases, index_terms, write_index
from supplyplan.llm.queries import contamination_report
from supplyplan.storage import Folder
from tests.llm.corpus import (
    documents,
    plain_words,
    generate_random_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_phrase_matches(words, phrase, slop):
    for start in range(len(words)):
        if words[start] == phrase[0]:
            remaining = list(phrase)
            for position in range(start, min(start + len(phrase) + slop, len(words))):
                remaining = remaining[words[position] == remaining[0] :]
                if not remaining:
                    yield start, position + 1
                    break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_reference_across_shards_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(10)
    texts = [
        " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(0, 40)))
        for _ in range(60)
    ] + [None, "?"]
    search_phrases = {
        " ".join(rng.choices("abcde", [4, 4, 3, 2, 1], k=rng.randint(1, 5)))
        for _ in range(40)
    }
    index = write_index(
        documents(spark, texts), Folder(spark, tmp_path), shard_bytes=300
    )
    phrases_df = (
        documents(spark, [*search_phrases, "", None])
        .select("text", index_terms("text"))
        .toDF("name", "terms")
    )
    rows = find_phrases(index, phrases_df, slop, block_words=50).collect()
    assert index.count() > 5 and len(rows) == len(texts)
    for key, n_words, matches in rows:
        words = plain_words(texts[key])
        assert n_words == len(words)
        assert matches == sorted(
            (start, end, phrase, end - start == len(phrase.split()))
            for phrase in search_phrases
            for start, end in reference_phrase_matches(words, phrase.split(), slop)
        )


def test_report_applies_contamination_rule(spark, tmp_path):
    rng = random.Random(11)
    passage = generate_random_text(rng, 30).split()
    other_passage = generate_random_text(rng, 13)
    items = [
        (2, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (3, "Short, ITEM"),
        (3, "short item"),
        (4, None),
    ]
    items += [(5, "..."), (6, other_passage)]
    cases = [
        ("-".join(passage).upper(), 30, [10, 2], True),
        (" ".join(passage[:12]), 0, [], False),
        (" ".join(passage[12:]), 18, [2], True),
        (f"{other_passage} {generate_random_text(rng, 247)}", 13, [6], True),
        (f"{other_passage} {generate_random_text(rng, 248)}", 13, [6], False),
        (f"{generate_random_text(rng, 120_000)} short item short item", 4, [3], False),
        (" ".join([*passage[:7], "put", "in", *passage[7:13]]), 0, [], False),
        ("", 0, [], False),
        (None, 0, [], False),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = sorted(contamination_report(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in rows] == [
        (
            len(plain_words(text)),
            n_hit,
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            contaminated,
        )
        for text, n_hit, ids, contaminated in cases
    ]
    assert rows[6].n_near == 15


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "c", "a b", "a b"], [1, 1, None, None]),
        "n_hit",
        "matches",
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame([(None, "a b")], BENCHMARK_SCHEMA).coalesce(1), "name"
    )
    rows = find_contamination(docs, benchmark_df).collect()
    assert sorted((row.doc_id or 0, row.n_hit, row["items"]) for row in rows) == [
        (0, 2, []),
        (0, 2, []),
        (1, 0, []),
        (1, 2, []),
    ]
    assert [
        row.contaminated
        for row in find_contamination(docs, benchmark_df.limit(0)).collect()
    ] == [False] * 4
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()
