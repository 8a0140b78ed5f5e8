"""Tests for source mixing against a reference water-filling implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from supplyplan.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    repeat_documents,
    word_count,
)
from supplyplan.llm.queries import source_mix
from tests.llm.corpus import (
    keeps_extras,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, remaining_budget, targets = (
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5 * sum(sizes.values()),
        {},
    )
    while over_cap := [
        source
        for source in uncapped_weights
        if remaining_budget * uncapped_weights[source] / sum(uncapped_weights.values())
        > 2 * sizes[source]
    ]:
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]
    return targets | {
        source: remaining_budget * weight / sum(uncapped_weights.values())
        for source, weight in uncapped_weights.items()
    }


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "￿", "😀", None], [30, 1, 8, 3, 9, 12, 5], k=600
    )
    rows = [
        (i, source, generate_random_text(rng, rng.randint(0, 40)))
        for i, source in enumerate(sources)
    ]
    return [
        *rows,
        (600, "blank", None),
        (601, "blank", " \t"),
        (602, "a", "one word\x0btwo"),
    ]


@pytest.fixture(scope="module")
def sized(spark, corpus):
    return (
        spark.createDataFrame(corpus, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumn("size", word_count(col("text")))
    )


def test_each_source_meets_target_to_nearest_word(spark, corpus, sized, tmp_path):
    sized.write.parquet(str(tmp_path / "documents.parquet"))
    rows = source_mix(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(spaced_words(text)) for i, _, text in corpus
    }
    sizes = totals(rows, "size")
    sampled_sizes = totals(rows, "taken")
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_whole_document_sampling_depends_on_seed_not_partitioning(sized):
    weights_df = assign_cyclic_weights(sized, (3, 1, 2))
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(docs, weights_df, seed=seed).collect())
        for docs, seed in ((sized, 0), (sized.repartition(3), 0), (sized, 1))
    )
    assert baseline == repartitioned != reseeded
    sampled_sizes = totals(baseline, "taken")
    assert all(
        row.taken % max(row.size, 1) == 0
        and abs(sampled_sizes[row.source] - row.target) <= 21
        for row in baseline
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "b", 10),
        (2, "b", None),
        (3, "unlisted", 5),
        (4, "zero", 5),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, size long").coalesce(
            1
        ),
        "Taken",
    )
    weight_rows = [("a", 1.0), ("a", 2.0), ("b", 1.0), ("zero", None), ("absent", 9.0)]
    weights_df = spark.createDataFrame(
        weight_rows, "source string, weight double"
    ).coalesce(1)
    mixed_rows = mix_sources(docs, weights_df, whole_documents=False).collect()
    assert sorted(row.taken for row in mixed_rows) == [0, 0, 0, 10, 15, 15] and all(
        map(keeps_extras, mixed_rows)
    )
    assert (
        sum(
            row.taken
            for row in mix_sources(docs, weights_df, budget=99, max_epochs=3).collect()
        )
        == 90
    )
    assert mix_sources(
        docs.limit(0), assign_cyclic_weights(docs.limit(0), (1,))
    ).isEmpty()


def test_repeat_documents_emits_sampled_word_count(spark):
    long_text = " a\nb" * 50_000
    rows = [
        (" x  y z ", 3, 8),
        ("skipped", 1, 0),
        (None, 0, 0),
        (long_text, 100_000, 99_999),
    ]
    repeated_df = repeat_documents(
        spark.createDataFrame(rows, "text string, size long, taken long")
    )
    assert [(row.epoch, row.text) for row in repeated_df.collect()] == [
        (0, " x  y z "),
        (1, " x  y z "),
        (2, " x  y"),
        (0, long_text[:-2]),
    ]
