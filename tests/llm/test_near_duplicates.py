"""Tests for near-duplicate grouping against an all-pairs reference, and for set sketch properties."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from supplyplan.llm import set_links, set_sketch
from supplyplan.llm.near_duplicates import group_near_duplicates
from supplyplan.llm.set_links import Similarity, find_remaining_edges
from supplyplan.llm.words import Ragged, mix64
from supplyplan.storage import scratch_tables
from tests.llm.corpus import (
    documents,
    generate_random_text,
    spaced_words,
    with_conflicting_columns,
)


def shingles(text):
    words = spaced_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(n_nodes, edges):
    component = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((component[a], component[b]))
        component = (
            [low if label == high else label for label in component]
            if low != high
            else component
        )
    return component


def reference_components(texts, threshold_pct):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return find_connected_components(
        len(sets),
        (
            (a, b)
            for a, b, n in overlaps
            if n and 100 * n >= threshold_pct * len(sets[a] | sets[b])
        ),
    )


@pytest.fixture(scope="module")
def texts():
    """Return near-threshold variants, a chain of overlapping texts, shared boilerplate, duplicates and edge cases."""
    rng = random.Random(14)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            rng.choice("xy") if position in positions else word
            for position, word in enumerate(words)
        )

    base = generate_random_text(rng, 130).split()
    chain = generate_random_text(rng, 400).split()
    boilerplate = generate_random_text(rng, 80)
    boundary_text = generate_random_text(rng, 24)
    rows = [replace_random_words(base, rng.randint(1, 3)) for _ in range(150)]
    rows += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    rows += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(4, 30))}"
        for _ in range(60)
    ]
    rows += [
        boundary_text,
        boundary_text.rsplit(" ", 3)[0],
        boundary_text.split(" ", 4)[4],
    ] + [generate_random_text(rng, 40)] * 100
    rows += [None, "", " \n", "", "A b", "a\tB ", "a b c", "É", "é", "w " * 9, "w " * 5]
    return rng.sample(rows, len(rows))


def test_groups_match_all_pairs_reference(split_spark, texts):
    long_text = generate_random_text(random.Random(15), 60_000)
    texts = [*texts, long_text, long_text + " more", long_text[: len(long_text) // 2]]
    grouped_df = group_near_duplicates(
        documents(split_spark, texts), Similarity(85)
    ).drop("row_key")
    expected = reference_components(texts, 85)
    assert sorted(grouped_df.collect()) == [
        (i, len(shingles(texts[i])), component_id, i == component_id)
        for i, component_id in enumerate(expected)
    ]


def test_exact_search_preserves_connectivity_across_small_blocks(spark, texts):
    rows = [
        (i, i, len(shingles(text)), text)
        for i, text in enumerate(texts)
        if shingles(text)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, root long, size long, text string"
    ).coalesce(2)
    with scratch_tables(spark) as save:
        edges = find_remaining_edges(
            save(nodes_df), Similarity(80), save, block_shingles=3000
        ).collect()
    assert find_connected_components(len(texts), edges) == reference_components(
        texts, 80
    )


def test_large_component_is_paired_only_with_block_containing_other_components(spark):
    blocks_df = spark.range(100_000).selectExpr(
        "0 AS family", "id div 10 AS block", "IF(id < 99995, 0, id) AS root"
    )
    assert sorted(
        set_links._build_block_pairs(blocks_df).select("p", "q").collect()
    ) == [(p, 9999) for p in range(10_000)]


def test_handles_duplicate_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", "A", "b", "c"], [7, 7, None, 7, None]),
        "kept",
        "size",
        "row_key",
    )
    rows = (
        group_near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    )
    assert sorted(map(tuple, rows), key=str) == [(7, 7, True)] * 3 + [
        (None, 7, False),
        (None, None, True),
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def build_sketches(*sets):
    return set_sketch.compute_sketches(
        Ragged.of_sizes(mix64(np.concatenate(sets)), list(map(len, sets)))
    )


def test_sketches_merge_by_elementwise_maximum():
    left, right, union, empty = build_sketches(
        np.arange(50), np.arange(30, 900), np.arange(900), np.arange(0)
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()
    assert (
        set_sketch.compute_sketches(
            set_sketch.shingle_sets(pa.array([None, ""], pa.string()), 5)
        ).sum()
        == 0
    )


@pytest.mark.parametrize(("common", "is_possible"), [(170, True), (100, False)])
def test_jaccard_estimate_is_accurate_and_prunes_only_dissimilar_sets(
    common, is_possible
):
    starts = np.arange(0, 500_000, 1000)
    a = build_sketches(*(start + np.arange(190) for start in starts))
    b = build_sketches(*(start + np.arange(190 - common, 200) for start in starts))
    estimate, is_candidate = set_sketch.estimate_jaccard(
        a, b, np.full(500, 190), np.full(500, common + 10), 0.85
    )
    assert (
        estimate.mean() == pytest.approx(common / 200, abs=0.01)
        and estimate.std() < 0.03
    )
    assert (is_candidate == is_possible).all()
    if is_possible:
        assert (
            (a == b)
            .reshape(500, -1, set_sketch.registers_per_band(0.85))
            .all(axis=2)
            .any(axis=1)
            .all()
        )
