"""Tests for exact deduplication against a reference that groups by full text."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from supplyplan.llm import exact_duplicates, queries
from supplyplan.llm.exact_duplicates import (
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    documents,
    keeps_extras,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_tables_equal, connect_duckdb, rows

DEDUP_RESULT_COLUMNS = "doc_id keep_id group_size kept"


def reference_duplicate_groups(texts) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").translate(ASCII_LOWERCASE_TABLE)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    prefix = generate_random_text(rng, 60)
    originals = [generate_random_text(rng, rng.randint(1, 12)) for _ in range(150)] + [
        f"{prefix} {n:03}" for n in range(40)
    ]
    edge_cases = [
        None,
        "",
        " ",
        "Été",
        "ÉTé",
        "été",
        "İ",
        "i",
        "K",
        "K",
        "a\0",
        "a",
        "ß",
        "SS",
    ]
    return [
        rng.choice((str, str.upper, str.title))(rng.choice(originals))
        for _ in range(400)
    ] + edge_cases


def test_groups_match_full_text_reference(split_spark, texts):
    assert rows(
        group_exact_duplicates(documents(split_spark, texts)), DEDUP_RESULT_COLUMNS
    ) == reference_duplicate_groups(texts)


def test_saturated_filter_does_not_change_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "FILTER_WORDS", 1)
    assert rows(
        group_exact_duplicates(documents(spark, texts)), DEDUP_RESULT_COLUMNS
    ) == reference_duplicate_groups(texts)


def test_each_text_is_resolved_at_first_distinguishing_stage(spark):
    docs = documents(
        spark, ["alone by its length", "abcd-1", "wxyz-1", "same-1", "same-2", "SAME-2"]
    )
    assert [
        row[1:]
        for row in rows(
            group_exact_duplicates(docs, prefix_chars=4), "doc_id settled_by group_size"
        )
    ] == [
        ("length", 1),
        ("prefix", 1),
        ("prefix", 1),
        ("digest", 1),
        ("digest", 2),
        ("digest", 2),
    ]


def test_only_duplicate_candidates_are_fully_normalised(spark):
    def raise_on_unique_text(text):
        return when(text.endswith("lone"), raise_error("read in full")).otherwise(text)

    docs = documents(spark, ["a twin", "a twin", "b lone", "a longer lone"])
    grouped_df = group_exact_duplicates(docs, raise_on_unique_text, prefix_chars=2)
    assert rows(grouped_df, "doc_id kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]


def test_distinguishes_long_texts_by_last_character(spark):
    text = concat(
        repeat(lit("Ab é"), 2_000_000), when(col("id") == 1, "x").otherwise("y")
    )
    docs = spark.range(3).select(col("id").alias("doc_id"), text.alias("text"))
    assert rows(group_exact_duplicates(docs), DEDUP_RESULT_COLUMNS) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "A", "b", "b", "c"], ids=[5, 5, None, None, None, 5]
    )
    assert rows(group_exact_duplicates(docs), DEDUP_RESULT_COLUMNS) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 5, 3, False),
        (5, 5, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]
    assert rows(drop_exact_duplicates(docs)) == [(None, "b"), (5, "a"), (5, "c")]


def test_deduplication_leaves_retained_rows_unchanged(spark, texts):
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, _, is_kept in reference_duplicate_groups(texts)
        if is_kept
    ]
    assert rows(drop_exact_duplicates(documents(spark, texts))) == expected


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    grouped_df = group_exact_duplicates(
        session.range(32_000, numPartitions=32).selectExpr(
            "id AS doc_id", "'x' AS text"
        )
    )
    partition_counts = (
        grouped_df.groupBy(spark_partition_id(), "keep_id", "group_size")
        .count()
        .collect()
    )
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {
        (31_999, 32_000)
    }
    assert max(row["count"] for row in partition_counts) <= 8_000


def test_handles_empty_input_and_conflicting_columns(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    docs = with_conflicting_columns(
        documents(spark, ["a", "A"]), "kept", "digest", "length", "part", "slot", "best"
    )
    grouped_rows = sorted(group_exact_duplicates(docs).collect())
    assert [row.kept for row in grouped_rows] == [False, True]
    assert all(keeps_extras(row) and row.digest == "extra" for row in grouped_rows)
    assert drop_exact_duplicates(docs).collect() == docs.where("doc_id = 1").collect()


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = pa.table(
        connect_duckdb(data_dir).sql(queries.EXACT_DUPLICATE_GROUPS_SQL)
    )
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, data_dir).toArrow(), expected
    )
