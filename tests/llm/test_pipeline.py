"""Tests for the corpus pipeline on sample documents with injected test cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from supplyplan.llm.queries import read
from tests.llm.corpus import generate_random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential for testing.
SECRET = "3f" * 20


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows."""
    rng = random.Random(16)
    passage = generate_random_text(rng, 20)
    texts = {i: generate_random_text(rng, 80) for i in range(60)}
    texts |= {100: None, 101: "12345 !!!", 102: generate_random_text(rng, 30, "жщю")}
    texts |= {
        200: texts[0],
        201: texts[1] + " kaes",
        300: f"{generate_random_text(rng, 50)} {passage}",
    }
    texts |= {
        400: f"{generate_random_text(rng, 50)} token = '{SECRET}'",
        401: generate_random_text(rng, 30_000),
        None: generate_random_text(rng, 40),
    }
    rows = [
        (
            i,
            text,
            None if i in (5, 102) else "aa",
            None if i == 6 else rng.choice("stu"),
            text and len(text),
        )
        for i, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    output_dir = tmp_path_factory.mktemp("stages")
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA),
        "size",
        "kept",
        "row_key",
        "host",
    )
    docs.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(output_dir))
    stage_outputs = {
        name: spark.read.parquet(str(output_dir / name)).collect()
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": rows, **stage_outputs}


def ids(rows):
    return {row[0] for row in rows}


def test_each_filter_drops_only_expected_documents(stages):
    assert ids(stages["input"]) - ids(stages["language"]) == {100, 101, 102}
    assert ids(stages["language"]) - ids(stages["near_duplicates"]) == {200, 201}
    assert ids(stages["near_duplicates"]) - ids(stages["decontamination"]) == {300}
    assert len(stages["near_duplicates"]) == len(ids(stages["near_duplicates"]))
    assert {row.lang for row in stages["language"]} == {"aa"}


def test_redaction_changes_only_document_with_secret(stages):
    (changed_row,) = set(stages["secrets"]) - set(stages["decontamination"])
    assert len(stages["secrets"]) == len(stages["decontamination"])
    assert changed_row.text.endswith(
        " token = '[SECRET]'"
    ) and changed_row.n_chars == len(changed_row.text)


def test_mixing_emits_whole_documents_at_most_twice(stages):
    assert {row[:-1] for row in stages["mixing"]} <= set(map(tuple, stages["secrets"]))
    assert {row.epoch for row in stages["mixing"]} == {0, 1}


def test_mixing_meets_source_targets_within_half_a_document(spark):
    sources = {"a": 20, "b": 50, "c": 30}
    rows = [
        (i, "one two three four", "aa", source, 18)
        for i, source in enumerate(Counter(sources).elements())
    ]
    docs = spark.createDataFrame(
        [*rows, (100, " ", "aa", "a", 1), (101, None, "aa", "a", 0)], DOCUMENTS_SCHEMA
    ).coalesce(2)
    sampled_counts = Counter(
        row.source for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    )
    assert sampled_counts == {"a": 40, "b": 50, "c": 60}


def test_language_filter_retains_rare_language_in_large_corpus(spark):
    text_expr = "IF(id < 5, 'это совсем короткий текст на русском языке', 'this is a very short text') AS text"
    columns = (
        "id AS doc_id",
        text_expr,
        "IF(id < 5, 'ru', 'en') AS lang",
        "'web' AS source",
        "0L AS n_chars",
    )
    filtered_df = corpus_pipeline.identify_language(
        spark, spark.range(0, 300_000, 1, 3).selectExpr(*columns), ""
    )
    assert dict(filtered_df.groupBy("lang").count().collect()) == {
        "ru": 5,
        "en": 299_995,
    }


def test_language_filter_retains_unlabelled_corpus(spark, caplog):
    docs = spark.createDataFrame(
        [(1, "some text", None, "web", 9), (2, None, None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    rows = corpus_pipeline.identify_language(spark, docs.coalesce(1), "").collect()
    assert [(row.doc_id, row.lang) for row in rows] == [
        (1, "und"),
        (2, "und"),
    ] and "language label" in caplog.text


def test_stages_preserve_document_schema_on_empty_input(spark, sample_data, tmp_path):
    for table in ("documents", "benchmark"):
        empty_df = with_conflicting_columns(
            read(spark, sample_data / "sf0.001", table).limit(0), "row_key", "size"
        )
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    expected_dtypes = read(spark, sample_data / "sf0.001", "documents").dtypes
    for name, _ in corpus_pipeline.STAGES:
        result_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            result_df.drop("epoch" if name == "mixing" else "").dtypes
            == expected_dtypes
            and result_df.isEmpty()
        )
