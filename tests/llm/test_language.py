"""Tests for language identification on held-out documents and synthetic languages with overlapping vocabulary."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import count, lit

from supplyplan.llm.language import (
    fit_language_model,
    predict_language,
    extract_page_features,
    with_text_likelihoods,
)
from supplyplan.llm.queries import language_report, read
from tests.llm.corpus import (
    keeps_extras,
    generate_random_text,
    with_conflicting_columns,
)

ALPHABET_BY_LANGUAGE = {"aa": "abc", "xx": "xyz"}
AMBIGUOUS_TEXT = "kk"
EVIDENCE_SCHEMA = "name string, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    text = (
        generate_random_text(random.Random(4), 500, ALPHABET_BY_LANGUAGE["aa"])
        + f" {AMBIGUOUS_TEXT}" * 50
    )
    transliterated = text.translate(str.maketrans(*ALPHABET_BY_LANGUAGE.values()))
    rows = [
        (1, text, "aa"),
        (2, transliterated, "xx"),
        (3, None, "yy"),
        (None, "abc", None),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    )


def identify_languages(df, model):
    return predict_language(
        with_text_likelihoods(df.coalesce(2), model), model
    ).collect()


def test_predicts_labels_of_held_out_documents(spark, sample_data):
    docs = read(spark, sample_data / "sf0.01", "documents").withColumns(
        {"host": lit(""), "declared": lit("")}
    )
    rows = identify_languages(
        docs.where("doc_id % 2 = 1"),
        fit_language_model(docs.where("doc_id % 2 = 0"), max_documents=200),
    )
    assert sum(row.language == row.lang and row.accepted for row in rows) >= 0.98 * len(
        rows
    )


def test_priors_resolve_ambiguous_text_without_overriding_clear_text(spark, model):
    rng = random.Random(5)
    background = (
        [("aa", "a.site.one", "aa")] * 60
        + [("xx", "x.site.one", "")] * 9
        + [("xx", "x.shop.one", None)] * 9
    )
    background += [("xx", f"www.site{i}.two", "XX-gb") for i in range(9)]
    cases = [
        ("host", AMBIGUOUS_TEXT, "x.site.one", ""),
        ("domain", AMBIGUOUS_TEXT, "new.shop.one", ""),
        ("suffix", AMBIGUOUS_TEXT, "new.other.two", ""),
        ("declared", AMBIGUOUS_TEXT, None, "xx"),
        ("corpus", AMBIGUOUS_TEXT, "new.other.three", ""),
        (
            "text",
            generate_random_text(rng, 30, ALPHABET_BY_LANGUAGE["aa"]),
            "www.site0.two",
            "xx",
        ),
    ]
    rows = [
        (None, generate_random_text(rng, 20, ALPHABET_BY_LANGUAGE[language]), *metadata)
        for language, *metadata in background
    ] + cases
    predictions = {
        row.name: row.language
        for row in identify_languages(
            spark.createDataFrame(rows, EVIDENCE_SCHEMA), model
        )
        if row.name
    }
    assert predictions == {
        "host": "xx",
        "domain": "xx",
        "suffix": "xx",
        "declared": "xx",
        "corpus": "aa",
        "text": "aa",
    }


def test_rejects_unidentifiable_text_and_scores_long_text_in_full(spark, model):
    rng = random.Random(6)
    long_text = (
        generate_random_text(rng, 20_000, ALPHABET_BY_LANGUAGE["aa"])
        + " "
        + generate_random_text(rng, 90_000, ALPHABET_BY_LANGUAGE["xx"])
    )
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 34!",
        "foreign": generate_random_text(rng, 30, "жщю"),
        "long": long_text,
    }
    docs = spark.createDataFrame(
        [(name, text, None, None) for name, text in texts.items()] * 2, EVIDENCE_SCHEMA
    )
    rows = identify_languages(
        with_conflicting_columns(docs, "Language", "likelihoods"), model
    )
    assert (
        model.languages == ("aa", "xx", "und")
        and len(rows) == 10
        and all(map(keeps_extras, rows))
    )
    assert {(row.name, row.language) for row in rows if row.accepted} == {
        ("long", "xx")
    }
    assert {row.language for row in rows if row.name == "foreign"} == {"und"}


def test_posteriors_match_reference(spark, model):
    rng = random.Random(7)
    hosts = ["a.site.one", "b.site.one", "shop.one", "c.two", ""]
    texts = (
        generate_random_text(rng, 1, rng.choice(["abk", "xyk", "k", "1"]))
        for _ in range(60)
    )
    input_rows = [
        (None, text, rng.choice(hosts), rng.choice(["aa", "xx", ""])) for text in texts
    ]
    rows = identify_languages(spark.createDataFrame(input_rows, EVIDENCE_SCHEMA), model)

    def normalise(weights):
        return weights / weights.sum()

    soft_counts = [
        normalise(np.exp(row.likelihoods)) * (row.n_trigrams > 0) for row in rows
    ]
    corpus_prior = normalise(sum(soft_counts) + 1 / 3)

    def compute_smoothed_prior(target_row, group_key, parent_prior):
        peer_counts = (
            counts
            for row, counts in zip(rows, soft_counts)
            if row is not target_row and group_key(row) == group_key(target_row)
        )
        return normalise(sum(peer_counts) + 5 * parent_prior)

    for row in rows:
        prior = corpus_prior
        for depth in (1, 2, 3) if row.host else ():
            prior = compute_smoothed_prior(
                row, lambda r, depth=depth: r.host.split(".")[-depth:], prior
            )
        declared_ratio = (
            compute_smoothed_prior(row, lambda r: r.declared, corpus_prior)
            / corpus_prior
            if row.declared
            else 1
        )
        posterior = normalise(np.exp(row.likelihoods) * prior * declared_ratio)
        assert (row.language, row.confidence) == (
            model.languages[posterior.argmax()],
            pytest.approx(posterior.max()),
        )


def test_ties_are_broken_alphabetically(spark, model):
    tied_df = spark.sql(
        "SELECT 2 AS n_trigrams, array(-1D, -1D, -9D) AS likelihoods, '' AS host, '' AS declared"
    )
    assert predict_language(tied_df, model).first().language == "aa"


def test_fit_includes_every_label_or_raises_if_model_is_too_large(spark, monkeypatch):
    labelled_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'l' || least(id, 249) AS lang", "'some text' AS text"
    )
    assert (
        len(fit_language_model(labelled_df.coalesce(2), max_documents=10).languages)
        == 251
    )
    monkeypatch.setattr("supplyplan.llm.language.MAX_MODEL_BYTES", 2**20)
    with pytest.raises(ValueError, match="250 different labels"):
        fit_language_model(labelled_df)


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], f"doc_id long, lang string, {EVIDENCE_SCHEMA}")
    assert identify_languages(empty_df, fit_language_model(empty_df)) == []


def test_extracts_visible_text_host_and_declared_language(spark):
    html = '<HTML class="a" LANG=de-AT><script>var t="</p>";</script><!-- <b>no</b> --><p>ja&amp;nein</p><style>x'
    pages_df = spark.createDataFrame(
        [("https://me@A.example:80/x", html), (None, None)], "url string, html string"
    )
    page_row, null_row = extract_page_features(pages_df).collect()
    assert (page_row.text.split(), page_row.host, page_row.declared) == (
        ["ja", "nein"],
        "a.example",
        "de",
    )
    assert (null_row.text, null_row.host, null_row.declared) == (None, "", None)


def test_report_covers_documents_and_pages(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    counts = (
        language_report(spark, data_dir)
        .where("accepted")
        .agg(count("doc_id"), count("page_id"))
        .first()
    )
    assert list(counts) == [
        read(spark, data_dir, table).count() for table in ("documents", "pages")
    ]
