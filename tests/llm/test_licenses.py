"""Tests for licence scanning against a naive phrase search and hand-written notices."""

import random

import pytest

from supplyplan.llm.license_templates import MENTIONS, TEMPLATES, LicenseTemplate
from supplyplan.llm.licenses import scan_licenses
from supplyplan.llm.queries import license_report
from tests.llm.corpus import (
    documents,
    keeps_extras,
    plain_words,
    generate_random_text,
    with_conflicting_columns,
)


def find_license_mentions(text):
    words = plain_words(text)
    phrases = [(plain_words(mention.text), mention.label) for mention in MENTIONS]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def get_template_scores(spark, texts):
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    return [{match.template: match.score for match in row.licenses} for row in rows]


def test_report_matches_reference_phrase_search(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "under the",
        "MIT",
        "mit License",
        "Apache license,",
        "version",
        "2.0",
        "CC",
        "by-NC",
        "cc by",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        None,
        "",
        "cc by",
        "nc",
        "cc by nc " * 5000,
        generate_random_text(rng, 100_000) + " under the MIT license",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = license_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mentions = find_license_mentions(texts[row.doc_id])
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        assert row.n_words == len(plain_words(texts[row.doc_id]))
        assert row[2:6] == (
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(mentions)


def test_each_template_matches_its_own_text(spark):
    scores_per_doc = get_template_scores(
        spark, [f"Some words. {template.text} More words." for template in TEMPLATES]
    )
    assert all(
        scores[template.name] == 1
        for template, scores in zip(TEMPLATES, scores_per_doc)
    )


def test_matching_tolerates_edits_only_outside_key_phrases(spark):
    notice = next(
        template.text for template in TEMPLATES if template.name == "gpl-3 notice"
    )
    # Synthetic notices, deliberately corrupted for this test.
    reworded = notice.replace("as published by", "as it was once put out by").replace(
        " it ", " this program "
    )
    texts = [
        reworded,
        notice.replace("version 3", "version 9"),
        "GNU General Public License " + "x " * 8 + "version 3",
    ]
    reworded_scores, wrong_version_scores, phrases_only_scores = get_template_scores(
        spark, texts
    )
    assert (
        list(reworded_scores) == ["gpl-3 notice"]
        and 0.6 < reworded_scores["gpl-3 notice"] < 1
    )
    assert wrong_version_scores == phrases_only_scores == {}


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, ["CC BY-NC"] * 3, [None, 1, 1]), "Licenses", "n_words"
    )
    rows = scan_licenses(docs).collect()
    assert [(row.n_words, len(row.licenses), keeps_extras(row)) for row in rows] == [
        (3, 1, True)
    ] * 3
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, ["a"]), [LicenseTemplate("loose", "x", "no braces")]
        )
