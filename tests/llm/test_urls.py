"""Test URL rules on hand-computed cases and the tree model on holdout accuracy. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
import xxhash
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from supplyplan.llm.queries import URL_RULES, read, url_verdicts
from supplyplan.llm.urls import (
    UrlRule,
    entropy,
    fit_url_model,
    evaluate_on_holdout,
    classify_urls,
    label_by_host_words,
)
from tests.llm.corpus import (
    keeps_extras,
    generate_random_text,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Generate (url, blocked) pairs. Blocked URLs have a numeric host, many query parameters, or just a low-reputation suffix."""
    rng = random.Random(seed)
    generators = (
        lambda: (
            f"https://{generate_random_text(rng, 1)}.shop.example/{generate_random_text(rng, 1)}",
            False,
        ),
        lambda: (
            f"https://{generate_random_text(rng, 1)}.news.example/{generate_random_text(rng, 1)}?page={rng.randint(1, 9)}",
            False,
        ),
        lambda: (
            f"https://{generate_random_text(rng, 1)}.shop.example/{generate_random_text(rng, 1)}?a=1&b=2&c=3&d=4",
            True,
        ),
        lambda: (f"https://{rng.getrandbits(40)}.news.example/", True),
        lambda: (
            f"https://{generate_random_text(rng, 1)}.scam.example/{generate_random_text(rng, 1)}",
            True,
        ),
    )
    return [rng.choice(generators)() for _ in range(count)]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        spark.createDataFrame(
            [(None, True), ("http://a.example", None)], LABELLED_URLS_SCHEMA
        )
    )


def test_model_classifies_unseen_urls(spark):
    model = fit_url_model(
        spark.createDataFrame(generate_labelled_urls(1, 900), LABELLED_URLS_SCHEMA),
        max_urls=600,
        trees=4,
    )
    rows = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 300), LABELLED_URLS_SCHEMA),
        model,
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 295
    assert all(0 < row.block_score < 1 for row in rows)


def generate_labelled_hosts(count):
    """Yield labelled URLs separable only by host words. Hyphens, lengths and suffixes are similar in both classes."""
    rng = random.Random(3)
    for word in rng.choices(["casino", "pills", "bakery", "bonn"], k=count):
        host = rng.choice(["{}-{}.net", "{}.{}.de", "www.{}-{}.de"]).format(
            generate_random_text(rng, 1), word
        )
        yield f"https://{host}/{generate_random_text(rng, 1)}", word in (
            "casino",
            "pills",
        )


def test_holdout_hosts_are_classified_by_words_not_hyphens(spark):
    labelled_df = spark.createDataFrame(
        generate_labelled_hosts(600), LABELLED_URLS_SCHEMA
    ).coalesce(1)
    assert {row[:2] for row in evaluate_on_holdout(labelled_df).collect()} == {
        (True, "block"),
        (False, "allow"),
    }


def test_url_verdicts_match_reference_rules_and_model_scores(
    spark, sample_data, monkeypatch
):
    pages_df = read(spark, sample_data / "sf0.01", "pages")
    labelled_df = spark.createDataFrame(
        [*generate_labelled_urls(4, 300), *generate_labelled_hosts(300)],
        LABELLED_URLS_SCHEMA,
    ).coalesce(1)
    model = fit_url_model(labelled_df.union(label_by_host_words(pages_df)), trees=6)
    monkeypatch.setattr("supplyplan.llm.urls.fit_url_model", lambda _: model)
    rates = dict(model.hosts.suffix_rates.collect())
    urls = dict(pages_df.select("page_id", "url").collect())

    def hash_text(text: str) -> int:
        return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)

    def extract_features(url: str, host: str, path: str, query: str) -> list[float]:
        digit_ratios = [sum(map(str.isdigit, text)) / len(text) for text in (url, host)]
        url_entropy = -sum(
            n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
        )
        extension = re.search(r"\.([^./]*)$|$", path)[1] or ""
        suspect_count = sum(
            hash_text(word) in model.hosts.suspect_words
            for word in set(re.findall("[a-z]{3,}", host))
        )
        backoff_rates = [model.hosts.overall_rate]
        for depth in (1, 2, 3):
            backoff_rates.append(
                rates.get(
                    hash_text(".".join(host.split(".")[-depth:])), backoff_rates[-1]
                )
            )
        return [
            *(
                len(url),
                len(host),
                len(query),
                host.count("."),
                path.count("/"),
                *digit_ratios,
                host.count("-"),
            ),
            *(
                url.count("%") + url.count("@"),
                url_entropy,
                len(re.findall("[^&;]+", query)),
                len(host.split(".")[-1]),
            ),
            *(len(extension), suspect_count, *backoff_rates[1:]),
        ]

    actual = url_verdicts(spark, sample_data / "sf0.01", labelled_df).collect()
    assert len(actual) == len(urls)
    for row in actual:
        _, host, path, query, _ = urlsplit(urls[row.page_id])
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        score = model.trees.predictProbability(
            Vectors.dense(extract_features(urls[row.page_id], host, path, query))
        )[1]
        verdict = rule.verdict if rule else "block" if score >= 0.5 else "allow"
        assert row[1:] == (
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
            pytest.approx(score),
        )


def test_rule_order_breaks_ties_and_untrained_model_allows_unmatched_urls(spark):
    pages_df = spark.createDataFrame(
        [("http://a.org/xy", None), ("http://a.net/", None)], LABELLED_URLS_SCHEMA
    ).coalesce(1)
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "org", "/xy")]
    model = fit_url_model(pages_df.limit(0))
    for ordered_rules in (rules, rules[::-1]):
        assert [
            row.verdict
            for row in classify_urls(pages_df, model, ordered_rules).collect()
        ] == [ordered_rules[0].verdict, "allow"]


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "https://WWW.Example.org/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "ftp://É.example.com:21/de/": ("É.example.com:21", "/de/", None, "allow"),
        "http://example.com/fr/"
        + "x" * 200_000: ("example.com", "/fr/" + "x" * 200_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in expected] * 2, "url string"),
        "Host",
        "verdict",
    )
    classified_df = classify_urls(pages_df, untrained, URL_RULES)
    rows = classified_df.collect()
    assert len(rows) == 2 * len(expected) and all(map(keeps_extras, rows))
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert classify_urls(pages_df.limit(0), untrained).isEmpty()


def test_entropy_matches_character_level_shannon_entropy(spark):
    texts_df = spark.createDataFrame([("",), ("aaaa",), ("abab😀c",)], "text string")
    for text, actual in texts_df.select("text", entropy(col("text"))).collect():
        assert actual == pytest.approx(
            -sum(
                n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
            )
        )


def test_weak_labels_require_whole_word_match_in_host(spark):
    urls = [
        ("http://free-BETS.example/",),
        ("http://alphabets.example/casino",),
        (None,),
    ]
    assert [
        row.blocked
        for row in label_by_host_words(
            spark.createDataFrame(urls, "url string")
        ).collect()
    ] == [
        True,
        False,
        False,
    ]
