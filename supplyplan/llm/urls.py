"""URL filtering with gradient-boosted trees on lexical features, overridden by explicit allow and block rules.

The trees are fitted with Spark ML and compiled to ``CASE`` expressions, so inference needs only
SQL functions and broadcast joins, with no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from supplyplan.llm.addresses import (
    extract_host,
    extract_host_suffix,
    extract_path,
    extract_query,
)
from supplyplan.llm.frames import bounded_sample, pack_rows, unpack_rows
from supplyplan.storage import checkpoint

# Block rates are computed for the last one, two and three DNS labels of a host.
SUFFIX_DEPTHS = (1, 2, 3)

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URL_COUNT = 2

# Minimum host count and block rate for a hostname word to be considered suspect.
MIN_SUSPECT_HOSTS = 2
MIN_SUSPECT_BLOCK_RATE = 0.9

# Hostname words that indicate gambling, adult, pharmacy, spam and tracking sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "payday",
    "phishing",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class HostStatistics:
    """Block rates per host suffix, the overall block rate, and hashes of suspect hostname words."""

    suffix_rates: DataFrame
    overall_rate: float
    suspect_words: Sequence[int]


@dataclass(frozen=True)
class UrlModel:
    """Host statistics, the fitted ``trees`` (if any), and a SQL expression for the log-odds of blocking."""

    hosts: HostStatistics
    trees: GBTClassificationModel | None
    log_odds: str


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for use when reviewed ones are unavailable: ``blocked`` if any host word is in ``words``."""
    host_words = _extract_host_words(extract_host(col("url")))
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(words))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, max_urls: int = 100_000, trees: int = 15, max_depth: int = 3
) -> UrlModel:
    """Fit a model on up to ``max_urls`` rows of ``url`` and ``blocked``, ignoring rows where either is null.

    Host statistics and trees use disjoint splits of the sample to prevent target leakage. A third of
    the hosts are excluded from the statistics entirely, so the trees also learn to classify unseen
    hosts. The statistics are broadcast, and their size is bounded by the sample's suffixes and words.
    If either class is missing, as with empty input, every URL scores the overall block rate, which
    is 0.25 when there are no labels.
    """
    valid_labels = labelled.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    sample = checkpoint(
        bounded_sample(valid_labels, max_urls, "url").repartition(
            max_urls // 25_000 + 1
        )
    )
    url_count, blocked_count = sample.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    overall_rate = (blocked_count + 0.25) / (url_count + 1)
    in_stats_split = (xxhash64("url") % 4 != 0) & (
        xxhash64(extract_host(col("url"))) % 3 != 0
    )
    suffix_rates = checkpoint(
        _compute_suffix_block_rates(
            sample.where(in_stats_split), overall_rate
        ).coalesce(1)
    )
    host_stats = HostStatistics(
        suffix_rates, overall_rate, _find_suspect_words(sample.where(in_stats_split))
    )
    training, feature_names = with_features(sample.where(~in_stats_split), host_stats)
    training = checkpoint(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training
        )
    )
    if training.select("label").distinct().count() < 2:
        return UrlModel(
            host_stats, None, f"{math.log(overall_rate / (1 - overall_rate))}D"
        )
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    ).fit(training)
    terms = (
        f"{weight}D * {_tree_to_case_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    return UrlModel(host_stats, gbt_model, f"2 * ({' + '.join(terms)})")


def evaluate_on_holdout(labelled: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return the confusion matrix (URL ``count`` by ``blocked`` and ``verdict``) for hosts held out from training."""
    is_holdout = crc32(extract_host(col("url"))) % holdout_modulus == 0
    predictions = classify_urls(
        labelled.where(is_holdout), fit_url_model(labelled.where(~is_holdout))
    )
    return predictions.groupBy("blocked", "verdict").count()


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The longest matching rule applies, with ties going to the first listed. If none matches, ``rule`` is
    null and the verdict is ``block`` for scores of at least ``threshold``, otherwise ``allow``. A URL
    that is null or lacks ``://`` gets an empty host and path, and is blocked as it identifies no site.

    Rows are classified independently, including duplicates. Input columns are preserved unless an
    output column has the same name.
    """
    urls = pack_rows(pages, url=coalesce("url", lit("")))
    url_features, _ = with_features(urls, model.hosts)
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    scored = url_features.withColumns(
        {"ruling": longest_match, "block_score": 1 / (1 + exp(-expr(model.log_odds)))}
    )
    model_verdict = when(
        (col("host") == "") | (col("block_score") >= threshold), "block"
    ).otherwise("allow")
    classified = scored.withColumns(
        {"rule": col("ruling")[0], "verdict": coalesce(col("ruling")[1], model_verdict)}
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict", "block_score")


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of a text in bits, or 0 if it is empty."""

    def accumulate(acc: Column, character: Column) -> Column:
        run_length = when(acc["last"] == character, acc["run"]).otherwise(0)
        delta = (run_length + 1) * log2(run_length + 1) - run_length * log2(
            greatest(run_length, lit(1))
        )
        return struct(
            character.alias("last"),
            (run_length + 1).alias("run"),
            (acc["total"] + delta).alias("total"),
        )

    initial = struct(
        lit("").alias("last"), lit(0).alias("run"), lit(0.0).alias("total")
    )
    length = greatest(F.length(text), lit(1))
    return (
        log2(length)
        - aggregate(sort_array(F.split(text, "")), initial, accumulate)["total"]
        / length
    )


def with_features(
    urls: DataFrame, host_stats: HostStatistics
) -> tuple[DataFrame, list[str]]:
    """Add ``host``, ``path`` and feature columns for each ``url``; return the DataFrame and the feature names.

    An unseen suffix falls back to the block rate of the next shorter suffix.
    """
    df = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    features = _lexical_features(col("url"), col("host"), col("path"))
    suspect_words = F.filter(
        _extract_host_words(col("host")),
        lambda word: xxhash64(word).isin(*host_stats.suspect_words),
    )
    features["suspect_words"] = size(suspect_words)
    fallback_rate = lit(host_stats.overall_rate)
    for depth in SUFFIX_DEPTHS:
        name = f"suffix_rate_{depth}"
        df = df.withColumn("suffix", xxhash64(extract_host_suffix(col("host"), depth)))
        df = df.join(
            broadcast(host_stats.suffix_rates.withColumnRenamed("rate", name)),
            "suffix",
            "left",
        )
        features[name] = fallback_rate = coalesce(name, fallback_rate)
    return df.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    ), list(features)


def _extract_host_words(host: Column) -> Column:
    return array_distinct(regexp_extract_all(host, lit("[a-z]{3,}"), 0))


def _lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(translate(text, characters, ""))

    def char_ratio(text: Column, characters: str) -> Column:
        return count_chars(text, characters) / greatest(F.length(text), lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(extract_query(url)),
        "host_depth": count_chars(host, "."),
        "path_depth": count_chars(path, "/"),
        "digit_ratio": char_ratio(url, "0123456789"),
        "host_digit_ratio": char_ratio(host, "0123456789"),
        "host_hyphens": count_chars(host, "-"),
        "escapes": count_chars(url, "%@"),
        "entropy": entropy(url),
        "parameters": regexp_count(extract_query(url), lit("[^&;]+")),
        "top_level_length": F.length(extract_host_suffix(host, 1)),
        "extension_length": F.length(regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def _compute_suffix_block_rates(sample: DataFrame, overall_rate: float) -> DataFrame:
    """Compute smoothed block rates per host suffix. Suffixes are hashed so row size is independent of URL length."""
    suffixes = array(
        *(
            xxhash64(extract_host_suffix(extract_host(col("url")), depth))
            for depth in SUFFIX_DEPTHS
        )
    )
    rate = (F.sum("label") + PRIOR_URL_COUNT * overall_rate) / (
        count("*") + PRIOR_URL_COUNT
    )
    suffix_labels = sample.select(
        explode(array_distinct(suffixes)).alias("suffix"), "label"
    )
    return suffix_labels.groupBy("suffix").agg(rate.alias("rate"))


def _find_suspect_words(sample: DataFrame) -> list[int]:
    """Return hashes of suspect hostname words. Hosts are weighted equally so one large site cannot dominate."""
    hosts = sample.groupBy(extract_host(col("url")).alias("host")).agg(
        avg("label").alias("label")
    )
    by_word = hosts.select(
        explode(_extract_host_words(col("host"))).alias("word"), "label"
    ).groupBy("word")
    word_flags = by_word.agg(
        (
            (count("*") >= MIN_SUSPECT_HOSTS) & (avg("label") >= MIN_SUSPECT_BLOCK_RATE)
        ).alias("is_suspect")
    )
    return (
        word_flags.where("is_suspect")
        .agg(sort_array(collect_list(xxhash64("word"))))
        .first()[0]
    )


def _tree_to_case_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the subtree starting at the next line of a tree's ``toDebugString`` to a SQL expression."""
    line = next(lines).strip()
    split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    if split is None:
        return f"{float(line.removeprefix('Predict:'))}D"
    left_sql = _tree_to_case_sql(lines, feature_names)
    next(lines)
    return f"CASE WHEN {feature_names[int(split[1])]} <= {split[2]}D THEN {left_sql} ELSE {_tree_to_case_sql(lines, feature_names)} END"
