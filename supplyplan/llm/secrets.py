"""Secret detection using known regex patterns and two character-level Markov models that flag random tokens.

One model is trained on random strings and one on ordinary identifiers. Their log-likelihood ratios
per character bigram fit in a small lookup table, so a scan is one SQL expression without a shuffle.
"""

import math
import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from supplyplan.llm.frames import bounded_sample, fields, pack_rows, unpack_rows
from supplyplan.llm.spans import between, bind, cut, merged, running, span

# Characters used in keys and identifiers. State 0 represents the start of a token or any other character.
TOKEN_ALPHABET = ascii_letters + digits + "+/_=-"
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_=-]"
NUM_STATES = len(TOKEN_ALPHABET) + 1

# Common source code words used to generate synthetic identifiers.
IDENTIFIER_WORDS = """
    abstract access account adapter add address application array async attribute backup base buffer build
    cache callback check class client column command config connection context controller count create current
    data debug default delete document element error event exception execute factory field file filter find
    format function get group handler hash header helper http id image index initialize input instance item
    java job json key layout length level list listener load local lock manager map max message method min
    model module name network next node number object offset option output page parse path policy process
    property provider query queue read remove request resource response result row schema server service
    session set size source start state status stream string system table task test text thread timeout
    type update url user util validate value version view window with worker write zone
""".split()


class SecretPattern(NamedTuple):
    """A detection rule. The secret is ``group`` of ``regex``; it must end the match and be at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. non-random) for each state transition, in thousandths of a bit."""

    millibits: tuple[int, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits per character; positive scores suggest a random token."""
        log_ratios = split(lit(" ".join(map(str, self.millibits))), " ").cast(
            "array<int>"
        )
        total = aggregate(
            _transition_indices(token),
            lit(0).cast("long"),
            lambda acc, idx: acc + log_ratios[idx],
        )
        return total / 1000 / greatest(length(token), lit(1))


def fit_randomness_model(
    samples: DataFrame, smoothing: float = 0.02
) -> RandomnessModel:
    """Train both Markov chains on ``token`` and ``is_random``, ignoring rows where either is null.

    ``smoothing`` is the fraction of each state's probability mass spread uniformly over all next states.
    At most two counts per transition are collected to the driver. With no samples, every score is 0.
    """
    transitions = samples.select(
        col("is_random").cast("boolean"),
        explode(_transition_indices(col("token"))).alias("step"),
    )
    count_rows = transitions.groupBy("is_random", "step").count().collect()
    counts = Counter(
        {(is_random, transition): count for is_random, transition, count in count_rows}
    )

    def fit_chain(is_random: bool) -> list[float]:
        probabilities = []
        for state in range(NUM_STATES):
            next_counts = [
                counts[is_random, state * NUM_STATES + next_state] + 1 / NUM_STATES
                for next_state in range(NUM_STATES)
            ]
            total = sum(next_counts)
            probabilities += [
                (1 - smoothing) * count / total + smoothing / NUM_STATES
                for count in next_counts
            ]
        return probabilities

    return RandomnessModel(
        tuple(
            round(1000 * math.log2(p / q))
            for p, q in zip(fit_chain(True), fit_chain(False))
        )
    )


def build_weakly_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, generated: int = 3000
) -> DataFrame:
    """Build weakly labelled training tokens for use when no reviewed labels are available.

    Negatives are the words, numbers and names in at most ``max_documents`` documents, plus synthetic
    identifiers in common naming styles. Positives are hash digests in common key encodings.
    ``generated`` is the number of synthetic tokens per style and per encoding.
    """
    sample = bounded_sample(docs, max_documents, "doc_id")
    scrubbed_text = regexp_replace(
        "text", "|".join(f"(?:{pattern.regex})" for pattern in SECRET_PATTERNS), " "
    )
    corpus_tokens = sample.select(
        explode(
            regexp_extract_all(scrubbed_text, lit(f"{TOKEN_CHAR_PATTERN}+"), 0)
        ).alias("token")
    )

    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    words = concat_ws(
        " ",
        *(
            vocabulary[pmod(F.hash("id", lit(i)), len(IDENTIFIER_WORDS))]
            for i in range(3)
        ),
    )
    suffixed_words = concat_ws(
        " ", words, when(col("id") % 4 == 0, pmod(F.hash("id"), 10**6))
    )
    identifiers = [
        translate(suffixed_words, " ", separator) for separator in ("_", "-", "/", "")
    ]
    identifiers += [upper(identifiers[0]), translate(initcap(suffixed_words), " ", "")]

    hex_digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(hex_digest))
    alnum = translate(base64, "+/=", "")
    keys = [
        md5(hex_digest),
        base64,
        translate(base64, "+/=", "-_"),
        alnum,
        upper(alnum),
        lower(alnum),
    ]

    def generate_samples(tokens: Sequence[Column], is_random: bool) -> DataFrame:
        ids = docs.sparkSession.range(generated)
        return ids.select(
            explode(array(*tokens)).alias("token"), lit(is_random).alias("is_random")
        )

    corpus_negatives = corpus_tokens.distinct().withColumn("is_random", lit(False))
    return corpus_negatives.union(generate_samples(identifiers, False)).union(
        generate_samples(keys, True)
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_length: int = 20,
    min_bits: float = 0.5,
) -> DataFrame:
    """Scan each full ``text`` and add ``secrets``: every finding's ``kind``, ``start`` and ``end`` (in code points).

    Each pattern yields leftmost, non-overlapping matches. Tokens with at least ``min_length`` characters
    that score at least ``min_bits`` are also reported, with kind ``random``. Findings of different kinds
    may overlap; they are sorted by start, then by pattern order, with ``random`` last. ``match_start``
    is the start of the full regex match, which for an assignment includes the key name.

    Rows are scanned independently, including duplicates; null or empty text has no findings. Input
    columns are preserved, except that an existing ``secrets`` column is replaced.
    """
    text = col("text")
    tokens = _find_pattern_matches(
        text,
        SecretPattern(
            "random", f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{min_length},}}"
        ),
        len(patterns),
    )
    random_tokens = F.filter(
        tokens, lambda finding: model.score(finding["secret"]) >= min_bits
    )
    findings = sort_array(
        concat(
            *(
                _find_pattern_matches(text, pattern, rank)
                for rank, pattern in enumerate(patterns)
            ),
            random_tokens,
        )
    )
    secrets = transform(findings, lambda finding: finding.dropFields("rank", "secret"))
    rows = pack_rows(docs, text=coalesce("text", lit("")))
    return unpack_rows(
        rows.select("row", fields(struct(secrets.alias("secrets")))), "secrets"
    )


def redacted(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each merged span of findings with a placeholder; null text or text without findings is unchanged."""
    clean_segments = cut(text, between(merged(secrets), length(text)))
    return when(size(secrets) > 0, array_join(clean_segments, placeholder)).otherwise(
        text
    )


def _find_pattern_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return the findings for one pattern. End offsets are the cumulative sum of gap and match lengths."""

    def build_finding(secret: Column, match: Column) -> Column:
        return struct(
            (match["end"] - length(secret)).alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(pattern.kind).alias("kind"),
            match["start"].alias("match_start"),
            secret.alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        # Most texts have no match, so avoid rescanning them.
        search_text = when(size(matches) > 0, text).otherwise("")
        gaps = F.slice(split(search_text, pattern.regex), 1, size(matches))
        ends = running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        match_spans = zip_with(
            matches, ends, lambda match, end: span(end - length(match), end)
        )
        return zip_with(
            regexp_extract_all(search_text, lit(pattern.regex), pattern.group),
            match_spans,
            build_finding,
        )

    findings = bind(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)
    return F.filter(
        findings,
        lambda finding: finding["end"] - finding["start"] >= pattern.min_length,
    )


def _transition_indices(token: Column) -> Column:
    """Return each character's (previous state, current state) index into the flattened transition matrix."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    characters = F.filter(split(token, ""), lambda character: character != "")
    return bind(
        transform(characters, lambda character: instr(lit(TOKEN_ALPHABET), character)),
        encode_transitions,
    )
