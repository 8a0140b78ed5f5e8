"""Test token alignment against a reference implementation that encodes whole texts and compares byte offsets."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, ltrim, md5, repeat
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplyplan.llm import queries, vocabularies
from supplyplan.llm.token_alignment import (
    OUTPUT_TYPES,
    align_tokens,
    count_links,
    score_links,
)
from supplyplan.llm.vocabularies import ByteLevelVocabulary, read_vocabulary
from tests.llm.corpus import (
    documents,
    keeps_extras,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows

# Synthetic text fragments: assorted whitespace, contractions, special tokens and multi-byte characters.
FRAGMENTS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "the",
    "Unbelievable",
    "'s",
    "'ll",
    "2024",
    "...",
    "é",
    "à",
    "ß",
    "日本語",
    "\U0001f642",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def sides():
    return read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(sides):
    """Return a reference implementation that computes every alignment output for a text."""
    tokenizer = Tokenizer.from_str(sides[0].definition)
    processor = SentencePieceProcessor(model_proto=sides[1].model)
    tokenizer.encode_special_tokens = True
    vocab_bytes = [vocabulary.token_bytes() for vocabulary in sides]

    def align(text: str | None, with_overlaps: bool = True) -> dict:
        a_ids, b_ids = tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, processor.encode(text or "")
        tokens = [
            [lookup[token_id] for token_id in ids]
            for lookup, ids in zip(vocab_bytes, (a_ids, b_ids))
        ]
        if any(b"".join(sequence) != f" {text}".encode() for sequence in tokens):
            a_ids, b_ids, tokens = [], [], [[], []]
        a_offsets, b_offsets = (
            [*accumulate(map(len, sequence), initial=0)] for sequence in tokens
        )
        b_indices = {offset: j for j, offset in enumerate(b_offsets)}
        boundaries = [
            (i, b_indices[offset], offset)
            for i, offset in enumerate(a_offsets)
            if offset in b_indices
        ]
        overlaps = (
            (i, j, min(a_end, b_end) - max(a_start, b_start))
            for i, (a_start, a_end) in enumerate(
                pairwise(a_offsets if with_overlaps else [])
            )
            for j, (b_start, b_end) in enumerate(pairwise(b_offsets))
        )
        formatted_groups = (
            f"{','.join(map(str, a_ids[start[0] : end[0]]))}|{','.join(map(str, b_ids[start[1] : end[1]]))}"
            for start, end in pairwise(boundaries)
        )
        return {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(boundaries) - 1,
            "a_ids": a_ids,
            "b_ids": b_ids,
            "groups": boundaries[1:],
            "overlaps": [overlap for overlap in overlaps if overlap[2] > 0],
            "links": [a_ids[i - 1] << 32 | b_ids[j - 1] for i, j, _ in boundaries[1:]],
            "notation": ";".join(formatted_groups),
        }

    return align


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    return [
        None,
        "",
        " ",
        "a ",
        "a  ",
        "a▁b",
        *random_texts,
        "twice",
        "twice",
        generate_random_text(rng, 80),
        "▁",
        "",
    ]


def test_token_bytes_match_library_decoding(sides):
    tokenizer, (a_bytes, b_bytes) = Tokenizer.from_str(sides[0].definition), (
        vocab.token_bytes() for vocab in sides
    )
    decoded = tokenizer.decode_batch(
        [[token_id] for token_id in range(len(a_bytes))], skip_special_tokens=False
    )
    assert [token.decode(errors="replace") for token in a_bytes] == decoded
    assert (
        sorted(token for token in a_bytes if len(token) == 1)
        == b_bytes[3:259]
        == [bytes([byte]) for byte in range(256)]
    )


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_word_encoding_matches_tokenizer(sides, normalizer):
    vocabulary = ByteLevelVocabulary(
        json.dumps(json.loads(sides[0].definition) | {"normalizer": normalizer})
    )
    rng = random.Random(3)
    entries = [token.decode(errors="ignore") for token in vocabulary.token_bytes()[:-1]]
    words = [f" a{chr(code)}1{chr(code)}'s.{chr(code)}" for code in range(0x600)]
    words += [f" {entry}{rng.choice(entries).strip()}" for entry in entries]
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        words, add_special_tokens=False
    )
    assert vocabulary.merges_by_rank() == (normalizer is None)
    assert vocabulary.load()(words) == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("remembered_chars", [0, vocabularies.REMEMBERED_CHARS])
def test_all_outputs_match_reference(
    spark, sides, plain, texts, remembered_chars, monkeypatch
):
    monkeypatch.setattr(vocabularies, "REMEMBERED_CHARS", remembered_chars)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    actual = align_tokens(documents(session, texts), *sides).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert {name: row[name] for name in OUTPUT_TYPES} == plain(row.text), row.text


def test_texts_that_do_not_round_trip_have_no_tokens(spark, sides):
    scored_df = score_links(align_tokens(documents(spark, [None, "", "a▁b"]), *sides))
    assert (
        rows(scored_df, "n_a n_b n_groups n_links n_best count_sum notation")
        == [(0, 0, 0, 0, 0, 0, "")] * 3
    )


def test_long_text_is_aligned_without_truncation(spark, sides, plain):
    reference = plain("Unbelievably naïve tokens.")
    repeats = 150_000
    docs_df = spark.range(1).select(
        ltrim(repeat(lit(" Unbelievably naïve tokens."), repeats)).alias("text")
    )
    actual = (
        align_tokens(docs_df, *sides, ["n_a", "notation"])
        .select("n_a", md5("notation"))
        .first()
    )
    assert actual == (
        reference["n_a"] * repeats,
        hashlib.md5(";".join([reference["notation"]] * repeats).encode()).hexdigest(),
    )


def test_links_are_scored_by_frequency_and_ties_count_as_best(spark):
    first, second, rare, other = (
        a_id << 32 | b_id for a_id, b_id in ((1, 7), (2, 7), (3, 7), (3, 8))
    )
    links = [
        (0, [first, first, rare]),
        (1, [second, other]),
        (1, [second, other]),
        (2, []),
        (3, None),
    ]
    aligned_df = spark.createDataFrame(links, "doc_id long, links array<long>")
    expected_counts = [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 2, True),
    ]
    assert rows(count_links(aligned_df), "a_id b_id count is_best") == expected_counts
    assert rows(score_links(aligned_df)) == [
        (0, 3, 2, 5),
        (1, 2, 2, 4),
        (1, 2, 2, 4),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_handles_empty_input_and_conflicting_columns(spark, sides):
    assert score_links(align_tokens(documents(spark, []), *sides)).collect() == []
    docs_df = with_conflicting_columns(
        documents(spark, ["one word"], ids=[None]),
        "n_a",
        "links",
        "n_best",
        "link",
        "count",
    )
    (row,) = score_links(align_tokens(docs_df, *sides)).collect()
    assert keeps_extras(row) and (row.doc_id, row.n_a, row.n_best, row.link) == (
        None,
        2,
        2,
        "extra",
    )


def test_rejects_unknown_outputs_and_multi_word_tokens(spark, sides):
    with pytest.raises(ValueError, match="n_c"):
        align_tokens(documents(spark, []), *sides, ["n_c"])
    definition = json.loads(sides[0].definition)
    definition["model"]["vocab"]["ofĠthe"] = 50257
    with pytest.raises(ValueError, match="of the"):
        align_tokens(
            documents(spark, []), ByteLevelVocabulary(json.dumps(definition)), sides[1]
        )


def test_token_alignment_report_matches_reference(spark, sample_data, plain):
    docs = pq.read_table(sample_data / "sf0.001" / "documents.parquet").to_pylist()
    alignments = {
        doc["doc_id"]: plain(doc["text"], with_overlaps=False) for doc in docs
    }
    counts = Counter(
        link for alignment in alignments.values() for link in alignment["links"]
    )
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    expected = [
        (
            doc_id,
            *(alignment[name] for name in ("n_a", "n_b", "n_groups")),
            len(alignment["links"]),
            sum(
                counts[link] == max_counts[link % 2**32] for link in alignment["links"]
            ),
            sum(counts[link] for link in alignment["links"]),
            alignment["notation"]
            and hashlib.sha256(alignment["notation"].encode()).hexdigest(),
        )
        for doc_id, alignment in sorted(alignments.items())
    ]
    assert (
        rows(queries.token_alignment_report(spark, str(sample_data / "sf0.001")))
        == expected
    )
