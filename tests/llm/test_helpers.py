"""Tests for word hashing, span arithmetic and sampling."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, md5, repeat

from supplyplan.llm import spans
from supplyplan.llm.frames import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    bounded_sample,
    configure_arrow_batch_size,
    sample_per_label,
)
from supplyplan.llm.packing import (
    compress,
    decompress,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from supplyplan.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Ragged,
    hash_words,
    chunk_texts,
)
from tests.llm.corpus import plain_words, spaced_words

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("aAb0 _\t\n\x00\x1cÉé😀", max_size=40)
    | st.text("ab", max_size=30),
    max_size=8,
)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    for alphabet, tokenise in ((ALPHANUMERIC, plain_words), (NON_SPACE, spaced_words)):
        hashed = hash_words(batch, alphabet)
        assert hashed.sizes.tolist() == [len(tokenise(text)) for text in texts]
        words = [word for text in texts for word in tokenise(text)]
        assert (
            len(set(zip(words, hashed.values)))
            == len(set(words))
            == len(set(hashed.values))
        )


@given(TEXTS_STRATEGY)
def test_chunks_contain_each_text_exactly_once(texts):
    assert [
        text
        for chunk in chunk_texts(pa.array(texts, pa.string()), 20)
        for text in texts[chunk]
    ] == texts


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_integer_packing_round_trips(rows):
    for encode, decode, order_fn in (
        (pack, unpack, list),
        (pack_sorted, unpack_sorted, sorted),
    ):
        list_array = pa.array(map(order_fn, rows), pa.list_(pa.int64()))
        packed = encode(
            Ragged(list_array.values.to_numpy(), list_array.offsets.to_numpy())
        )
        assert (
            decode(packed).to_arrow() == list_array
            and decode(packed[1:]).to_arrow() == list_array[1:]
        )


@given(st.lists(st.binary(max_size=9) | st.sampled_from([b"z", b"-", b"z" * 900])))
def test_compression_round_trips(values):
    compressed = compress(pa.array(values, pa.binary()))
    assert decompress(compressed).to_pylist() == values and all(
        len(value) < 30 for value in compressed.to_pylist()
    )


def test_merged_spans_and_gaps_reconstruct_text(spark):
    rng = random.Random(1)
    text = "﻿a😀﻿é" * 12
    cases = [
        [(a, a + rng.randint(1, 9)) for a in rng.choices(range(50), k=count)]
        for count in range(20)
    ]
    spans_df = spark.createDataFrame(
        [(case,) for case in cases], "given array<struct<start int, end int>>"
    ).coalesce(1)
    disjoint = spans.merged(col("given"))
    inside, outside = (
        spans.cut(lit(text), spans_col)
        for spans_col in (disjoint, spans.between(disjoint, lit(len(text))))
    )
    for case, size, span_texts, gap_texts in spans_df.select(
        "given", spans.total_span_length(disjoint), inside, outside
    ).collect():
        positions = {position for start, end in case for position in range(start, end)}
        assert size == len(positions)
        assert "".join(span_texts) == "".join(
            text[position] for position in sorted(positions)
        )
        assert (
            "".join(gap + part for gap, part in zip(gap_texts, [*span_texts, ""]))
            == text
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        {
            row.id
            for row in bounded_sample(spark.range(0, 999, 1, n), 40, "id").collect()
        }
        for n in (1, 4)
    )
    assert (
        len(single_partition_ids) == 40 and single_partition_ids == multi_partition_ids
    )


def test_sample_per_label_keeps_all_rows_of_rare_label(spark):
    sample_df = sample_per_label(
        spark.range(999).selectExpr("id", "id < 5 AS rare"), "rare", 40, "id"
    )
    assert dict(sample_df.groupBy("rare").count().collect()) == {True: 5, False: 40}


def test_arrow_batch_size_is_capped_unless_overridden_by_session(spark):
    def get_batch_bytes(session):
        configure_arrow_batch_size(session)
        texts_df = session.range(0, 3000, 1, 1).select(
            repeat(md5(col("id").cast("string")), 100)
        )
        sizes_df = texts_df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        return [row.n for row in sizes_df.collect()]

    assert max(get_batch_bytes(spark.newSession())) < 1.1 * ARROW_BATCH_BYTES
    large_batch_session = spark.newSession()
    large_batch_session.conf.set(ARROW_BATCH_CONFIG_KEY, 50 * ARROW_BATCH_BYTES)
    assert len(get_batch_bytes(large_batch_session)) == 1
