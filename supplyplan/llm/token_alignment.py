"""Align the tokens of two tokenizers, A and B, by merging their overlapping byte intervals.

Tokens from both sides are sorted by start offset. A new group begins when a start offset reaches the
running maximum of the end offsets, i.e. at a token boundary shared by A and B. Within a group, each
token overlaps the most recent token of the other side. Groups can be used to transfer logits or labels
between models, and corpus-wide link counts give a mapping between the two vocabularies.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from supplyplan.llm.frames import (
    fields,
    configure_arrow_batch_size,
    pack_rows,
    unpack_rows,
)
from supplyplan.llm.vocabularies import (
    Encoder,
    Vocabulary,
    pretokenise,
    get_token_bytes,
)
from supplyplan.llm.words import Ragged, chunk_texts
from supplyplan.storage import checkpoint, scratch_tables

# Spark types of the available output columns. Token and byte offsets are zero-based and end-exclusive.
OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a_end: int, b_end: int, byte_end: int>>",
    "overlaps": "array<struct<a: int, b: int, bytes: int>>",
    "links": "array<long>",
    "notation": "string",
}

ID_BITS = 32


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's tokens for a batch of concatenated texts. Token ``i`` spans ``edges[i]:edges[i + 1]``."""

    ids: Ragged
    edges: np.ndarray

    @classmethod
    def of_texts(
        cls, ids: Ragged, lengths: np.ndarray, text_mask: np.ndarray
    ) -> "Tokens":
        if not text_mask.all():
            ids = Ragged.of_sizes(
                ids.values[np.repeat(text_mask, ids.sizes)], ids.sizes * text_mask
            )
        return cls(ids, np.pad(np.cumsum(lengths[ids.values], dtype=np.int32), (1, 0)))

    @property
    def starts(self) -> np.ndarray:
        return self.edges[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1:]


class Alignment:
    """Groups and overlaps between two tokenizations, with one method per column in ``OUTPUT_TYPES``."""

    def __init__(self, a: Tokens, b: Tokens, id_digits: np.ndarray):
        self.a, self.b, self._decimals = a, b, id_digits
        starts = np.concatenate((a.starts, b.starts))
        ends = np.concatenate((a.ends, b.ends))
        is_b = np.arange(len(starts)) >= len(a.starts)
        order = np.lexsort((is_b, starts))
        running_max_end = np.maximum.accumulate(ends[order])
        self._opens = starts[order] >= np.pad(running_max_end, (1, 0))[:-1]
        self._b_so_far = np.cumsum(is_b[order], dtype=np.int32)

        # Group g spans tokens cuts[g]:cuts[g + 1]. It always starts with an A token because A sorts first on ties.
        group_starts = np.flatnonzero(self._opens)
        self._b_cuts = np.append(self._b_so_far[group_starts], len(b.starts))
        self._a_cuts = np.append(group_starts, len(starts)) - self._b_cuts
        self._text_groups = np.searchsorted(self._a_cuts, a.ids.bounds)

    def n_a(self) -> pa.Array:
        return pa.array(self.a.ids.sizes)

    def n_b(self) -> pa.Array:
        return pa.array(self.b.ids.sizes)

    def n_groups(self) -> pa.Array:
        return pa.array(np.diff(self._text_groups))

    def a_ids(self) -> pa.Array:
        return self.a.ids.to_arrow()

    def b_ids(self) -> pa.Array:
        return self.b.ids.to_arrow()

    def groups(self) -> pa.Array:
        text_idx = Ragged(self._a_cuts[1:], self._text_groups).rows
        a_first = self.a.ids.bounds[text_idx]
        b_first = self.b.ids.bounds[text_idx]
        return _to_struct_lists(
            self._text_groups,
            a_end=self._a_cuts[1:] - a_first,
            b_end=self._b_cuts[1:] - b_first,
            byte_end=self.a.edges[self._a_cuts[1:]] - self.a.edges[a_first],
        )

    def overlaps(self) -> pa.Array:
        a, b = self._overlapping
        offsets = np.searchsorted(a, self.a.ids.bounds)
        text_idx = Ragged(a, offsets).rows
        overlap_bytes = np.minimum(self.a.ends[a], self.b.ends[b]) - np.maximum(
            self.a.starts[a], self.b.starts[b]
        )
        return _to_struct_lists(
            offsets,
            a=a - self.a.ids.bounds[text_idx],
            b=b - self.b.ids.bounds[text_idx],
            bytes=overlap_bytes,
        )

    def links(self) -> pa.Array:
        a, b = self._overlapping
        same_end_idx = np.flatnonzero(self.a.ends[a] == self.b.ends[b])
        a, b = a[same_end_idx], b[same_end_idx]
        pairs = self.a.ids.values[a].astype(np.int64) << ID_BITS | self.b.ids.values[b]
        return Ragged(pairs, np.searchsorted(a, self.a.ids.bounds)).to_arrow()

    def notation(self) -> pa.Array:
        """Format the groups as strings: write each id and its separator to an 8-byte slot, then strip the padding."""
        a_positions = np.arange(len(self.a.starts)) + np.repeat(
            self._b_cuts[:-1], np.diff(self._a_cuts)
        )
        b_positions = np.arange(len(self.b.starts)) + np.repeat(
            self._a_cuts[1:], np.diff(self._b_cuts)
        )
        slots = np.empty(len(self._opens), np.uint64)
        slots[a_positions], slots[b_positions] = (
            self._decimals[self.a.ids.values],
            self._decimals[self.b.ids.values],
        )
        separators = slots.view(np.uint8)[7::8]
        separators[:] = ord(",")
        separators[self._a_cuts[1:] + self._b_cuts[:-1] - 1] = ord("|")
        separators[self._a_cuts[1:] + self._b_cuts[1:] - 1] = ord(";")
        texts = Ragged(slots, self.a.ids.bounds + self.b.ids.bounds)
        return pa.array(
            [
                texts[row].tobytes().translate(None, b"\0")[:-1]
                for row in range(len(texts))
            ],
            pa.string(),
        )

    @cached_property
    def _overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Ordered A and B token indices of all overlaps: each side's latest token at every start inside a group."""
        interior_idx = np.flatnonzero(~self._opens)
        b_running_count = self._b_so_far[interior_idx].astype(np.intp)
        return interior_idx - b_running_count, b_running_count - 1


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and add ``outputs`` without a shuffle.

    - ``n_a``, ``n_b``, ``n_groups``, ``a_ids`` and ``b_ids``: token counts, group count and token ids.
    - ``groups``: each group's end offset in A tokens, B tokens and bytes, including the leading space.
    - ``overlaps``: the indices of each overlapping pair of A and B tokens, and the overlap in bytes.
    - ``links``: ``a_id << 32 | b_id`` for each overlapping pair with the same end offset.
    - ``notation``: the token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or do not round-trip exactly through both tokenizers get zero counts
    and empty values. For a very long text, a task needs about 60 times the text's size in memory.
    Rows are aligned independently, including duplicates, and empty input gives empty output. Input
    columns are preserved unless an output column has the same name.
    """
    if unknown := sorted(set(outputs) - set(OUTPUT_TYPES)):
        raise ValueError(
            f"outputs must be among {', '.join(OUTPUT_TYPES)}, not {unknown}"
        )
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        [(vars(vocab), get_token_bytes(vocab)) for vocab in (a, b)]
    )
    vocab_classes = type(a), type(b)

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_kwargs, vocab_bytes = zip(*broadcast_vocabs.value)
        encoder = Encoder(
            [
                vocab_cls(**kwargs)
                for vocab_cls, kwargs in zip(vocab_classes, vocab_kwargs)
            ]
        )
        id_digits = np.arange(max(map(len, vocab_bytes))).astype("S8").view(np.uint64)
        for texts in batches:
            for chunk in chunk_texts(texts):
                alignment = Alignment(
                    *_tokenise(texts[chunk], encoder, vocab_bytes), id_digits
                )
                yield pa.StructArray.from_arrays(
                    [getattr(alignment, name)() for name in outputs], outputs
                )

    result = arrow_udf(
        align_batches, ", ".join(f"`{name}` {OUTPUT_TYPES[name]}" for name in outputs)
    )("text")
    return unpack_rows(
        pack_rows(docs, text=col("text")).select("row", fields(result)), *outputs
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count ``links`` by ``a_id`` and ``b_id``, flagging the highest ``count`` per ``b_id`` as ``is_best`` (ties included).

    Links are pre-aggregated before the shuffle, so a frequent pair costs one row per task. In any
    link, one token is a suffix of the other, so the number of distinct pairs is roughly bounded by
    the vocabularies' size in bytes, regardless of corpus size.
    """

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["links"].flatten().value_counts().flatten(), ["link", "count"]
            )

    configure_arrow_batch_size(aligned.sparkSession)
    partial_counts = aligned.select("links").mapInArrow(
        count_batch_links, "link long, count long"
    )
    totals = partial_counts.groupBy("link").agg(F.sum("count").alias("count"))
    pairs = totals.selectExpr(
        f"int(link >> {ID_BITS}) AS a_id",
        f"int(link % {2**ID_BITS}) AS b_id",
        "count",
        "link",
    )
    return pairs.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with statistics on their corpus-wide frequency.

    ``n_links`` is the number of links, ``n_best`` the number flagged ``is_best`` by ``count_links``
    (ties included), and ``count_sum`` the sum of their counts. All are 0 for a row without links.
    Duplicate rows are counted separately. The input is materialised once to avoid re-encoding the
    texts, and its rows are never shuffled.
    """
    spark = aligned.sparkSession
    with scratch_tables(spark) as save:
        links = coalesce("links", array().cast(OUTPUT_TYPES["links"]))
        materialised = save(
            pack_rows(aligned, links=links).withColumn(
                "row", col("row").withField("links", lit(0))
            )
        )
        broadcast_counts = spark.sparkContext.broadcast(
            count_links(materialised).select("link", "count", "is_best").toArrow()
        )

        def score_batch(links: pa.Array) -> pa.Array:
            link_counts = broadcast_counts.value
            indices = pc.index_in(links.flatten(), link_counts["link"]).to_numpy()
            row_links = Ragged.of_sizes(indices, links.value_lengths().to_numpy())
            metrics = (
                link_counts[name].to_numpy().astype(np.int64)
                for name in ("is_best", "count")
            )
            sums = (row_links.reduce(np.add, metric[indices]) for metric in metrics)
            return pa.StructArray.from_arrays(
                [row_links.sizes, *sums], ["n_links", "n_best", "count_sum"]
            )

        scores = arrow_udf(score_batch, "n_links long, n_best long, count_sum long")(
            "links"
        )
        scored = checkpoint(materialised.select("row", fields(scores)))
    return unpack_rows(scored, "n_links", "n_best", "count_sum").drop("links")


def _tokenise(
    texts: pa.Array, encoder: Encoder, vocab_bytes: Sequence[pa.Array]
) -> list[Tokens]:
    words = pretokenise(texts)
    encodings = list(zip(encoder.ids(words), vocab_bytes))
    is_lossless = np.logical_and.reduce(
        [words.are_spelt_by(ids, token_bytes) for ids, token_bytes in encodings]
    )
    return [
        Tokens.of_texts(ids, pc.binary_length(token_bytes).to_numpy(), is_lossless)
        for ids, token_bytes in encodings
    ]


def _to_struct_lists(offsets: np.ndarray, **columns: np.ndarray) -> pa.Array:
    records = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in columns.values()], list(columns)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), records)
