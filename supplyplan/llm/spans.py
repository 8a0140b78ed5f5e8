"""Column expressions over spans, which are structs of ``start`` and an exclusive ``end``.

All run in roughly linear time in the text length and span count, so they scale to very large documents.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding repeated evaluation, e.g. inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in log(n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(initial: Column) -> Column:
        passes = sequence(lit(0), floor(log2(greatest(size(initial), lit(1)))))
        return aggregate(
            transform(passes, lambda k: F.pow(2, k).cast("int")), initial, scan_step
        )

    return bind(values, scan)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        indices = transform(sorted_spans, lambda _, i: i)
        group_starts = F.filter(
            indices,
            lambda i: coalesce(
                sorted_spans[i]["start"] > get(max_ends, i - 1), lit(True)
            ),
        )

        def merge_groups(start_indices: Column) -> Column:
            def build_span(start_index: Column, i: Column) -> Column:
                next_start_index = coalesce(
                    get(start_indices, i + 1), size(sorted_spans)
                )
                return span(
                    sorted_spans[start_index]["start"], max_ends[next_start_index - 1]
                )

            return transform(start_indices, build_span)

        return bind(group_starts, merge_groups)

    normalised = sort_array(transform(spans, lambda s: span(s["start"], s["end"])))
    return bind(
        normalised,
        lambda sorted_spans: bind(
            running(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def total_span_length(disjoint_spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        disjoint_spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def between(disjoint_spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans."""

    def find_gaps(spans: Column) -> Column:
        return zip_with(
            concat(array(lit(0)), spans["end"]),
            concat(spans["start"], array(length)),
            span,
        )

    return bind(disjoint_spans, find_gaps)


def cut(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, with offsets in code points.

    With UTF-8, each slice would rescan the text from the start; fixed-width UTF-32 allows direct byte offsets.
    A byte order mark is prepended to each slice so the decoder does not strip one that belongs to the text.
    """
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def extract_substring(utf32: Column, s: Column) -> Column:
        content = substring(utf32, 4 * s["start"] + 1, 4 * (s["end"] - s["start"]))
        return decode(concat(byte_order_mark, content), "UTF-32")

    return bind(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_substring(utf32, s)),
    )
