"""Caches workbook headers across runs, so that each workbook's headers are decoded only once.

An inbox holds every workbook ever submitted, and each run revalidates all of them, because a file
that has this week's column may lack next week's. The cache therefore stores headers rather than
verdicts. Entries are keyed by the path, size and modification time of the file that stores the
workbook, which is either the workbook itself or a data file of the inbox table.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from supplyplan.editions import Editions
from supplyplan.operators.joins import equi_join, union_all
from supplyplan.sources.layouts import LAYOUTS
from supplyplan.sources.workbooks import FILE_COLUMNS, decode_headers
from supplyplan.storage import Folder, checkpoint_with_stats

CACHE_KEYS = ("file_id", "mark")
CACHE_TABLE = "Headers"


def load_headers_cached(
    inbox_df: DataFrame, folders: Sequence[str], cache_dir: Folder
) -> DataFrame:
    """Return ``decode_headers`` output for the given folders of a ``read_inbox`` result, decoding only cache misses.

    New or replaced workbooks trigger a new cache edition, which also evicts removed workbooks.
    Every row is checked against the inbox before use, so runs may share a cache or stop at any point.
    """
    folder_filter = col("folder").isin(*folders)
    fingerprinted_df = _with_fingerprint(inbox_df)
    store = Editions(cache_dir)
    latest_edition = store.last()
    if latest_edition is None:
        headers_df = decode_headers(fingerprinted_df.where(folder_filter), "mark")
    else:
        cached_df = latest_edition.read_table(CACHE_TABLE)
        hits_df = equi_join(
            cached_df, fingerprinted_df.select(*CACHE_KEYS), CACHE_KEYS, "left_semi"
        )
        misses_df = checkpoint_with_stats(
            equi_join(
                fingerprinted_df.where(folder_filter).select(
                    *CACHE_KEYS, "received_at"
                ),
                cached_df,
                CACHE_KEYS,
                "left_anti",
            )
        )
        if misses_df.isEmpty():
            return hits_df.where(folder_filter).drop("mark")
        headers_df = union_all(
            hits_df,
            decode_headers(
                filter_listed_files(fingerprinted_df, misses_df, CACHE_KEYS), "mark"
            ),
        )
    with store.add(f"{time.time_ns():020d}") as edition:
        written_df = edition.write_table(CACHE_TABLE, headers_df)
    return written_df.where(folder_filter).drop("mark")


def filter_listed_files(
    inbox_df: DataFrame, listed_df: DataFrame, join_keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the inbox files that appear in ``listed_df``, a materialized table of join keys and ``received_at``.

    A join alone would first read the bytes of all files. A filter on the earliest ``received_at`` is
    pushed down to the scan, which then skips older workbooks, or the older row groups of an inbox table.
    """
    earliest_row = (
        listed_df.orderBy("received_at").selectExpr("string(received_at)").first()
    )
    if earliest_row is not None and earliest_row[0] is not None:
        inbox_df = inbox_df.where(f"received_at >= TIMESTAMP_NTZ'{earliest_row[0]}'")
    return inbox_df.join(listed_df.select(*join_keys), list(join_keys), "left_semi")


def _with_fingerprint(inbox_df: DataFrame) -> DataFrame:
    """Add a fingerprint column, ``mark``, that changes with a workbook's stored file or the expected sheets."""
    layout_signature = repr(
        {
            folder: [(sheet.name, sheet.header_row) for sheet in sheets]
            for folder, sheets in LAYOUTS.items()
        }
    )
    return inbox_df.withColumn(
        "mark", xxhash64(*FILE_COLUMNS, "stored_as", lit(layout_signature))
    )
