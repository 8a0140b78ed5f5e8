"""Small synthetic corpora and pure-Python reference tokenisers."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "aeiklmnost"
) -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to two partitions."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df, *extra_names: str):
    """Add columns whose names collide with the operators' intermediate columns and some output columns."""
    conflicting_names = (
        "row",
        "node",
        "key",
        "terms",
        "votes",
        "draw",
        "cut",
        "suffix",
        "_right_source",
        "odd.name",
        *extra_names,
    )
    return df.select("*", *(lit("extra").alias(name) for name in conflicting_names))


def keeps_extras(row) -> bool:
    return row["row"] == row["odd.name"] == row["_right_source"] == "extra"
