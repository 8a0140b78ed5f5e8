"""Extract URL components. All are empty strings if the URL is null or lacks ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring_index,
    translate,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _part(url, 2)


def extract_query(url: Column) -> Column:
    return _part(url, 3)


def extract_host_suffix(host: Column, num_labels: int) -> Column:
    """Return the last ``num_labels`` labels of a host, or the whole host if it has fewer."""
    return substring_index(host, ".", -num_labels)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)
