"""Statistics over short numeric arrays without nulls, such as the monthly values in a spreadsheet row.

They are computed within each row, so no shuffle is needed. Each returns null for an empty array.
Every function takes the name of an array column or any SQL expression that evaluates to an array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def mean(values: str) -> Column:
    """Return the arithmetic mean."""
    return expr(
        f"try_divide(aggregate({values}, 0D, (total, x) -> total + x), size({values}))"
    )


def median(values: str) -> Column:
    """Return the median, averaging the two middle values if the length is even."""
    lower = f"get(sort_array({values}), int((size({values}) - 1) div 2))"
    upper = f"get(sort_array({values}), int(size({values}) div 2))"
    return expr(f"({lower} + {upper}) / 2")


def mode(values: str) -> Column:
    """Return the most frequent value, breaking ties by the smallest value."""
    non_matching_count = f"size(array_remove({values}, x))"
    return expr(
        f"array_min(transform({values}, x -> struct({non_matching_count}, x AS value))).value"
    )
