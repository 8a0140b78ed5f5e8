"""Parse manually entered and exported spreadsheet cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnull,
    lit,
    nanvl,
    nullif,
    replace,
    substring_index,
    trim,
    zeroifnull,
)

# A quantity is either empty or up to twelve digits with an optional sign and fractional part.
QUANTITY_PATTERN = r"\A([+-]?[0-9]{1,12}(\.[0-9]+)?)?\z"


def strip_apostrophes(text: Column | str) -> Column:
    """Remove apostrophes used as text cell prefixes or thousands separators."""
    return replace(text, lit("'"))


def is_quantity(text: Column | str) -> Column:
    """Check whether a cell is blank or contains a plain number. Never returns null."""
    return isnull(text) | trim(strip_apostrophes(text)).rlike(QUANTITY_PATTERN)


def parse_quantity(text: Column | str) -> Column:
    """Parse a cell that passes ``is_quantity``, truncating toward zero. Blank cells become 0."""
    integer_part = substring_index(trim(strip_apostrophes(text)), ".", 1)
    # Convert empty strings to null first, since each failed cast incurs the cost of an exception.
    return zeroifnull(nullif(integer_part, lit("")).try_cast("bigint"))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN (a blank cell) with null, as Spark would include NaN in sums and sort it above every number."""
    return nanvl(number, lit(None))
