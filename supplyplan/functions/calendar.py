"""Convert between dates and planning week or fiscal month labels.

All functions are independent of the locale and the session time zone.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    instr,
    length,
    lit,
    make_date,
    rlike,
    startswith,
    substring,
    to_date,
    weekofyear,
    when,
)

from supplyplan.settings import Horizon, add_months

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

WEEK_PATTERN = r"\AW([1-9]|[1-4][0-9]|5[0-3])\.(?!0000)[0-9]{4}\z"

# The fiscal year starts in April and is named after the calendar year in which it starts.
FISCAL_OFFSET_MONTHS = 3

# A month header consists of a 28-character prefix, a label such as Oct-FY24, and a closing bracket.
MONTH_PREFIX_LENGTH = 28


def week_start(day: str) -> Column:
    """Return the Monday on or before a date."""
    return expr(f"date_sub({day}, weekday({day}))")


def is_in_horizon(day: str, horizon: Horizon) -> Column:
    """Check whether a date falls within the planning horizon."""
    return expr(f"{day} >= DATE'{horizon.first}' AND {day} <= DATE'{horizon.last_day}'")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates, such as a horizon's week starts."""
    return expr(_date_array_sql(dates))


def iso_week_label(day: str) -> Column:
    """Format a date as ``W<ISO week>.<ISO year>``, which is unique per week: 2024-12-30 is ``W1.2025``."""
    return expr(iso_week_label_sql(day))


def iso_week_label_sql(day: str) -> str:
    return f"concat('W', weekofyear({day}), '.', extract(YEAROFWEEK FROM {day}))"


def iso_week_name(day: date) -> str:
    """Format a Python date in the same way as ``iso_week_label``."""
    return f"W{day.isocalendar().week}.{day.isocalendar().year}"


def week_label(day: str) -> Column:
    """Format a date as ``W<ISO week>.<calendar year>``, for display only: 2024-12-30 is ``W1.2024``."""
    return expr(f"concat('W', weekofyear({day}), '.', year({day}))")


def week_stamp(day: str) -> Column:
    """Format a date as ``CW<two-digit ISO week>_<calendar year>``."""
    return expr(f"concat('CW', lpad(weekofyear({day}), 2, '0'), '_', year({day}))")


def day_stamp(day: str) -> Column:
    """Format a date as ``ddMMyyyy`` for file names."""
    return date_format(day, "ddMMyyyy")


def upload_date(day: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy/MM/dd`` for order uploads."""
    return date_format(to_date(day), "yyyy/MM/dd")


def fiscal_month_label(day: str) -> Column:
    """Format a date as its month and unpadded fiscal year: 2025-03-31 is ``Mar-FY24``."""
    fiscal_year = f"year(add_months({day}, -{FISCAL_OFFSET_MONTHS}))"
    return expr(f"concat(monthname({day}), '-FY', {fiscal_year} % 100)")


def fiscal_month_name(month: date) -> str:
    """Format a Python date in the same way as ``fiscal_month_label``."""
    fiscal_year = add_months(month, -FISCAL_OFFSET_MONTHS).year
    return f"{MONTH_NAMES[month.month - 1]}-FY{fiscal_year % 100}"


def is_valid_week_label(label: Column | str) -> Column:
    """Check whether a label such as ``W42.2024`` refers to an existing ISO week."""
    year = substring(label, -4, 4).try_cast("int")
    has_53_weeks = weekofyear(make_date(year, lit(12), lit(28))) == 53
    return rlike(label, lit(WEEK_PATTERN)) & (
        ~startswith(label, lit("W53")) | has_53_weeks
    )


def parse_week_label(label: str) -> Column:
    """Return the Monday for a label that passes ``is_valid_week_label``. Week 1 starts after 28 December."""
    year = f"try_cast(right({label}, 4) AS INT)"
    week = f"try_cast(substring({label}, 2, length({label}) - 6) AS INT)"
    return expr(f"next_day(make_date({year} - 1, 12, 28), 'MON') + 7 * ({week} - 1)")


def is_label_in_weeks(label: str, week_starts: Sequence[date]) -> Column:
    """Check whether a label matches one of the given weeks."""
    labels = _week_labels_sql(week_starts)
    return expr(f"{label} IN ({labels})" if labels else "false")


def lookup_week_start(label: str, week_starts: Sequence[date]) -> Column:
    """Look up the Monday for a label that passes ``is_label_in_weeks``. Much cheaper than ``parse_week_label``."""
    position = f"array_position(array({_week_labels_sql(week_starts)}), {label})"
    return expr(f"get({_date_array_sql(week_starts)}, int({position}) - 1)")


def parse_header_date(heading: str) -> Column:
    """Parse a header in strict yyyy-MM-dd format, returning null for any other header."""
    is_date = rf"{heading} RLIKE r'\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z'"
    return expr(f"CASE WHEN {is_date} THEN try_cast({heading} AS DATE) END")


def month_label(heading: Column | str) -> Column:
    """Extract the label from a month header."""
    return substring(
        heading, MONTH_PREFIX_LENGTH + 1, length(heading) - MONTH_PREFIX_LENGTH - 1
    )


def is_valid_month_label(label: Column | str) -> Column:
    """Check whether a label has the form ``Oct-FY24``."""
    return rlike(label, lit(rf"\A({'|'.join(MONTH_NAMES)})-FY[0-9]{{1,2}}\z"))


def parse_month_label(label: Column | str) -> Column:
    """Return the first day of a fiscal month, reading the year as 20xx, or null if the label is invalid."""
    month_index = (instr(lit("".join(MONTH_NAMES)), substring(label, 1, 3)) / 3).cast(
        "int"
    )
    fiscal_year = substring(label, 7, 2).try_cast("int") + 2000
    year = fiscal_year + (month_index < FISCAL_OFFSET_MONTHS).cast("int")
    return when(is_valid_month_label(label), make_date(year, month_index + 1, lit(1)))


def _week_labels_sql(week_starts: Iterable[date]) -> str:
    return ", ".join(f"'{iso_week_name(day)}'" for day in week_starts)


def _date_array_sql(dates: Iterable[date]) -> str:
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return f"CAST(array({literals}) AS ARRAY<DATE>)"
