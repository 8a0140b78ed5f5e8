"""Observed and planned attach rates: how often a sales item is sold with a system."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, substring, transform, translate

from supplyplan.functions import series
from supplyplan.functions.calendar import (
    fiscal_month_name,
    month_label,
    parse_month_label,
    is_valid_month_label,
)
from supplyplan.operators.joins import (
    equi_join,
    filter_not_null,
    many_to_many_join,
    union_all,
)
from supplyplan.operators.ordering import number_rows, get_top_n_per_key
from supplyplan.operators.reshape import collect_distinct_dates, unpivot_cells
from supplyplan.schemas import InputError
from supplyplan.settings import add_months, get_trailing_months
from supplyplan.storage import checkpoint

# Measure names for the observed and planned rates in the export.
OBSERVED_MEASURE = "Attach Rate As Is"
PLANNED_MEASURE = "Attach Rate Override"

# Systems whose name contains this marker are excluded from planning.
EXCLUDED_SYSTEM_MARKER = " CS"

STATISTICS = {"average": series.mean, "median": series.median, "mode": series.mode}
WINDOW_MONTHS = (3, 6)
HISTORY_MONTHS = max(WINDOW_MONTHS)
STATISTIC_COLUMNS = tuple(
    f"{name}_{months}_mth" for name in STATISTICS for months in WINDOW_MONTHS
)

PAIR_JOIN_KEYS = ("system_key", "soi")
ITEM_DETAIL_COLUMNS = ("soi_description", "soi_status", "av_comment")

# Deviations are rounded to this many decimal places before comparison.
DEVIATION_DECIMALS = 6


def select_system_rows(export: DataFrame, key_length: int | None) -> DataFrame:
    """Filter out excluded systems and add the ``system_key`` that the rest of this module requires.

    Names that share their first ``key_length`` characters map to the same key.
    """
    key = translate("system_name", " ", "_")
    included = export.where(f"NOT contains(system_name, '{EXCLUDED_SYSTEM_MARKER}')")
    return included.withColumn(
        "system_key", key if key_length is None else substring(key, 1, key_length)
    )


def clean_rates(export: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot the export into long-format monthly rates, filling null and NaN rates with 0."""
    cells = _with_month(unpivot_cells(export)).where(
        is_valid_month_label("month_label")
    )
    return cells.selectExpr(
        *scope,
        "row_id",
        "cell_no",
        "system_key",
        "system_status",
        "soi",
        *ITEM_DETAIL_COLUMNS,
        "measure_name",
        "month_label",
        "month_start",
        "coalesce(nanvl(val, 0), 0) AS rate",
    )


def summarise_month_headers(export: DataFrame) -> DataFrame:
    """Return each header in the export with its ``cells`` count and parsed month, if any."""
    header_rows = export.groupBy(col("cells.heading").alias("headings")).count()
    headers = header_rows.selectExpr("explode(headings) AS heading", "count")
    return _with_month(headers.groupBy("heading").agg(F.sum("count").alias("cells")))


def require_months(export: DataFrame, month: date) -> None:
    """Raise ``InputError`` if the export is missing ``month`` or any month in its history window.

    The check short-circuits on the first row with all required months, avoiding a full scan of a valid export.
    """
    required_months = get_trailing_months(month, HISTORY_MONTHS + 1)
    has_all_months = " AND ".join(
        f"{_month_position_sql(m)} IS NOT NULL" for m in required_months
    )
    if _with_labels(export).where(has_all_months).isEmpty():
        available_months = collect_distinct_dates(
            summarise_month_headers(export), "month_start"
        )
        missing = [
            fiscal_month_name(m) for m in required_months if m not in available_months
        ]
        if missing:
            raise InputError(f"attach_export lacks months: {', '.join(missing)}")


def select_measure_rows(
    export: DataFrame, measures: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Select rows of ``measures`` that have any valid month header and add a ``rates`` array for ``months``.

    Missing or blank months default to 0. If a month is duplicated, its first cell is used.
    """
    has_month_header = exists(
        "cells.heading", lambda header: is_valid_month_label(month_label(header))
    )
    measure_rows = _with_labels(
        export.where(col("measure_name").isin(*measures) & has_month_header)
    )
    cell_exprs = (
        f"element_at(cells, {_month_position_sql(month)})" for month in months
    )
    rates_sql = ", ".join(f"coalesce(nanvl({cell}.val, 0), 0)" for cell in cell_exprs)
    return measure_rows.selectExpr(
        "* EXCEPT (cells, labels)", f"array({rates_sql}) AS rates"
    )


def history_statistics(history_col: str) -> dict[str, Column]:
    """Build mean, median and mode columns over the last three and last six elements of a rate array."""
    return {
        f"{name}_{months}_mth": statistic(f"slice({history_col}, -{months}, {months})")
        for name, statistic in STATISTICS.items()
        for months in WINDOW_MONTHS
    }


def summarise_rate_history(export: DataFrame, month: date) -> DataFrame:
    """Return the observed rows with rate statistics for the months before ``month``."""
    observed = select_measure_rows(
        export,
        [OBSERVED_MEASURE],
        get_trailing_months(add_months(month, -1), HISTORY_MONTHS),
    )
    return observed.withColumns(history_statistics("rates")).drop("rates")


def select_planned_rates(
    export: DataFrame, month: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the planned rows with their rate for ``month`` as ``actual_ar``."""
    planned = select_measure_rows(export, [PLANNED_MEASURE], [month])
    return planned.selectExpr(
        *scope, *PAIR_JOIN_KEYS, "row_id AS override_row_id", "rates[0] AS actual_ar"
    )


def check_forecast(
    export: DataFrame, month: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each planned rate to the statistics of every observed row for the same system and sales item."""
    pairs = many_to_many_join(
        summarise_rate_history(export, month),
        select_planned_rates(export, month, scope),
        [*scope, *PAIR_JOIN_KEYS],
    )
    return pairs.select(
        *scope,
        "row_id",
        "override_row_id",
        *PAIR_JOIN_KEYS,
        *ITEM_DETAIL_COLUMNS,
        "actual_ar",
        *STATISTIC_COLUMNS,
    )


def index_systems(export: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Number each system and status in order of first appearance and count its distinct source names."""
    systems = export.groupBy(*scope, "system_key", "system_status").agg(
        expr("min(row_id) AS first_row_id"),
        expr("count(DISTINCT system_name) AS source_names"),
    )
    return number_rows(systems, scope, ["first_row_id"], "list_no").select(
        "list_no", *systems.columns
    )


def find_largest_deviations(
    export: DataFrame, month: date, count: int = 5
) -> DataFrame:
    """Return each system's top ``count`` planned rates by absolute deviation from the three-month average.

    This ranks the pairs of ``check_forecast`` without the full many-to-many join: only the highest
    and lowest few observed and planned rates of a sales item can appear in a top-ranked pair.
    """
    observed = summarise_rate_history(export, month).selectExpr(
        *PAIR_JOIN_KEYS, "false AS is_plan", "row_id", "average_3_mth AS rate"
    )
    planned = select_planned_rates(export, month).selectExpr(
        *PAIR_JOIN_KEYS,
        "true AS is_plan",
        "override_row_id AS row_id",
        "actual_ar AS rate",
    )
    candidates = _filter_extreme_rates(
        filter_not_null(union_all(observed, planned), "soi"), count
    )
    pairs = equi_join(
        candidates.where("NOT is_plan").selectExpr(
            *PAIR_JOIN_KEYS, "row_id", "rate AS average_3_mth"
        ),
        candidates.where("is_plan").selectExpr(
            *PAIR_JOIN_KEYS, "row_id AS override_row_id", "rate AS actual_ar"
        ),
        PAIR_JOIN_KEYS,
    )
    deviation_sql = (
        f"round(actual_ar - average_3_mth, {DEVIATION_DECIMALS}) AS deviation"
    )
    order_by = [F.abs("deviation").desc(), "row_id", "override_row_id"]
    deviations = pairs.selectExpr("*", deviation_sql).where("deviation <> 0")
    return get_top_n_per_key(
        deviations, ["system_key"], order_by, count, "deviation_rank"
    ).select(
        "system_key",
        "deviation_rank",
        "soi",
        "row_id",
        "override_row_id",
        "actual_ar",
        "average_3_mth",
        "deviation",
    )


def _filter_extreme_rates(rates: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` highest and lowest rates per system, sales item and ``is_plan`` value.

    Ties are broken by ``row_id``. Rates within a small tolerance of either threshold are also
    kept, since their deviations may tie after rounding.
    """
    group_keys = [*PAIR_JOIN_KEYS, "is_plan"]
    rates = checkpoint(
        get_top_n_per_key(
            rates, [*group_keys, "rate"], ["row_id"], count, "place"
        ).drop("place")
    )
    signed_rates = rates.selectExpr(
        *group_keys, "stack(2, 1, rate, -1, -rate) AS (direction, rate)"
    )
    thresholds = (
        get_top_n_per_key(
            signed_rates, [*group_keys, "direction"], ["rate"], count, "place"
        )
        .groupBy(*group_keys)
        .agg(
            expr("max(rate) FILTER (WHERE direction = 1) AS low"),
            expr("-max(rate) FILTER (WHERE direction = -1) AS high"),
        )
    )
    tolerance = 2 * 10**-DEVIATION_DECIMALS
    candidates = equi_join(rates, thresholds, group_keys).where(
        f"rate <= low + {tolerance} OR rate >= high - {tolerance}"
    )
    return checkpoint(candidates.drop("low", "high"))


def _with_month(cells: DataFrame) -> DataFrame:
    labelled = cells.withColumn("month_label", month_label("heading"))
    return labelled.withColumn("month_start", parse_month_label("month_label"))


def _with_labels(export: DataFrame) -> DataFrame:
    return export.withColumn("labels", transform("cells.heading", month_label))


def _month_position_sql(month: date) -> str:
    """Build SQL for the first position of ``month`` in ``labels``; single-digit years may be zero-padded."""
    name, year = fiscal_month_name(month).split("-FY")
    label_variants = sorted({f"{name}-FY{year}", f"{name}-FY{year.zfill(2)}"})
    positions_sql = ", ".join(
        f"nullif(array_position(labels, '{label}'), 0)" for label in label_variants
    )
    return f"int(least({positions_sql}, NULL))"
