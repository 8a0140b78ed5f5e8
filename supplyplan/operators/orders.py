"""Vendor code lookup, upload formatting and pre-upload validation for purchase order lines."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit, to_date

from supplyplan.functions.calendar import upload_date
from supplyplan.operators.dispo import compute_lead_times
from supplyplan.operators.joins import equi_join, filter_not_null
from supplyplan.operators.ordering import get_latest_per_key
from supplyplan.schemas import to_ddl
from supplyplan.settings import OrderSettings

# The fields of an upload record, in order.
UPLOAD_COLUMNS = (
    "ccn",
    "mas_loc",
    "request_div",
    "placed_date",
    "requestor",
    "vendor",
    "pur_loc",
    "pr_item",
    "pr_revision",
    "reqd_date",
    "order_qty",
    "fj_seiban",
    "delivery",
    "inspection",
    "apply_sec_code",
)
ORDER_SCHEMA = to_ddl(
    {
        "row_id": "bigint",
        **dict.fromkeys(("vendor_name", *UPLOAD_COLUMNS), "string"),
        "order_qty": "bigint",
    }
)

# The upload format requires a single space in unused fields and a fixed prefix on vendor codes of any length.
UNUSED_FIELDS = ("pr_revision", "fj_seiban", "apply_sec_code")
VENDOR_PREFIX = "000"

USER_INPUT_COLUMNS = ("requestor", "vendor", "pr_item", "reqd_date", "order_qty")


def with_vendor_codes(
    lines: DataFrame, vendor_codes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the vendor's latest ``vendor_code`` to each line, or a ``vendor_problem`` if the lookup fails."""
    join_keys = [*scope, "vendor"]
    latest_codes = get_latest_per_key(
        vendor_codes.select(*join_keys, "vendor_code", "row_id"), join_keys, ["row_id"]
    )
    vendor_lookup = latest_codes.selectExpr(
        *join_keys, "vendor_code", "true AS is_listed"
    )
    problem_expr = """CASE WHEN vendor IS NULL THEN 'no_vendor'
                      WHEN is_listed IS NULL THEN 'unknown_vendor'
                      WHEN vendor_code IS NULL THEN 'no_code' END AS vendor_problem"""
    return equi_join(lines, vendor_lookup, join_keys, "left").selectExpr(
        "* EXCEPT (is_listed)", problem_expr
    )


def filter_lines_missing_code(coded: DataFrame) -> DataFrame:
    """Return the lines that cannot be ordered because their vendor code is missing."""
    return coded.where("vendor_code IS NULL").drop("vendor_code")


def find_vendors_missing_code(coded: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return vendors without a code and the number of blocked ``lines`` for each."""
    by_vendor = filter_lines_missing_code(coded).groupBy(
        *scope, "vendor", "vendor_problem"
    )
    return by_vendor.agg(count("*").alias("lines"))


def build_upload_lines(
    coded: DataFrame, settings: OrderSettings, placed_on: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Format lines that have a vendor code for upload. ``placed_on`` is a date column or literal."""
    constants = asdict(settings) | dict.fromkeys(UNUSED_FIELDS, " ")
    fields = {
        **{
            name: lit(value)
            for name, value in constants.items()
            if name in UPLOAD_COLUMNS
        },
        "vendor_name": col("vendor"),
        "vendor": concat(lit(VENDOR_PREFIX), "vendor_code"),
        "placed_date": upload_date(expr(placed_on)),
        "reqd_date": upload_date("reqd_date"),
    }
    lines = filter_not_null(coded, "vendor_code").withColumns(fields)
    return lines.select(*scope, "row_id", "vendor_name", *UPLOAD_COLUMNS)


def find_line_problems(lines: DataFrame, vendor_codes: DataFrame) -> DataFrame:
    """Return one row per order line and ``problem``. Duplicates reference their first occurrence."""
    duplicates = (
        lines.groupBy(*USER_INPUT_COLUMNS)
        .agg(expr("min(row_id) AS first_row_id"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    lines_with_codes = with_vendor_codes(lines, vendor_codes)
    problems_expr = """explode(array(
        vendor_problem,
        CASE WHEN pr_item IS NULL THEN 'no_item' END,
        CASE WHEN reqd_date IS NULL THEN 'no_date' END,
        CASE WHEN coalesce(order_qty, 0) <= 0 THEN 'bad_quantity' END,
        CASE WHEN first_row_id < row_id THEN 'repeated' END)) AS problem"""
    joined = equi_join(
        lines_with_codes, duplicates, USER_INPUT_COLUMNS, "left", match_nulls=True
    )
    return filter_not_null(joined.selectExpr("*", problems_expr), "problem").selectExpr(
        "row_id",
        "problem",
        "vendor",
        "pr_item",
        "CASE WHEN problem = 'repeated' THEN first_row_id END AS first_row_id",
    )


def find_lead_time_breaches(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Find lines required sooner than the lead time as of their entry date allows.

    The as-of lookup is an equi-join to each material's history, which has one entry per export.
    """
    history_expr = expr("collect_list(struct(export_date, lead_days)) AS history")
    lead_time_history = (
        compute_lead_times(exports)
        .groupBy(col("codenumber").alias("pr_item"))
        .agg(history_expr)
    )
    dated_lines = lines.selectExpr(
        "row_id", "pr_item", "reqd_date", "date(entered_at) AS entered_on"
    )
    as_of_expr = (
        "inline(array(array_max(filter(history, h -> h.export_date <= entered_on))))"
    )
    return (
        equi_join(dated_lines, lead_time_history, ["pr_item"])
        .selectExpr(*dated_lines.columns, as_of_expr)
        .selectExpr("* EXCEPT (entered_on)", "entered_on + lead_days AS earliest_date")
        .where("reqd_date < earliest_date")
        .selectExpr("*", "datediff(earliest_date, reqd_date) AS days_short")
    )


def estimate_rolling_vendor_materials(
    lines: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute rolling line counts and approximate distinct material counts per vendor and order date.

    Daily HyperLogLog sketches are merged over the window, so each line is read once and a vendor
    has at most one row per day. The sketch size gives a standard error below one percent.
    """
    daily_sketches = (
        filter_not_null(lines, "vendor", "pr_item")
        .groupBy("vendor", to_date("entered_at").alias("order_date"))
        .agg(
            expr("count(*) AS lines"),
            expr("hll_sketch_agg(xxhash64(pr_item), 14) AS sketch"),
        )
    )
    window_spec = f"PARTITION BY vendor ORDER BY unix_date(order_date) RANGE {window_days - 1} PRECEDING"
    return daily_sketches.selectExpr(
        "vendor",
        "order_date",
        f"sum(lines) OVER ({window_spec}) AS lines_{window_days}d",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_spec})) AS materials_{window_days}d",
    )
