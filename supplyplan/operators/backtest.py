"""Backtest the forecast check over past months to compare predictor accuracy per system.

Errors cover every pair of observed and planned rows for a system and sales item. They are summed
without materialising the pairs, so cost is linear rather than quadratic in the rows per key.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from supplyplan.operators.attach_rates import (
    HISTORY_MONTHS,
    OBSERVED_MEASURE,
    PAIR_JOIN_KEYS,
    PLANNED_MEASURE,
    history_statistics,
    select_measure_rows,
)
from supplyplan.operators.joins import equi_join, filter_not_null, union_all
from supplyplan.operators.ordering import add_window_columns
from supplyplan.settings import add_months, get_trailing_months
from supplyplan.storage import checkpoint

# Errors below this are floating-point summation noise and are reported as 0.
ERROR_TOLERANCE = 1e-12


def backtest_predictors(
    export: DataFrame, month: date, num_months: int = 6
) -> DataFrame:
    """Compute MAE and RMSE per system and predictor over the ``num_months`` months before ``month``."""
    months = get_trailing_months(add_months(month, -1), HISTORY_MONTHS + num_months)
    measure_rows = select_measure_rows(
        filter_not_null(export, "soi"), [OBSERVED_MEASURE, PLANNED_MEASURE], months
    )
    cases = checkpoint(
        measure_rows.select(*PAIR_JOIN_KEYS, "measure_name", "rates")
    ).selectExpr(
        "*", f"posexplode(slice(rates, -{num_months}, {num_months})) AS (target, rate)"
    )
    observed, planned = (
        cases.where(col("measure_name") == measure)
        for measure in (OBSERVED_MEASURE, PLANNED_MEASURE)
    )
    errors = (
        union_all(
            _compute_history_errors(observed, planned),
            _compute_override_errors(observed, planned),
        )
        .groupBy("system_key", "predictor")
        .agg(*(F.sum(name).alias(name) for name in ("cases", "absolute", "squared")))
    )
    metrics = {
        "mean_abs_error": "absolute / cases",
        "rms_error": "sqrt(squared / cases)",
    }
    return errors.selectExpr(
        "system_key",
        "predictor",
        "cases",
        *(
            f"IF({expr} < {ERROR_TOLERANCE}, 0, {expr}) AS {name}"
            for name, expr in metrics.items()
        ),
    )


def _compute_history_errors(observed: DataFrame, planned: DataFrame) -> DataFrame:
    """Sum each statistic's errors over the observed rows, weighted by the number of matching planned rows."""
    statistics = history_statistics("history")
    with_history = observed.selectExpr(
        "*", f"slice(rates, target + 1, {HISTORY_MONTHS}) AS history"
    )
    stack_args = ", ".join(f"'{name}', {name} - rate" for name in statistics)
    errors = (
        with_history.withColumns(statistics)
        .selectExpr(
            *PAIR_JOIN_KEYS,
            f"stack({len(statistics)}, {stack_args}) AS (predictor, error)",
        )
        .groupBy(*PAIR_JOIN_KEYS, "predictor")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("sum(abs(error)) AS absolute"),
            F.expr("sum(error * error) AS squared"),
        )
    )
    plan_counts = (
        planned.where("target = 0")
        .groupBy(*PAIR_JOIN_KEYS)
        .agg(count("*").alias("plans"))
    )
    return equi_join(errors, plan_counts, PAIR_JOIN_KEYS).selectExpr(
        "system_key",
        "predictor",
        *(f"plans * {name} AS {name}" for name in ("cases", "absolute", "squared")),
    )


def _compute_override_errors(observed: DataFrame, planned: DataFrame) -> DataFrame:
    """Sum the pairwise absolute and squared errors between planned and observed rates for each month.

    With the rates sorted, each gap between consecutive values adds to the absolute error of exactly
    the pairs that span it. Squared errors are derived from means and variances.
    """
    group_keys = [*PAIR_JOIN_KEYS, "target"]
    rates = union_all(
        observed.selectExpr(*group_keys, "rate", "rate AS seen"),
        planned.selectExpr(*group_keys, "rate", "rate AS plan"),
    )
    rate_counts = rates.groupBy(*group_keys, "rate").agg(
        F.expr("count(seen) AS seen"), F.expr("count(plan) AS plans")
    )
    gaps = add_window_columns(
        rate_counts,
        group_keys,
        ["rate"],
        totals={"seen_below": "seen", "plans_below": "plans"},
        following={"next_rate": "rate"},
    ).selectExpr("*", "coalesce(next_rate - rate, 0) AS gap")
    absolute_errors = gaps.groupBy(*group_keys).agg(
        F.expr(
            """sum(plans) * sum(gap * seen_below) + sum(seen) * sum(gap * plans_below)
               - 2 * sum(gap * seen_below * plans_below) AS absolute"""
        )
    )
    squared_errors = rates.groupBy(*group_keys).agg(
        F.expr("count(seen) * count(plan) AS cases"),
        F.expr(
            "var_pop(seen) + var_pop(plan) + pow(avg(seen) - avg(plan), 2) AS mean_square"
        ),
    )
    return (
        squared_errors.where("cases > 0")
        .join(absolute_errors, group_keys)
        .selectExpr(
            "system_key",
            "'override' AS predictor",
            "cases",
            "absolute",
            "cases * mean_square AS squared",
        )
    )
