"""Predict next month's attach rate with a linear model over robust statistics of prior months."""

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, explode, expr, lit, zeroifnull

from supplyplan.functions.series import mean, median
from supplyplan.models.regression import fit_least_absolute, linear_prediction_sql
from supplyplan.operators.attach_rates import (
    HISTORY_MONTHS,
    OBSERVED_MEASURE,
    select_measure_rows,
    summarise_month_headers,
)
from supplyplan.operators.reshape import collect_distinct_dates
from supplyplan.settings import add_months, get_trailing_months
from supplyplan.storage import checkpoint

LOOKBACK_MONTHS = 8

# Feature columns and their initial coefficients for model fitting.
DEFAULT_COEFFICIENTS = {
    "level": 1.0,
    "last_known": 0.0,
    "recent": 0.0,
    "long_run": 0.0,
    "still_selling": 0.0,
}


def suggest_rates(export_df: DataFrame, month: date) -> DataFrame:
    """Return each observed row's suggested rate for ``month`` and a backtest on the previous month.

    A single model is trained on all rows, using every month after the export's first month and
    before the test month, so the suggestion comes from the same model that was backtested.
    """
    test_month = add_months(month, -1)
    training_months = [
        month_start
        for month_start in collect_distinct_dates(
            summarise_month_headers(export_df), "month_start"
        )[1:]
        if month_start < test_month
    ]
    required_months = sorted(
        {
            window_month
            for end_month in (*training_months, test_month)
            for window_month in get_trailing_months(end_month, LOOKBACK_MONTHS + 1)
        }
    )
    rates_df = checkpoint(
        select_measure_rows(export_df, [OBSERVED_MEASURE], required_months).select(
            "row_id", "system_key", "soi", "rates"
        )
    )
    window_start_positions = lit(
        [
            required_months.index(training_month) - LOOKBACK_MONTHS + 1
            for training_month in training_months
        ]
    ).cast("array<int>")
    training_df = (
        _with_features(
            rates_df.select(
                "rates", explode(window_start_positions).alias("first_month")
            ),
            "first_month",
        )
        .selectExpr(
            *DEFAULT_COEFFICIENTS,
            f"element_at(rates, first_month + {LOOKBACK_MONTHS}) AS rate",
        )
        .where("abs(rate) < double('inf')")
    )
    model = fit_least_absolute(checkpoint(training_df), "rate", DEFAULT_COEFFICIENTS)
    for window_start, prediction_col in enumerate(
        ("test_rate", "suggested_rate"), start=len(required_months) - LOOKBACK_MONTHS
    ):
        prediction_sql = f"least(greatest({linear_prediction_sql(model)}, 0), {sys.float_info.max}D) AS {prediction_col}"
        rates_df = _with_features(rates_df, str(window_start)).selectExpr(
            *rates_df.columns, prediction_sql
        )
    return rates_df.select(
        "row_id",
        "system_key",
        "soi",
        element_at("rates", -1).alias("actual_rate"),
        mean(f"slice(rates, -{HISTORY_MONTHS + 1}, {HISTORY_MONTHS})").alias(
            "baseline_rate"
        ),
        "test_rate",
        "suggested_rate",
    )


def _with_features(rows: DataFrame, window_start_sql: str) -> DataFrame:
    """Add features over the lookback window of ``rates`` starting at ``window_start_sql`` (1-based).

    Missing months are skipped, and the remaining rates are clipped to within a factor of two of the
    recent median (``level``), which limits the effect of a rate entered as a percentage. Only
    ``still_selling`` includes missing months, treating them as zeros.
    """
    return (
        rows.selectExpr(
            "*",
            f"reverse(slice(rates, {window_start_sql}, {LOOKBACK_MONTHS})) AS history",
        )
        .selectExpr("*", "filter(history, x -> x > 0 AND x < double('inf')) AS known")
        .withColumn("level", zeroifnull(median("slice(known, 1, 5)")))
        .selectExpr(
            "*",
            "transform(known, x -> least(greatest(x, level / 2), level * 2)) AS tamed",
        )
        .withColumns(
            {
                "last_known": expr("zeroifnull(get(tamed, 0))"),
                "recent": zeroifnull(mean("slice(tamed, 1, 3)")),
                "long_run": zeroifnull(mean("tamed")),
                "still_selling": expr(
                    "IF(array_max(slice(history, 1, 2)) > 0, level, 0)"
                ),
            }
        )
    )
