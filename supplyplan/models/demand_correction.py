"""Correct next week's gross demand for each material's historical forecast bias.

The weekly error is log((actual + 1) / (planned + 1)). A material's bias is the median over all past
weeks, outliers included, which is robust to data entry errors. It is shrunk towards the global bias
using a weight estimated as in credibility theory: the higher the variance between materials and the
lower the week-to-week variance within them, the more weight a material's own history gets.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from supplyplan.models.regression import COEFFICIENT_DECIMALS
from supplyplan.operators.dispo import clean_cells, aggregate_by_material_week
from supplyplan.operators.joins import filter_not_null
from supplyplan.storage import checkpoint


def correct_demand(
    exports: DataFrame, export_dates: Sequence[date], monday: date
) -> DataFrame:
    """Return last week's plan, the bias-corrected plan and actual demand for the week of ``monday``.

    Only ``export_dates`` before ``monday`` are used for training.
    """
    weeks = sorted(
        {day for day in export_dates if day < monday and day.weekday() == 0} | {monday}
    )
    cells = clean_cells(exports, weeks).where(
        "week_start IN (export_date, export_date + 7)"
    )
    is_training_week = (
        f"week_start < DATE'{monday}' AND actual IS NOT NULL AND planned IS NOT NULL"
    )
    target_week_filter = f"FILTER (WHERE week_start = DATE'{monday}')"
    material_stats = checkpoint(
        aggregate_by_material_week(cells, ["gross_demand"], ["export_date"])
        .repartition("codenumber")
        .groupBy("codenumber", "week_start")
        .agg(
            expr(
                "sum(gross_demand) FILTER (WHERE export_date < week_start) AS planned"
            ),
            expr("sum(gross_demand) FILTER (WHERE export_date = week_start) AS actual"),
        )
        .selectExpr(
            "*",
            f"IF({is_training_week}, log1p(greatest(actual, 0)) - log1p(greatest(planned, 0)), NULL) AS miss",
        )
        .groupBy("codenumber")
        .agg(
            expr(f"sum(planned) {target_week_filter} AS planned_qty"),
            expr(f"sum(actual) {target_week_filter} AS actual_qty"),
            expr("count(miss) AS weeks"),
            expr("median(miss) AS miss"),
            expr("stddev_samp(miss) AS noise"),
        )
    )
    estimates = material_stats.selectExpr(
        "avg(miss)", "try_divide(pow(avg(noise), 2), var_pop(miss))"
    ).first()
    global_bias, shrinkage = (
        round(value or 0.0, COEFFICIENT_DECIMALS) for value in estimates
    )
    bias_sql = f"{global_bias}D + zeroifnull(try_divide(weeks * (miss - {global_bias}D), weeks + {shrinkage}D))"
    prediction_sql = f"greatest((greatest(planned_qty, 0) + 1) * exp({bias_sql}) - 1, 0) AS predicted_qty"
    return filter_not_null(material_stats, "planned_qty").selectExpr(
        "codenumber", "planned_qty", "actual_qty", prediction_sql
    )
