"""Model transit days as a supplier effect plus a shipment size effect.

The two effects are fitted alternately as medians (median polish), which is robust to incorrectly
entered dates. The ledger is pre-aggregated to counts per supplier, size band and duration for fitting.
"""

import sys
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr

from supplyplan.operators.joins import equi_join
from supplyplan.storage import checkpoint

# Bucket quantities into four bands per power of ten (at most 1,234); band -1 is for null, NaN or below 1.
SIZE_BAND_SQL = f"IF(qty >= 1 AND NOT isnan(qty), int(4 * log10(least(qty, {sys.float_info.max}D))), -1)"

# An effect estimated from n lines is scaled by n / (n + shrinkage).
BAND_SHRINKAGE = 2.0
SUPPLIER_SHRINKAGE = 0.2


def predict_transit_days(ledger: DataFrame, monday: date) -> DataFrame:
    """Return ``predicted_days`` for confirmed lines departing on or after ``monday``, trained on earlier ones."""
    lines = ledger.where("kind = 'confirmed'").selectExpr(
        "line_id",
        "supplier",
        "etd",
        f"{SIZE_BAND_SQL} AS band",
        "IF(eta >= etd, datediff(eta, etd), NULL) AS known_days",
    )
    history = checkpoint(
        lines.where(f"etd < DATE'{monday}' AND known_days IS NOT NULL")
        .groupBy("supplier", "band", "known_days")
        .agg(count("*").alias("lines"))
    )
    global_median = history.agg(_weighted_median("known_days")).first()[0] or 0.0
    supplier_medians = history.groupBy("supplier").agg(
        _weighted_median("known_days").alias("rough_days")
    )
    band_effects = checkpoint(
        equi_join(history, supplier_medians, ["supplier"])
        .groupBy("band")
        .agg(
            _regularised_effect("known_days - rough_days", BAND_SHRINKAGE).alias(
                "band_days"
            )
        )
    )
    supplier_effects = (
        equi_join(history, band_effects, ["band"])
        .groupBy("supplier")
        .agg(
            _regularised_effect(
                f"known_days - band_days - {global_median}D", SUPPLIER_SHRINKAGE
            ).alias("supplier_days")
        )
    )
    upcoming_lines = equi_join(
        lines.where(f"etd >= DATE'{monday}'"), broadcast(band_effects), ["band"], "left"
    )
    prediction_sql = f"greatest({global_median}D + zeroifnull(supplier_days) + zeroifnull(band_days), 0)"
    return equi_join(upcoming_lines, supplier_effects, ["supplier"], "left").selectExpr(
        "line_id",
        "supplier",
        "etd",
        "known_days",
        f"{prediction_sql} AS predicted_days",
    )


def _weighted_median(days_sql: str) -> Column:
    return expr(f"percentile({days_sql}, 0.5, lines)")


def _regularised_effect(residual_sql: str, shrinkage: float) -> Column:
    return _weighted_median(residual_sql) * expr(
        f"sum(lines) / (sum(lines) + {shrinkage}D)"
    )
