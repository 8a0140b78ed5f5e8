"""Least absolute deviations (LAD) linear regression, which is robust to data entry errors."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

# Lower bound on absolute residuals, which keeps the weights finite.
MIN_RESIDUAL = 1e-3

# Coefficients are rounded so they do not depend on floating-point summation order across tasks.
COEFFICIENT_DECIMALS = 6


def linear_prediction_sql(coefficients: Mapping[str, float]) -> str:
    """Build the SQL expression for a linear model's prediction from its feature columns."""
    return " + ".join(
        f"{coefficient!r}D * {feature}" for feature, coefficient in coefficients.items()
    )


def fit_least_absolute(
    examples: DataFrame, target: str, start: Mapping[str, float], passes: int = 5
) -> dict[str, float]:
    """Fit coefficients by iteratively reweighted least squares (IRLS), initialised from ``start``.

    Each pass runs one aggregation over all examples to build the normal equations, whose size
    depends only on the number of features. Coefficients the data does not determine are left
    unchanged. If the products overflow, fitting stops and the current coefficients are returned.
    """
    coefficients = dict(start)
    products_sql = ", ".join(
        f"coalesce(sum(weight * {left} * {right}), 0)"
        for left in start
        for right in (*start, "residual")
    )
    for _ in range(passes):
        sums = (
            examples.selectExpr(
                "*", f"{target} - ({linear_prediction_sql(coefficients)}) AS residual"
            )
            .selectExpr("*", f"1 / greatest(abs(residual), {MIN_RESIDUAL}D) AS weight")
            .selectExpr(f"array({products_sql})")
            .first()[0]
        )
        if not np.isfinite(sums).all():
            break
        equations = np.reshape(sums, (len(start), len(start) + 1))
        deltas = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
        coefficients = {
            feature: round(coefficient + float(delta), COEFFICIENT_DECIMALS)
            for (feature, coefficient), delta in zip(coefficients.items(), deltas)
        }
    return coefficients
