"""Calibrate class-weighted scores into probabilities that match the observed positive rate (Platt scaling)."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from repeatlens.functions.numbers import logistic, softplus

MAX_PASSES = 200
TOLERANCE = 1e-10


class Calibration(NamedTuple):
    """Logistic calibration of a model's log-odds. The coefficients are None if the fit has no unique optimum."""

    intercept: float | None
    slope: float | None
    converged: bool
    passes: int

    def columns(self, log_odds: Column) -> list[Column]:
        """Return the ``calibrated_proba``, ``intercept`` and ``slope`` columns."""
        intercept = lit(self.intercept).cast("double")
        slope = lit(self.slope).cast("double")
        calibrated = logistic(intercept + slope * log_odds)
        return [
            calibrated.alias("calibrated_proba"),
            intercept.alias("intercept"),
            slope.alias("slope"),
        ]


def fit_calibration(
    scored_df: DataFrame, log_odds_col: str, label_col: str
) -> Calibration:
    """Fit an unregularised maximum-likelihood calibration using Newton's method, with one aggregation per iteration.

    MLlib's logistic regression would return coefficients even for separable classes, where no optimum exists.
    ``scored_df`` should be materialized, since every iteration scans it.
    """
    df = scored_df.select(col(log_odds_col).alias("z"), col(label_col).alias("y"))
    classes_overlap, positive_rate, mean_log_odds = df.selectExpr(
        "min(z) FILTER (WHERE y = 1) < max(z) FILTER (WHERE y = 0) "
        "AND min(z) FILTER (WHERE y = 0) < max(z) FILTER (WHERE y = 1)",
        "avg(y)",
        "avg(z)",
    ).first()
    if not classes_overlap:
        return Calibration(None, None, converged=False, passes=0)

    centred_df = df.withColumn("z", col("z") - mean_log_odds)
    best_params = np.array([math.log(positive_rate / (1 - positive_rate)), 0.0])
    best_loss = math.inf
    step, converged, passes = np.zeros(2), False, 0
    while not converged and passes < MAX_PASSES:
        passes += 1
        loss, gradient, hessian = _loss_and_derivatives(
            centred_df, *(best_params + step)
        )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best_params = best_params + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        # Newton's method converges quadratically, so no further iteration is needed after a step this small.
        converged = bool(
            (
                np.abs(step) <= math.sqrt(TOLERANCE) / 10 * (1 + np.abs(best_params))
            ).all()
        )
    intercept, slope = map(float, best_params + step if converged else best_params)
    return Calibration(intercept - slope * mean_log_odds, slope, converged, passes)


def _loss_and_derivatives(
    df: DataFrame, intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian at the given coefficients."""
    margin = float(intercept) + float(slope) * col("z")
    predictions_df = df.withColumns(
        {"p": logistic(margin), "loss": softplus(margin * expr("1 - 2 * y"))}
    )
    loss, grad_intercept, grad_slope, h00, h01, h11 = predictions_df.selectExpr(
        "sum(loss)",
        "sum(p - y)",
        "sum((p - y) * z)",
        *(f"sum(p * (1 - p) * pow(z, {power}))" for power in range(3)),
    ).first()
    return (
        loss,
        np.array([grad_intercept, grad_slope]),
        np.array([[h00, h01], [h01, h11]]),
    )
