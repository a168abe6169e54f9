"""Interpretable linear baselines that other forecast models are expected to outperform."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.errors import NotConvergedError
from gaugecast.functions.clock import year_and_month
from gaugecast.functions.values import column, is_finite
from gaugecast.models.shards import Shards, hash_partition, compute_shard_count
from gaugecast.operators.examples import Examples, is_scoring_period, is_training_period
from gaugecast.operators.scaling import Scaler
from gaugecast.schema import TARGET, filter_has_reading_key

_MIN_SHARD_ROWS = 10_000
_MAX_PASSES = 200
_RELATIVE_TOLERANCE = 2e-5
# Residuals are floored at this fraction of the mean error, which caps the weights and keeps the system well conditioned.
_RESIDUAL_FLOOR = 1e-3


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients for the unscaled features (`intercept` first) and the training MAE."""

    coefficients: dict[str, float]
    n_rows: int
    train_mae: float


def fit_least_absolute_error(examples: Examples) -> LinearFit:
    """Fit a linear model that minimises MAE using iteratively reweighted least squares (IRLS).

    Each iteration sums the weighted normal equations across shards and solves them.
    """
    scaler = Scaler.fit(examples.train, examples.features)
    n_shards = compute_shard_count(scaler.n_rows, _MIN_SHARD_ROWS)
    scaled_df = scaler.transform(
        hash_partition(examples.train, examples.keys, n_shards)
    )
    design_df = scaled_df.select(
        F.lit(1.0).alias("_intercept"), *map(column, examples.features), examples.label
    )

    n_terms = len(examples.features) + 1
    best_coefs = candidate_coefs = np.zeros(n_terms)
    best_error, floor = np.inf, None
    with Shards(design_df, n_shards, np.float64) as shards:
        for _ in range(_MAX_PASSES):
            totals = (
                shards.sum(
                    partial(
                        _compute_normal_equations,
                        coefficients=candidate_coefs,
                        floor=floor,
                    )
                )
                / scaler.n_rows
            )
            error, equations = totals[0], totals[1:].reshape(n_terms, n_terms + 1)
            if floor is not None:
                converged = error >= best_error * (1 - _RELATIVE_TOLERANCE)
                if error < best_error:
                    best_coefs, best_error = candidate_coefs, error
                if converged:
                    break
            candidate_coefs = np.linalg.lstsq(
                equations[:, :-1], equations[:, -1], rcond=1e-12
            )[0]
            floor = max(_RESIDUAL_FLOOR * error, 1e-12)
        else:
            raise NotConvergedError(
                f"the linear fit was still improving after {_MAX_PASSES} passes"
            )

    slopes = best_coefs[1:] / scaler.scales
    coefficients = {
        "intercept": float(best_coefs[0] - slopes @ scaler.means),
        **dict(zip(examples.features, slopes.tolist())),
    }
    return LinearFit(coefficients, scaler.n_rows, float(best_error))


def forecast_from_temperature(readings: DataFrame) -> DataFrame:
    """Forecast each device-month using a least-squares regression of the target on outdoor temperature.

    Devices with at least two distinct training temperatures get a per-device fit (`basis` is `device`).
    The rest fall back to a fit over all training rows (`basis` is `fleet`).
    """
    valid_df = filter_has_reading_key(readings).filter(is_finite("t1"))
    train_df = valid_df.filter(is_training_period() & is_finite(TARGET))
    device_fits_df = train_df.groupBy("deviceid").agg(_line().alias("own_line"))
    fleet_fit = train_df.agg(_line()).scalar()
    monthly_df = (
        valid_df.filter(is_scoring_period())
        .groupBy("deviceid", *year_and_month())
        .agg(F.count("*").alias("n_scored"), F.avg("t1").alias("t1_mean"))
    )
    joined_df = monthly_df.join(device_fits_df, "deviceid", "left").withColumn(
        "line", F.coalesce("own_line", fleet_fit)
    )
    return joined_df.select(
        "deviceid",
        "year",
        "month",
        "n_scored",
        F.when(F.col("own_line").isNull(), "fleet").otherwise("device").alias("basis"),
        "line.*",
        (F.col("line.intercept") + F.col("line.slope") * F.col("t1_mean")).alias(
            "prediction"
        ),
    )


def _line() -> Column:
    fit = F.struct(
        F.regr_slope(TARGET, "t1").alias("slope"),
        F.regr_intercept(TARGET, "t1").alias("intercept"),
    )
    return F.when(F.min("t1") < F.max("t1"), fit)


def _compute_normal_equations(
    matrix: np.ndarray, coefficients: np.ndarray, floor: float | None
) -> np.ndarray:
    """Return a shard's total absolute error, then its flattened normal equations (unweighted if `floor` is None)."""
    design, labels = matrix[:, :-1], matrix[:, -1]
    errors = np.abs(labels - design @ coefficients)
    weighted_design = (
        design if floor is None else design / np.maximum(errors, floor)[:, None]
    )
    return np.concatenate([[errors.sum()], (weighted_design.T @ matrix).ravel()])
