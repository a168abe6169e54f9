"""Feature standardisation using the mean and population standard deviation.

MLlib's StandardScaler is not used because it applies the sample standard deviation and maps constant features to zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.errors import NoTrainingRowsError
from gaugecast.functions.values import column
from gaugecast.operators.lookup import broadcast_if_small

# Features with a standard deviation below this are treated as constant: centred but not scaled.
MIN_STDDEV = 1e-6


def scale_factor_expr(feature: str) -> Column:
    """Return the aggregate for a feature's scale factor: its population standard deviation, or 1 if it is constant."""
    stddev = F.stddev_pop(column(feature))
    return F.when(stddev < MIN_STDDEV, 1.0).otherwise(stddev)


def compute_feature_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `mean` and `scale` per group and feature in a single pass. Supports streaming DataFrames."""
    moment_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            F.avg(column(name)).alias("mean"),
            scale_factor_expr(name).alias("scale"),
        )
        for name in features
    )
    moments_df = df.groupBy(*by).agg(F.array(*moment_structs).alias("moments"))
    return moments_df.select(*by, F.inline("moments")).filter(F.col("n_rows") > 0)


@dataclass(frozen=True)
class Scaler:
    """Feature means and variances fitted on training rows, used to standardise both training and scoring rows."""

    features: Sequence[str]
    n_rows: int
    means: Sequence[float]
    variances: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute each feature's mean and variance in a single pass."""
        means = F.array(*(F.avg(column(name)) for name in features))
        variances = F.array(*(F.var_pop(column(name)) for name in features))
        scaler = cls(list(features), *df.agg(F.count("*"), means, variances).first())
        if scaler.n_rows == 0:
            raise NoTrainingRowsError("there are no training rows")
        return scaler

    @property
    def scales(self) -> list[float]:
        """The scale factor of each feature: its standard deviation, or 1 if it is constant."""
        return [
            1.0 if variance**0.5 < MIN_STDDEV else variance**0.5
            for variance in self.variances
        ]

    def merge(self, other: Self) -> Self:
        """Return a scaler equivalent to one fitted on the union of both scalers' training rows."""
        n_rows = self.n_rows + other.n_rows
        other_weight = other.n_rows / n_rows
        deltas = [
            other_mean - mean for mean, other_mean in zip(self.means, other.means)
        ]
        means = [mean + other_weight * delta for mean, delta in zip(self.means, deltas)]
        variances = [
            (1 - other_weight) * variance
            + other_weight * other_variance
            + other_weight * (1 - other_weight) * delta**2
            for variance, other_variance, delta in zip(
                self.variances, other.variances, deltas
            )
        ]
        return type(self)(self.features, n_rows, means, variances)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value."""
        moments = zip(self.features, self.means, self.scales)
        return df.withColumns(
            {name: (column(name) - mean) / scale for name, mean, scale in moments}
        )


def standardize_by_device(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardise features using each device's own mean and standard deviation. `df` is scanned twice.

    The moments are aggregated and joined back because a window would put all of a device's rows in one task.
    """
    moments_df = df.groupBy("deviceid").agg(
        *(F.avg(column(name)).alias(f"_mean_{name}") for name in features),
        *(scale_factor_expr(name).alias(f"_scale_{name}") for name in features),
    )
    scaled_exprs = {
        name: (column(name) - column(f"_mean_{name}")) / column(f"_scale_{name}")
        for name in features
    }
    return (
        df.join(broadcast_if_small(moments_df), "deviceid")
        .withColumns(scaled_exprs)
        .select(*map(column, df.columns))
    )
