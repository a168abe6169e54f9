"""Audits of the per-reading features: drift between training and scoring, and pairwise correlation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.values import column, finite_or_null
from gaugecast.operators.examples import (
    is_scoring_period,
    is_training_period,
    get_reading_feature_columns,
)
from gaugecast.operators.scaling import MIN_STDDEV
from gaugecast.scratch import create_small_df


def compute_feature_drift(enriched_df: DataFrame) -> DataFrame:
    """Return each feature's missing rate and mean on training and scoring rows, and the standardised mean shift.

    Missing values are not imputed. Target history features are included to show that they go missing at scoring time.
    """
    is_train = F.col("_train")
    is_score = F.col("_score")

    def build_drift_stats(name: str) -> Column:
        train_value = F.when(is_train, column(name))
        score_value = F.when(is_score, column(name))
        return F.struct(
            F.lit(name).alias("feature"),
            (1 - F.try_divide(F.count(train_value), F.count_if(is_train))).alias(
                "train_missing_share"
            ),
            (1 - F.try_divide(F.count(score_value), F.count_if(is_score))).alias(
                "score_missing_share"
            ),
            F.avg(train_value).alias("train_mean"),
            F.avg(score_value).alias("score_mean"),
            F.stddev_pop(train_value).alias("train_deviation"),
        )

    features = get_reading_feature_columns(enriched_df, target_history=True)
    features_df = enriched_df.select(
        is_training_period().alias("_train"),
        is_scoring_period().alias("_score"),
        *(finite_or_null(column(name).cast("double")).alias(name) for name in features),
    )
    stats_df = features_df.agg(
        F.array(*map(build_drift_stats, features)).alias("features")
    ).select(F.inline("features"))
    train_stddev = F.col("train_deviation")
    shift = F.when(
        train_stddev >= MIN_STDDEV,
        (F.col("score_mean") - F.col("train_mean")) / train_stddev,
    )
    return stats_df.withColumn("shift", shift)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each pair of `columns`, or null if either column is constant.

    The columns must contain only finite values. `df` is scanned several times.
    """
    n_rows, *stddevs = df.agg(
        F.count("*"), *(F.stddev_pop(column(name)) for name in columns)
    ).first()
    non_constant_columns = [
        name for name, stddev in zip(columns, stddevs) if (stddev or 0) >= MIN_STDDEV
    ]
    correlations = {}
    if len(non_constant_columns) > 1:
        vectors_df = df.select(
            array_to_vector(F.array(*map(column, non_constant_columns))).alias("values")
        )
        matrix = (
            Correlation.corr(vectors_df, "values")
            .first()[0]
            .toArray()
            .clip(-1, 1)
            .tolist()
        )
        correlations = {
            (a, b): value
            for a, values in zip(non_constant_columns, matrix)
            for b, value in zip(non_constant_columns, values)
        }
    pairs = [
        (a, b, n_rows, correlations.get((a, b)))
        for a, b in combinations(sorted(columns), 2)
    ]
    return create_small_df(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, n_rows bigint, correlation double",
    )
