"""Preparation of training and scoring datasets from enriched readings and daily aggregates."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.clock import split_by_date, year_and_month
from gaugecast.functions.values import (
    column,
    finite_or_null,
    finite_or_zero,
    is_finite,
    numeric_columns,
)
from gaugecast.operators.features import READING_NUMBER, history_columns
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.schema import (
    RAW_TEXT_COL,
    TARGET,
    conform_to_schema,
    filter_has_device_id,
    get_existing_columns,
)
from gaugecast.scratch import materialize

DAILY_TARGET = "x2_mean"
CATEGORICAL_COLUMNS = ("devicetype", "period_type")

# Every numeric column is used as a feature unless it is the label or is listed here.
EXCLUDED_READING_COLUMNS = (
    *("seq", "weather_row", "row_pos", "position", "run", "line_no", READING_NUMBER),
    *("devicetype", "latitude", "longitude", "year", "month", "day", "hour"),
)
EXCLUDED_DAILY_COLUMNS = ("year", "month", "n_readings", "n_new", *CATEGORICAL_COLUMNS)

# The resulting features for readings with the standard schema, in the order that saved models expect.
STANDARD_FEATURES = (
    *("t1", "t2", "x1", "temperature_2m_mean", "precipitation_sum"),
    *("dayofweek", "is_weekend", "hour_sin", "hour_cos"),
    *(
        "t1_roll_mean_1h",
        "t1_lag_24h",
        "t2_roll_mean_1h",
        "t2_lag_24h",
        "x1_roll_mean_1h",
        "x1_lag_24h",
    ),
    *("weather_temperature_2m_mean_roll_3d", "weather_precipitation_sum_roll_3d"),
)

_MAX_CATEGORIES = 1_000


@dataclass(frozen=True)
class Examples:
    """A model dataset with finite `features`, a `label` that is finite or null, and a `role` column.

    The role is `train` or `score`, and every training row has a label. `keys` uniquely identify a row.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    label: str

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(F.col("role") == "train")

    @property
    def score(self) -> DataFrame:
        """The scoring rows."""
        return self.rows.filter(F.col("role") == "score")

    def inputs(self) -> Column:
        """Return the features as a single array column."""
        return F.array(*map(column, self.features)).cast("array<double>")

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy backed by `df`, with the same keys, features and label."""
        return replace(self, rows=df)

    def materialized(self) -> Self:
        """Return a materialized copy to avoid recomputation on repeated reads."""
        return self.with_rows(materialize(self.rows))

    def split(self, is_train: Column, is_score: Column) -> Self:
        """Reassign labelled rows to the `train` and `score` roles. Rows that match neither condition are dropped."""
        labelled_df = self.rows.filter(
            F.col(self.label).isNotNull() & (is_train | is_score)
        )
        return self.with_rows(
            labelled_df.withColumn("role", F.when(is_train, "train").otherwise("score"))
        )

    def mean_label(self) -> float | None:
        """Return the mean training label, which serves as the constant baseline forecast."""
        return self.train.agg(F.avg(self.label)).first()[0]


def is_training_period() -> Column:
    """Return whether a reading's period is exactly `train`."""
    return F.col("period") == "train"


def is_scoring_period() -> Column:
    """Return whether a reading's period is exactly `val` or `test`."""
    return F.col("period").isin("val", "test")


def period_role() -> Column:
    """Map a reading's period label to `train` or `score`, or to null if the label is unrecognised."""
    return F.when(is_training_period(), "train").when(is_scoring_period(), "score")


def get_reading_feature_columns(
    enriched_df: DataFrame, target_history: bool = False
) -> tuple[str, ...]:
    """Return the feature column names for enriched readings.

    The target's rolling mean and lag are excluded unless `target_history` is set, to prevent target leakage:
    the mean includes the value being predicted, and neither is available at scoring time.
    """
    leakage_cols = () if target_history else history_columns(TARGET)
    return _numeric_columns_except(
        enriched_df,
        {
            TARGET,
            *EXCLUDED_READING_COLUMNS,
            *leakage_cols,
            *_find_mostly_text_columns(enriched_df),
        },
    )


def reading_examples(
    enriched_df: DataFrame,
    target_history: bool = False,
    passthrough_cols: Sequence[str] = ("year", "month"),
) -> Examples:
    """Split enriched readings by period label and impute missing or infinite feature values with 0.

    Any `passthrough_cols` present in the input are retained.
    """
    enriched_df = filter_has_device_id(
        conform_to_schema(enriched_df, required=("deviceid", "period", TARGET))
    )
    features = get_reading_feature_columns(enriched_df, target_history)
    keys = get_existing_columns(
        enriched_df, ("seq", "weather_row", "deviceid", "row_pos")
    )
    is_train = is_training_period() & is_finite(TARGET)
    examples_df = enriched_df.filter(is_train | is_scoring_period()).select(
        *keys,
        *get_existing_columns(enriched_df, passthrough_cols),
        period_role().alias("role"),
        finite_or_null(TARGET).alias(TARGET),
        *(finite_or_zero(name).alias(name) for name in features),
    )
    return Examples(examples_df, tuple(keys), features, TARGET)


def daily_examples(daily_df: DataFrame) -> Examples:
    """Split device-days by date, impute missing or infinite features with 0 and one-hot encode categorical columns.

    Training days without a finite target are dropped. The input is scanned more than once.
    """
    daily_df = filter_has_device_id(
        conform_to_schema(daily_df, required=("deviceid", "date", DAILY_TARGET))
    )
    numeric_features = _numeric_columns_except(
        daily_df, {DAILY_TARGET, *EXCLUDED_DAILY_COLUMNS}
    )
    one_hot_cols = {
        name: indicator
        for category_col in get_existing_columns(daily_df, CATEGORICAL_COLUMNS)
        for name, indicator in one_hot_encode(daily_df, category_col).items()
    }
    is_train = F.col("split_group") == "train"
    examples_df = (
        daily_df.withColumn("split_group", split_by_date("date"))
        .filter(~is_train | is_finite(DAILY_TARGET))
        .select(
            "deviceid",
            "date",
            *year_and_month("date"),
            "split_group",
            F.when(is_train, "train").otherwise("score").alias("role"),
            finite_or_null(DAILY_TARGET).alias(DAILY_TARGET),
            *(finite_or_zero(name).alias(name) for name in numeric_features),
            *(indicator.alias(name) for name, indicator in one_hot_cols.items()),
        )
    )
    return Examples(
        examples_df,
        ("deviceid", "date"),
        (*numeric_features, *one_hot_cols),
        DAILY_TARGET,
    )


def one_hot_encode(df: DataFrame, category_col: str) -> dict[str, Column]:
    """Return a 0/1 indicator named `<category_col>_<value>` for each value except the smallest. Null encodes as all zeros."""
    distinct_rows = (
        df.select(column(category_col))
        .dropna()
        .distinct()
        .limit(_MAX_CATEGORIES + 1)
        .collect()
    )
    if len(distinct_rows) > _MAX_CATEGORIES:
        raise ValueError(
            f"{category_col} has over {_MAX_CATEGORIES} values, too many for a flag each"
        )
    values = sorted(row[0] for row in distinct_rows)
    return {
        f"{category_col}_{value}": column(category_col).eqNullSafe(value).cast("int")
        for value in values[1:]
    }


def get_first_devices(df: DataFrame, n_devices: int) -> DataFrame:
    """Return the `n_devices` smallest device IDs with a 1-based `device_rank`, marked for broadcast if small."""
    device_ids_df = (
        filter_has_device_id(df)
        .select("deviceid")
        .distinct()
        .orderBy("deviceid")
        .limit(n_devices)
    )
    rank = F.row_number().over(Window.orderBy("deviceid"))
    return broadcast_if_small(
        device_ids_df.select(rank.alias("device_rank"), "deviceid")
    )


def _find_mostly_text_columns(df: DataFrame) -> list[str]:
    """Return the columns of unknown type that are treated as text because at most half their values are numeric."""
    candidate_cols = [name for name in df.columns if name + RAW_TEXT_COL in df.columns]
    is_text_exprs = [
        2 * F.count(column(name)) <= F.count(column(name + RAW_TEXT_COL))
        for name in candidate_cols
    ]
    return (
        list(compress(candidate_cols, df.agg(*is_text_exprs).first()))
        if candidate_cols
        else []
    )


def _numeric_columns_except(
    df: DataFrame, excluded: Collection[str]
) -> tuple[str, ...]:
    return tuple(name for name in numeric_columns(df) if name not in excluded)
