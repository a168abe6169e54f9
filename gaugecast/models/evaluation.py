"""Error metrics for fitted models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.values import column
from gaugecast.models.base import Model
from gaugecast.models.scoring import monthly_forecast
from gaugecast.models.trees import TreeEnsemble
from gaugecast.operators.examples import Examples
from gaugecast.schema import MONTH_KEY
from gaugecast.scratch import materialize, create_small_df


def error_by_device(examples: Examples, model: Model) -> DataFrame:
    """Return the training MAE per device, along with the fleet MAE averaged over devices and pooled over rows."""
    errors_df = model.score(examples.train).withColumn(
        "error", F.abs(F.col("prediction") - F.col(examples.label))
    )
    device_mae_df = materialize(
        errors_df.groupBy("deviceid").agg(
            F.count("*").alias("n_rows"), F.avg("error").alias("mae")
        )
    )
    fleet_metrics = device_mae_df.agg(*_fleet_error_aggs()).first()
    return device_mae_df.withColumns(
        {
            name: F.lit(fleet_metrics[name]).cast("double")
            for name in ("mean_device_mae", "pooled_mae")
        }
    )


def error_by_epoch(examples: Examples, models: Mapping[int, Model]) -> DataFrame:
    """Return the fleet training error for each epoch's model, computed in a single pass over the data."""
    error_cols = {
        epoch: F.abs(model.prediction() - F.col(examples.label))
        for epoch, model in models.items()
    }
    errors_df = examples.train.select(
        "deviceid",
        *(error.alias(f"error_{epoch}") for epoch, error in error_cols.items()),
    )
    epoch_structs = (
        F.struct(F.lit(epoch).alias("epoch"), F.avg(f"error_{epoch}").alias("mae"))
        for epoch in error_cols
    )
    device_mae_df = errors_df.groupBy("deviceid").agg(
        F.count("*").alias("n_rows"), F.array(*epoch_structs).alias("epochs")
    )
    return (
        device_mae_df.select("n_rows", F.inline("epochs"))
        .groupBy("epoch")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_devices"),
            *_fleet_error_aggs(),
        )
    )


def error_by_rounds(
    df: DataFrame, label: str, model: TreeEnsemble, rounds: Sequence[int]
) -> DataFrame:
    """Return `n_rows`, `rmse` and `mae` on labelled rows, using the first `n_rounds` trees for each value in `rounds`."""
    staged_predictions = dict(zip(rounds, model.staged_predictions(rounds)))
    errors_df = df.select(
        *(
            (prediction - F.col(label)).alias(f"error_{n}")
            for n, prediction in staged_predictions.items()
        )
    )
    metric_structs = (
        F.struct(
            F.lit(n).alias("n_rounds"),
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg(F.col(f"error_{n}") ** 2)).alias("rmse"),
            F.avg(F.abs(f"error_{n}")).alias("mae"),
        )
        for n in rounds
    )
    return errors_df.agg(F.array(*metric_structs).alias("curve")).select(
        F.inline("curve")
    )


def monthly_validation_error(
    examples: Examples, models: Mapping[str, Model]
) -> DataFrame:
    """Return the device-month forecast error per model and month, evaluated on labelled scoring rows.

    Devices are weighted equally. The training mean is included as a baseline model named `constant`.
    """
    predictions = {name: model.prediction() for name, model in models.items()}
    if (mean_label := examples.mean_label()) is not None:
        predictions["constant"] = F.lit(mean_label)
    monthly_df = monthly_forecast(
        _get_labelled_score_rows(examples).withColumns(predictions),
        examples.label,
        *predictions,
    )
    error = F.col("prediction") - F.col(examples.label)
    return (
        monthly_df.unpivot(
            [*MONTH_KEY, examples.label], list(predictions), "model", "prediction"
        )
        .groupBy("model", "year", "month")
        .agg(
            F.count("*").alias("n_devices"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.max(F.abs(error)).alias("worst_error"),
        )
    )


def masking_importance(examples: Examples, model: Model) -> DataFrame:
    """Return each feature's importance: the increase in holdout MAE when it is replaced with its training mean."""
    means = examples.train.agg(
        *(F.avg(column(name)) for name in model.features)
    ).first()
    if None in means:
        schema = "feature string, n_rows bigint, base_mae double, masked_mae double, importance double"
        return create_small_df(examples.rows.sparkSession, [], schema)

    feature_overrides = [
        {},
        *({name: F.lit(mean)} for name, mean in zip(model.features, means)),
    ]
    errors = F.array(
        *(
            F.abs(model.prediction(override) - F.col(examples.label))
            for override in feature_overrides
        )
    )
    base_mae, *masked_maes = (
        F.avg(F.col("errors")[i]) for i in range(len(feature_overrides))
    )
    feature_structs = (
        F.struct(F.lit(name).alias("feature"), mae.alias("masked_mae"))
        for name, mae in zip(model.features, masked_maes)
    )
    return (
        _get_labelled_score_rows(examples)
        .select(errors.alias("errors"))
        .agg(
            F.count("*").alias("n_rows"),
            base_mae.alias("base_mae"),
            F.array(*feature_structs).alias("features"),
        )
        .select("*", F.inline("features"))
        .select("feature", "n_rows", "base_mae", "masked_mae")
        .filter(F.col("n_rows") > 0)
        .withColumn("importance", F.col("masked_mae") - F.col("base_mae"))
    )


def _get_labelled_score_rows(examples: Examples) -> DataFrame:
    return examples.score.filter(F.col(examples.label).isNotNull())


def _fleet_error_aggs() -> list[Column]:
    pooled_mae = F.sum(F.col("mae") * F.col("n_rows")) / F.sum("n_rows")
    return [pooled_mae.alias("pooled_mae"), F.avg("mae").alias("mean_device_mae")]
