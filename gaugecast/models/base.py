"""Base class for fitted regression models, and helpers for persisting models as tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.errors import ModelMismatchError
from gaugecast.functions.values import column

# Models are shipped to every executor, so the number of weights or nodes is checked before loading.
MAX_MODEL_ENTRIES = 5_000_000

_METADATA_FILE = "_model.json"

# Maps an (n_samples, n_features) matrix to one prediction per sample.
Predictor = Callable[[np.ndarray], np.ndarray]


class Model(ABC):
    """A fitted model that maps finite feature values to a prediction."""

    features: Sequence[str]

    @abstractmethod
    def predictor(self) -> Predictor:
        """Return the function that executors apply to each batch of rows."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model's weights or nodes as a DataFrame."""

    def details(self) -> dict[str, Any]:
        """Return the metadata saved alongside the model table."""
        return {"features": list(self.features)}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model table and metadata. Overwrites an existing model, but never unrelated files."""
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            files.validate_output_dir(spark, path, "part-00000-.*|_SUCCESS|_temporary")
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)
        files.write_json(spark, f"{path}/{_METADATA_FILE}", self.details())

    def prediction(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the prediction as a column. `overrides` maps feature names to replacement expressions."""
        inputs = {name: column(name) for name in self.features} | dict(overrides or {})
        return self._udf(*(value.cast("double") for value in inputs.values()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return df.withColumn("prediction", self.prediction())

    @cached_property
    def _udf(self) -> Callable[..., Column]:
        predictor = self.predictor()

        @F.pandas_udf("double")
        def predict(*values: pd.Series) -> pd.Series:
            return pd.Series(predictor(np.column_stack(values)))

        return predict


def collect_model_table(
    table: DataFrame, entries_col: str, sort_cols: Sequence[str]
) -> list[dict[str, Any]]:
    """Collect a saved model's rows in sorted order, after checking the total size of the `entries_col` arrays."""
    num_entries = table.agg(F.sum(F.size(entries_col) + 1)).first()[0] or 0
    if num_entries > MAX_MODEL_ENTRIES:
        raise ModelMismatchError(
            f"the saved model has {num_entries} {entries_col}; at most {MAX_MODEL_ENTRIES} are supported"
        )
    return sorted(
        table.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def read_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata saved alongside a model table, such as its feature names."""
    return files.read_json(spark, f"{path}/{_METADATA_FILE}")
