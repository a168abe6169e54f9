"""Jobs that train and save models. An interrupted run resumes from its checkpoint at `progress`."""

from dataclasses import replace

from pyspark.sql import SparkSession

from gaugecast.models.boosting import DAILY_TREES, READING_TREES, fit_trees
from gaugecast.models.network_training import READING_NETWORK, fit_network
from gaugecast.operators.examples import daily_examples, reading_examples
from gaugecast.plans.daily_table import read_daily_table
from gaugecast.sources.tables import ReadableInput, run_skipping_corrupt_files

ROUNDS_PER_CHECKPOINT = 250


def train_daily_trees(
    spark: SparkSession,
    daily: str,
    model: str,
    progress: str,
    rounds: int = DAILY_TREES.rounds,
    save_every: int = ROUNDS_PER_CHECKPOINT,
) -> None:
    """Train and save gradient-boosted trees on the daily table. The saved feature names include the device types."""
    examples = daily_examples(read_daily_table(spark, daily))
    fit_trees(
        examples, replace(DAILY_TREES, rounds=rounds, stage_rounds=save_every), progress
    ).save(spark, model)


def train_reading_trees(
    spark: SparkSession,
    enriched: str,
    model: str,
    progress: str,
    rounds: int = READING_TREES.rounds,
    save_every: int = ROUNDS_PER_CHECKPOINT,
) -> None:
    """Train gradient-boosted trees on individual enriched readings and save them with their feature names."""
    settings = replace(READING_TREES, rounds=rounds, stage_rounds=save_every)

    def train(source: ReadableInput) -> None:
        fit_trees(reading_examples(source.rows), settings, progress).save(spark, model)

    run_skipping_corrupt_files(spark, enriched, train)


def train_reading_network(
    spark: SparkSession,
    enriched: str,
    model: str,
    progress: str,
    stop_after: int | None = None,
) -> None:
    """Train the neural network on individual enriched readings and save it with its scaler and feature names.

    If `stop_after` is set, training stops after that epoch.
    """

    def train(source: ReadableInput) -> None:
        fit_network(
            reading_examples(source.rows), READING_NETWORK, progress, stop_after
        ).save(spark, model)

    run_skipping_corrupt_files(spark, enriched, train)
