"""Access to the fleet's Parquet tables and the datasets commonly derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from gaugecast.models.network import Network
from gaugecast.models.trees import TreeEnsemble
from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.examples import (
    STANDARD_FEATURES,
    Examples,
    daily_examples,
    reading_examples,
)
from gaugecast.operators.features import enrich_readings, history_columns
from gaugecast.operators.weather import build_station_map
from gaugecast.plans.enrichment import enrich_new_devices
from gaugecast.schema import TARGET
from gaugecast.scratch import materialize, new_scratch_path
from gaugecast.sources.exports import write_csv, write_named_files


@dataclass(frozen=True)
class FleetTables:
    """Accessor for the tables stored as `<name>.parquet` in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(name) for name in names]

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    def readings(self) -> DataFrame:
        """Read the raw readings."""
        return self.table("readings")

    def stations(self) -> DataFrame:
        """Map each registered device to its nearest weather station."""
        return build_station_map(self.table("devices"), self.table("weather"))

    def enriched(self, device_place: Column | None = None) -> DataFrame:
        """Return readings with weather, calendar, rolling and lag columns. Passes `device_place` to `enrich_readings`."""
        return enrich_readings(
            self.readings(), self.stations(), self.table("weather"), device_place
        )

    def daily(self) -> DataFrame:
        """Aggregate the enriched readings by device and day."""
        return aggregate_daily(self.enriched(), periods_of=self.readings())

    def reading_examples(self) -> Examples:
        """Build the inputs for the per-reading models."""
        return reading_examples(self.enriched())

    def daily_examples(self) -> Examples:
        """Build the inputs for the daily models."""
        return daily_examples(materialize(self.daily()))

    def reading_and_daily_examples(self) -> tuple[Examples, Examples]:
        """Build the per-reading and daily model inputs, materializing the enriched readings once for both."""
        enriched_df = materialize(
            self.enriched().drop(*history_columns(TARGET)), compact=True
        )
        daily_df = materialize(aggregate_daily(enriched_df, periods_of=self.readings()))
        return reading_examples(enriched_df), daily_examples(daily_df)

    def stored_network(self) -> Network:
        """Load the saved per-reading neural network."""
        return Network.from_table(self.table("stored_network"), STANDARD_FEATURES)

    def stored_trees(self) -> TreeEnsemble:
        """Load the saved per-reading tree ensemble."""
        return TreeEnsemble.from_table(self.table("stored_trees"), STANDARD_FEATURES)

    def store_enriched(self) -> str:
        """Run the enrichment job, writing to a scratch directory, and return the output path."""
        output_path = new_scratch_path(self.spark, "enriched")
        enrich_new_devices(
            self.spark, *self.paths("readings", "devices", "weather"), output_path
        )
        return output_path

    def store_daily(self) -> str:
        """Write the daily table as CSV to a scratch directory and return the output path."""
        output_path = new_scratch_path(self.spark, "daily")
        write_csv(self.daily(), output_path)
        return output_path

    def lay_out_chunks(self, *extra_tables: str) -> str:
        """Recreate the text files recorded in `chunk_lines` and any `extra_tables`, and return their directory."""
        chunks_dir = new_scratch_path(self.spark, "chunks")
        lines_df = self.spark.read.parquet(*self.paths("chunk_lines", *extra_tables))
        write_named_files(
            lines_df.withColumnsRenamed({"file_name": "_file", "line_no": "_row"}),
            chunks_dir,
            "text",
        )
        return chunks_dir
