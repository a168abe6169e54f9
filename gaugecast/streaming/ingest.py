"""Streaming jobs that ingest readings into stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugecast.functions.clock import to_calendar_date
from gaugecast.functions.values import column
from gaugecast.operators.deliveries import device_day_hash, get_latest_readings
from gaugecast.operators.weather import attach_weather
from gaugecast.schema import READING_KEY, filter_has_device_id
from gaugecast.session import run_concurrently
from gaugecast.sources import chunks
from gaugecast.sources.csv_files import source_file
from gaugecast.sources.stores import DeviceStore, MonthlyStore, UnpartitionedStore
from gaugecast.streaming.runner import for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_chunks(
    spark: SparkSession,
    input_dir: str,
    store_path: str,
    quarantine_path: str,
    files_per_batch: int = chunks.FILES_PER_COMMIT,
) -> DataStreamWriter:
    """Watch a directory for CSV chunks, store valid records by device and quarantine malformed lines.

    The stream contains only new file names. Each file is parsed with its own header, as in a batch load.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_names = [row.file_name for row in batch_df.distinct().collect()]
        parsed_chunks = chunks.read_chunks(spark, input_dir, file_names).parsed_once()
        store = DeviceStore.sized_for(spark, store_path, input_dir)
        run_concurrently(
            spark,
            lambda: UnpartitionedStore(spark, quarantine_path).append(
                chunks.bad_lines(parsed_chunks), batch_id
            ),
            lambda: store.append(
                filter_has_device_id(chunks.readings_of(parsed_chunks)), batch_id
            ),
        )

    # A chunk moved into the directory keeps its old modification time and must still be ingested.
    options = {
        "pathGlobFilter": chunks.CHUNK_PATTERN,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    new_files_df = spark.readStream.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return for_each_batch(
        new_files_df.select(source_file().alias("file_name")), store_path, ingest_batch
    )


def upsert_latest_readings(readings_df: DataFrame, table_path: str) -> DataStreamWriter:
    """Upsert the latest reading per device and timestamp, with its `date` and the number of copies seen."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = MonthlyStore(batch_df.sparkSession, table_path)
        latest_df = get_latest_readings(
            batch_df.withColumn("date", to_calendar_date()), store.part()
        )
        store.upsert(
            latest_df.select(
                *map(column, dict.fromkeys([*batch_df.columns, "n_copies", "date"]))
            ),
            READING_KEY,
            lambda existing_df, incoming_df: get_latest_readings(
                existing_df.unionByName(incoming_df)
            ),
            batch_id,
            gathered=True,
            span=device_day_hash(),
        )

    return for_each_batch(readings_df, table_path, upsert_batch)


def append_with_weather(
    readings_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
    table_path: str,
) -> DataStreamWriter:
    """Enrich each reading with the daily weather at its device's station and append it to the table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        DeviceStore(batch_df.sparkSession, table_path).append(
            attach_weather(filter_has_device_id(batch_df), stations_df, weather_df),
            batch_id,
        )

    return for_each_batch(readings_df, table_path, append_batch)
