"""Command-line entry point: `python -m gaugecast JOB ...`, with one subcommand per batch job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from gaugecast.errors import JobError
from gaugecast.plans import (
    activity,
    daily_table,
    end_to_end,
    enrichment,
    file_exports,
    forecasts,
    ingest,
    raw_tables,
    reissue,
    training,
)
from gaugecast.session import build_session

JOBS = (
    file_exports.split_export,
    file_exports.export_devices,
    ingest.partition_chunks,
    ingest.load_chunks,
    ingest.stack_chunks,
    raw_tables.build_sorted_store,
    raw_tables.append_delivery,
    raw_tables.import_readings,
    raw_tables.compact_store,
    raw_tables.merge_delivery,
    raw_tables.merge_weather,
    activity.store_activity,
    enrichment.enrich_new_devices,
    enrichment.refresh_devices,
    enrichment.apply_weather_updates,
    enrichment.import_device_files,
    enrichment.restore_dates,
    daily_table.write_daily_table,
    daily_table.build_daily_store,
    daily_table.merge_into_daily_store,
    forecasts.trees_from_readings,
    forecasts.trees_from_days,
    forecasts.network_from_readings,
    forecasts.network_from_days,
    training.train_daily_trees,
    training.train_reading_trees,
    training.train_reading_network,
    forecasts.from_saved_network,
    forecasts.from_saved_models,
    reissue.apply_delivery,
    end_to_end.daily_table_from_chunks,
    end_to_end.forecast_from_chunks,
)

log = logging.getLogger("gaugecast")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="gaugecast", description="Device telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.pop("job")(build_session(), **args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 1 if isinstance(result, ingest.IngestReport) and result.stopped_at else 0


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments, and the rest as boolean flags or integer options."""
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=parameter.annotation)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=int, default=parameter.default, help="default: %(default)s"
            )


if __name__ == "__main__":
    sys.exit(main())
