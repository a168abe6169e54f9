"""Device telemetry on Spark: ingestion, weather enrichment, daily aggregates and monthly forecasts."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions that run in Python workers are serialized with their tasks.
# Executors then need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
