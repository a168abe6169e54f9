"""Structured Streaming jobs that incrementally update tables as readings arrive.

Each job returns a configured `DataStreamWriter`. Start it with any trigger, or pass it to
`runner.drain` to process all available data and stop.

These jobs accept arbitrarily late readings, so their state would outgrow a state store. It is kept in the
output tables instead, and each micro-batch is merged exactly once, keyed by its batch id.
"""
