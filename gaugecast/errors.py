"""Exceptions that callers of a job are expected to handle."""


class JobError(Exception):
    """Base class for errors raised when a job cannot run with the given inputs."""


class MissingInputError(JobError):
    """A required input path contains no data."""


class OutputConflictError(JobError):
    """An output path contains data other than the job's own previous output."""


class MissingColumnError(JobError):
    """A table is missing a required column."""


class ColumnTypeError(JobError):
    """A column's type in the incoming data does not match the store's schema."""


class UnreadableInputError(JobError):
    """A table that must be read in full contains corrupt files."""


class NoTrainingRowsError(JobError):
    """No labelled rows remain to train a model on."""


class ModelMismatchError(JobError):
    """A saved model or training checkpoint is incompatible with the input data."""


class NotConvergedError(JobError):
    """Model fitting did not converge within the maximum number of iterations."""
