"""Exceptions that jobs raise instead of producing a misleading result."""


class JobError(Exception):
    """A job cannot run with the given inputs or settings."""


class MissingInputError(JobError):
    """A required table, file, baseline or model is missing or contains no usable data."""


class InvalidInputError(JobError):
    """An input or argument is malformed or has an unsupported value."""
