"""Exceptions that callers can catch and handle."""


class LapflowError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(LapflowError, ValueError):
    """A table is missing a required column, or a feature name is unknown."""


class KeyViolationError(LapflowError, ValueError):
    """A warehouse table has a null or duplicate key."""


class InsufficientDataError(LapflowError, ValueError):
    """There are too few rows to fit a model."""


class NotFittedError(LapflowError, RuntimeError):
    """A model, or a required component of it, has not been fitted or saved."""


class WriteConflictError(LapflowError, RuntimeError):
    """A concurrent writer committed first; the job should be retried."""


class RowMismatchError(LapflowError, RuntimeError):
    """A rewritten table's rows do not match the original's, so the rewrite was not committed."""


class TableTooLargeError(LapflowError, RuntimeError):
    """A table that must be small, such as a list of class labels, exceeds its size limit."""
