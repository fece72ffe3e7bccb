"""Exceptions for errors that the caller can act on."""


class DataError(ValueError):
    """The input violates a constraint that the job depends on."""


class SchemaError(DataError):
    """A table or file is missing a column or has a column of the wrong type."""


class ModelError(DataError):
    """A tree model is invalid or cannot be applied to case data."""
