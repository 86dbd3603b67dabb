"""User-facing exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, file or model does not exist."""


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


class TooLargeError(ValueError):
    """Raised when a bounded table, such as a vocabulary or a model, exceeds its size limit."""
