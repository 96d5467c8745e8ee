"""Exceptions that callers may want to handle separately."""


class MissingInput(Exception):
    """Raised when a date, column or table required by a job is missing."""
