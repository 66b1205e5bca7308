"""Exceptions raised for invalid input."""


class InputError(ValueError):
    """Raised when a table, file or saved model is not valid input for a job."""
