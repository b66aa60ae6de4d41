"""Exceptions that jobs raise when data validation fails."""


class DataError(ValueError):
    """The input violates a validation rule that the job enforces."""


class RejectedLinesError(DataError):
    """A job in strict mode encountered a line that it cannot parse."""


class MissingTitleError(DataError):
    """A job in strict mode would have output a movie with no title in the catalog."""
