"""User-facing exceptions for expected job failures, as opposed to bugs."""


class StationLakeError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(StationLakeError):
    """A required input table or directory does not exist."""


class NoRecordsError(StationLakeError):
    """The input contained no valid records, so nothing was written."""


class ConstraintError(StationLakeError):
    """The input violates the store's constraints."""


class ConcurrentUpdateError(StationLakeError):
    """Another run modified the store while this run was in progress."""
