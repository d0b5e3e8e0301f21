"""Exceptions that callers are expected to handle."""


class BetaloomError(Exception):
    """Base class for all library-specific errors."""


class MissingTableError(BetaloomError):
    """A required table is missing or was only partially written."""


class UnknownIndexError(BetaloomError):
    """An index name was not found in the catalog or the queried table."""


class VerificationError(BetaloomError):
    """The data read back does not match the data written."""


class ConflictError(BetaloomError):
    """A concurrent run modified the same rows first. None of this run's changes were committed."""


class ConvergenceError(BetaloomError):
    """An iterative algorithm failed to converge."""


class WorkflowError(BetaloomError):
    """A workflow run cannot continue, or finished with failed indices."""
