"""Exceptions that abort a job. Per-sample failures are recorded in the outcomes table instead."""


class NothingToProcessError(LookupError):
    """Raised when there is no input to process, usually because of a wrong location or prefix."""
