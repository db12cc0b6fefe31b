"""Exceptions that abort a job before it publishes any output."""


class ValidationError(Exception):
    """Raised when a validation failure cannot be handled by quarantining rows."""


class ConcurrentUpdateError(Exception):
    """Raised when another job modified the same store while this job was running."""
