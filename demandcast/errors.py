"""Exceptions that callers can handle separately from Spark errors."""


class IntegrityError(ValueError):
    """Rows violate a constraint of the target table, so nothing was published."""


class ModelError(ValueError):
    """A model is missing, corrupt or cannot be trained from the given rows."""


class ResumeError(RuntimeError):
    """The checkpoint was created with different inputs or settings than the current run."""
