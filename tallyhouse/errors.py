"""Exceptions that abort a job."""


class LoadError(Exception):
    """Raised when a load is rejected. The target is left unchanged."""


class MissingColumnsError(LoadError):
    """Raised when the input is missing a column declared in the table schema."""


class InvalidKeysError(LoadError):
    """Raised when a batch contains null or duplicate keys."""


class ValueTooLongError(LoadError):
    """Raised when a batch contains a string that exceeds its column's maximum length."""


class InvalidTimestampError(LoadError):
    """Raised when a timestamp column contains an unparseable string."""


class ConcurrentWriteError(LoadError):
    """Raised when another writer has committed to the same location first."""
