"""Exceptions for load and validation failures."""


class LoadError(RuntimeError):
    """A load failed. All target tables are left unchanged."""


class EmptyLoadError(LoadError):
    """A load was rejected because it had no rows."""


class UnsoundPayloadError(LoadError):
    """A load was rejected because its only payload is invalid."""


class ValidationError(RuntimeError):
    """Stored data failed validation. The message lists each failed check."""
