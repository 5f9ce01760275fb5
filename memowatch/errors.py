"""Exception types and input validation."""

from collections.abc import Iterable


class MemowatchError(ValueError):
    """Base class for errors that the caller can fix by changing the input or the request."""


class MissingColumnsError(MemowatchError):
    """A table is missing columns required by the job or the model."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"missing from {table}: {', '.join(self.missing)}")


class EmptyPeriodError(MemowatchError):
    """The requested scoring period, or one of its lag months, has no payments."""


class ModelError(MemowatchError):
    """A model cannot be found, loaded, trained or used."""


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``MissingColumnsError`` for ``table`` if any ``required`` column is not in ``available``."""
    missing = set(required) - set(available)
    if missing:
        raise MissingColumnsError(table, missing)
