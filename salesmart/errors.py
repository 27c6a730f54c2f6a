"""Exceptions raised when a job's input or output fails validation."""

from collections.abc import Mapping


class SalesmartError(Exception):
    """Base class for all data errors raised by this library."""


class SchemaMismatchError(SalesmartError):
    """A declared column is missing from a table or has an incompatible type."""


class ConstraintViolationError(SalesmartError):
    """Rows violate a declared constraint, or totals fail to reconcile."""


class NullsNotAllowedError(SalesmartError):
    """The data contains nulls, but the target does not allow them."""

    def __init__(self, table_name: str, null_counts: Mapping[str, int]):
        self.null_counts = dict(null_counts)
        details = ", ".join(
            f"{column} ({count})" for column, count in null_counts.items()
        )
        super().__init__(f"{table_name} accepts no nulls, but has some in {details}")


class SourceChangedError(SalesmartError):
    """A job cannot resume from its last run because changes to its source were not append-only."""
