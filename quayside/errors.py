"""Load outcomes and the exceptions raised when a load is rejected."""

from enum import StrEnum


class Outcome(StrEnum):
    """The final status of a load. Only ``CREATED`` and ``OVERWRITTEN`` modify the table."""

    CREATED = "created"
    OVERWRITTEN = "overwritten"
    SKIPPED = "skipped"
    UNSUPPORTED_FORMAT = "unsupported_format"
    UNREADABLE = "unreadable"
    NAME_CLASH = "name_clash"
    TYPE_CLASH = "type_clash"
    WRITE_FAILED = "write_failed"

    @property
    def failed(self) -> bool:
        return self not in (Outcome.CREATED, Outcome.OVERWRITTEN, Outcome.SKIPPED)


class QuaysideError(Exception):
    """Base class for expected errors whose message can be reported without a traceback."""


class BatchRejected(QuaysideError, ValueError):
    """The batch cannot be loaded. The target table is unchanged."""

    outcome: Outcome


class UnsupportedFormatError(BatchRejected):
    """The source format is not JSON, CSV or Parquet."""

    outcome = Outcome.UNSUPPORTED_FORMAT


class UnreadableBatchError(BatchRejected):
    """The batch folder is missing, or its files cannot be parsed in the expected format."""

    outcome = Outcome.UNREADABLE


class ColumnNameConflictError(BatchRejected):
    """A column name collides with another in the catalog, or cannot be stored there."""

    outcome = Outcome.NAME_CLASH


class TypeConflictError(BatchRejected):
    """Values are incompatible with their column's type."""

    outcome = Outcome.TYPE_CLASH


class UnknownInterval(QuaysideError, ValueError):
    """A run was requested for an interval that has no landing folder."""


class NotFoundError(QuaysideError, LookupError):
    """A table or a landing tree that does not exist."""


class TableConflict(QuaysideError):
    """A change conflicts with the table's current state, or the table is managed externally."""


class RowCountMismatchError(QuaysideError):
    """The number of rows written by a load does not match the number of source records."""
