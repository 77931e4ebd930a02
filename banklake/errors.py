"""Exceptions for failures an operator can resolve, as opposed to bugs in Spark or in this package."""


class BanklakeError(RuntimeError):
    """Base class for errors with an actionable message."""


class MissingInputError(BanklakeError):
    """A job cannot start because required raw files, tables or settings are missing."""


class StaleTableError(BanklakeError):
    """A table's upstream tables have changed since it was built."""


class ForeignKeyViolationError(BanklakeError):
    """A fact table's foreign key is null or has no matching dimension row."""


class DuplicateKeyError(BanklakeError):
    """A table's declared key contains nulls or duplicates."""


class CatalogConflictError(BanklakeError):
    """A table name conflicts with a catalog object that the lakehouse did not create."""


class MigrationError(BanklakeError):
    """A migration would change the row count, or left null values."""


class PublishError(BanklakeError):
    """A conflicting target table exists, or the target did not receive every row."""


class ReportError(BanklakeError):
    """A report is unknown or failed."""
