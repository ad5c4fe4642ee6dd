"""User-facing exceptions raised by jobs."""


class DelayLakeError(Exception):
    """Base class for job failures. The message gives the cause and how to resolve it."""


class SchemaMismatchError(DelayLakeError):
    """A required column is missing from a DataFrame or table, or has the wrong type."""


class NoCsvFilesError(DelayLakeError):
    """An input folder contains no CSV files."""


class HiddenFilesError(DelayLakeError):
    """CSV files have paths that Spark's readers treat as hidden and skip."""


class UnusableHeaderError(DelayLakeError):
    """A CSV header does not contain each flight column exactly once."""


class MissingTableError(DelayLakeError):
    """A table is read before the job that builds it has run."""


class RowCountError(DelayLakeError):
    """Rewritten files do not have the expected row count."""


class FailedYearsError(DelayLakeError):
    """Some year folders failed to load; the rest loaded successfully."""


class UnknownFolderError(DelayLakeError):
    """History contains flights that may come from a year folder, but their source is unknown."""


class TableBusyError(DelayLakeError):
    """Another job is rewriting the table."""


class ConvergenceError(DelayLakeError):
    """An iterative algorithm reached its iteration limit without converging."""
