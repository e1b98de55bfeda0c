"""Exceptions raised when data or configuration violates an assumption needed for correct results."""


class GapwrightError(Exception):
    """Base class for all gapwright exceptions."""


class SchemaMismatchError(GapwrightError):
    """An input has missing columns, undeclared columns or mismatched data types."""


class DuplicateKeyError(GapwrightError):
    """A table that requires unique keys contains duplicates."""


class RowCountMismatchError(GapwrightError):
    """The input and output row counts of a repair do not reconcile."""


class SharedStorageNotConfiguredError(GapwrightError):
    """The session runs on a cluster, but no directory shared by all executors is configured."""


class UnsafeOverwriteError(GapwrightError):
    """A write would overwrite data other than a previous output."""


class InvalidRecipeError(GapwrightError):
    """A recipe references an unknown setting, method or column, or has invalid method arguments."""


class CheckpointMismatchError(GapwrightError):
    """A stream's sink table was not written with the checkpoint the stream would resume from."""
