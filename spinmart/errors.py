"""Exceptions that callers are expected to handle."""


class WarehouseError(Exception):
    """A job failed without committing any changes from its current step."""


class LoadRejectedError(WarehouseError):
    """A strict load encountered invalid rows."""


class CommitConflictError(WarehouseError):
    """A concurrent writer changed the same table first. Retry the job."""


class TableNotFoundError(WarehouseError, LookupError):
    """The table does not exist in the warehouse or dataset folder."""
