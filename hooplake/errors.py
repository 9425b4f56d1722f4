"""Exceptions raised by jobs. Each message tells the operator what to check."""


class JobError(Exception):
    """Base class for errors in a job's input, target or configuration, as opposed to cluster failures."""


class InvalidArgument(JobError, ValueError):
    """A job was called with an invalid argument. Nothing was written."""


class RejectedDelivery(JobError):
    """A delivery was rejected because of the file for `table`. The lake was not modified."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"{table}: {reason}")
        self.table = table


class TargetExists(JobError):
    """The target table already exists and overwrite was not requested."""


class IncompleteLake(JobError):
    """An ingest has replaced some of the lake's tables but not yet all of them."""


class IncompleteTable(JobError):
    """The table is missing, or the job that wrote it did not finish."""


class RunInProgress(JobError):
    """Another run is in progress on the same target."""


class ConcurrentUpdate(JobError):
    """A concurrent writer modified the table first. Nothing was committed, and the job is safe to retry."""


class LoadMismatch(JobError):
    """The database table's contents do not match the source rows."""


class NotConverged(JobError):
    """An iterative algorithm stopped before converging to within the tolerance."""
