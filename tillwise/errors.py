"""Exceptions that abort a job."""


class TillwiseError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(TillwiseError):
    """Raised when a required table, file or location does not exist."""


class MissingColumnsError(TillwiseError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, columns: list[str]):
        super().__init__(f"{table_name} lacks required columns: {', '.join(columns)}")
        self.columns = columns


class StageFailedError(TillwiseError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


class CommitConflictError(TillwiseError):
    """Raised when a concurrent run committed to the same folder first. This run's outputs are not committed."""
