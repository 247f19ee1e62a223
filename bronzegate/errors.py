"""Exceptions raised when a job rejects its input."""

from __future__ import annotations

from collections.abc import Iterable


class SchemaMismatchError(ValueError):
    """Raised when the source and target have different column names."""

    def __init__(self, context: str, extra: Iterable[str], missing: Iterable[str]):
        self.extra = sorted(extra)
        self.missing = sorted(missing)
        super().__init__(
            f"{context}: extra columns {self.extra}, missing columns {self.missing}"
        )


class IncompatibleSchemaChangeError(ValueError):
    """Raised when a declared schema change is incompatible with a table's existing data."""


class SnapshotRejectedError(ValueError):
    """Raised when a snapshot fails validation as a whole. None of its rows are archived or merged."""


class RunFailedError(RuntimeError):
    """Raised when one or more routes or entities in a run fail to load."""

    def __init__(self, run_id: int, failures: Iterable[str]):
        self.failures = list(failures)
        super().__init__(f"run {run_id} failed: " + "; ".join(self.failures))
