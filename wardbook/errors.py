"""Errors that stop a job before it publishes anything."""


class CheckFailed(RuntimeError):
    """Raised when data violates a constraint or fails reconciliation with its source."""


class TargetExists(RuntimeError):
    """Raised when a write would overwrite existing data that the job must not modify."""
