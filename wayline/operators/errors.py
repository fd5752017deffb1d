"""Exceptions that operators raise instead of returning incomplete results."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm does not converge within its iteration limit."""
