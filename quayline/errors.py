"""Errors that stop a job."""


class DataContractError(RuntimeError):
    """Raised when a table violates its data contract and must not be published."""
