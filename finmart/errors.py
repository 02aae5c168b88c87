"""Exceptions raised when a check refuses a stage."""


class GateError(RuntimeError):
    """A data-quality gate refused to let a stage run or a load write."""

    def __init__(self, message: str, findings=None):
        super().__init__(message)
        self.findings = findings
