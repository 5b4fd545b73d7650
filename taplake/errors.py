"""Exceptions for expected job failures."""


class LakeError(Exception):
    """Base exception, raised when a job rejects its input."""


class MissingInputError(LakeError):
    """Raised when an input directory does not exist or has not been fully written."""


class EmptyInputError(LakeError):
    """Raised when an input has no usable rows. The job's output is left unchanged."""


class PullFailedError(LakeError):
    """Raised when no pull from the catalog service could be saved."""
