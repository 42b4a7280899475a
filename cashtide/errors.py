"""Exceptions that callers can catch and handle."""


class CashtideError(Exception):
    """Base class for errors in this package's inputs and outputs."""


class SchemaError(CashtideError):
    """An input is missing a required column."""


class EmptySourceError(CashtideError):
    """A source contains no usable records; existing outputs were left unchanged."""


class MissingTableError(CashtideError):
    """A required table has not been written by an upstream job."""


class UnknownAtmError(CashtideError):
    """The requested ATM has no orders."""


class JoinKeyError(CashtideError):
    """Two exports have no usable join key in common."""


class ShortHistoryError(CashtideError):
    """The order history is too short to split or to train on."""


class NotFittedError(CashtideError):
    """A model was used before it was fitted or loaded."""


class VerificationError(CashtideError):
    """A written table failed read-back verification."""
