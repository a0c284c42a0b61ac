"""Reasons for which a job stops without publishing anything."""


class ReelkinError(Exception):
    """Base of all errors that this package raises on purpose."""


class ConfigurationError(ReelkinError):
    """The session lacks a setting that the job depends on."""


class EmptyInputError(ReelkinError):
    """An input that the job cannot do without holds no data."""


class RejectedLinesError(ReelkinError):
    """A strict load met lines that it cannot read."""


class DuplicateKeyError(ReelkinError):
    """A table holds a key twice that must be unique."""


class MissingTableError(ReelkinError):
    """The warehouse has no table of the requested name."""


class ConcurrentWriteError(ReelkinError):
    """Another job published to the warehouse while this one was writing."""


class CheckpointMismatchError(ReelkinError):
    """A stream's checkpoint does not belong to what the stream has published, so rows would be lost or doubled."""
