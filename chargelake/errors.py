"""Exceptions raised by jobs. Jobs fail fast rather than continue with stale data."""


class LakeError(Exception):
    """Base class of every error raised by this package."""


class ConfigurationError(LakeError):
    """A required setting is missing or invalid."""


class MissingInputError(LakeError):
    """An input file, directory or layer is missing or incomplete."""


class SchemaError(LakeError):
    """An input is missing required columns."""


class VerificationError(LakeError):
    """The data read back does not match the data written."""


class MalformedFileError(LakeError):
    """A file cannot be parsed into records without data loss."""
