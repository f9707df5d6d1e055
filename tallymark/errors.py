"""Exceptions for problems the caller can fix."""


class TallymarkError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(TallymarkError):
    """An input is missing, or lacks a required column or data type."""


class OutputError(TallymarkError):
    """An output cannot be written without overwriting other data."""


class ConfigError(TallymarkError, ValueError):
    """A parameter, setting or configuration file is invalid."""
