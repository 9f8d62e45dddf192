"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for expected job failures. The message describes what to fix."""


class MissingInputError(JobError):
    """A required file, directory or table does not exist."""


class EmptyInputError(JobError):
    """An input exists but contains no records."""


class MissingColumnError(JobError):
    """An input is missing a required column."""


class UnreadableValueError(JobError):
    """A value or record could not be parsed in strict mode."""


class DataTestError(JobError):
    """A data test of severity ``error`` has failing rows. ``report`` holds the results of all tests."""

    def __init__(self, message, report):
        super().__init__(message)
        self.report = report


class BuildError(JobError):
    """A model failed to build. ``outcomes`` records each model's status: built, failed or skipped."""

    def __init__(self, message, outcomes):
        super().__init__(message)
        self.outcomes = outcomes
