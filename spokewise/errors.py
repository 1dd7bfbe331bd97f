"""Exceptions for invalid input and unreliable results."""


class InputError(ValueError):
    """The input is invalid; the message gives the reason."""


class EmptyInputError(InputError):
    """A job that requires rows received empty input."""


class MissingColumnError(InputError):
    """A required column is missing from a file's header."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""


class IntegrityError(RuntimeError):
    """A job's output failed one of its integrity checks."""
