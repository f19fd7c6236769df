"""Errors that tell an operator why a job refused to go on."""


class SetlakeError(Exception):
    """Base of all errors that the library raises on purpose."""


class MissingInputError(SetlakeError):
    """A file or table that the job needs is absent."""


class InvalidInputError(SetlakeError):
    """An input is present but cannot be used as it is."""


class AlreadyExistsError(SetlakeError):
    """The job would replace something that it may only create."""


class OutOfOrderLoadError(SetlakeError):
    """A load would take the lake back to an earlier day."""


class WriteConflictError(SetlakeError):
    """Another job changed a table while this one was writing to it. Nothing of this write was stored."""


class IncompleteWriteError(SetlakeError):
    """A table is partway through a rewrite, so reading it could miss rows."""


class PublishError(SetlakeError):
    """The SQL warehouse does not hold what was sent to it."""


class IncompleteErasureError(SetlakeError):
    """Erased rows are gone from the tables, but folders that the job may not remove could still hold them."""


class MissingConfigError(SetlakeError):
    """The session lacks a setting that a cluster run needs."""
