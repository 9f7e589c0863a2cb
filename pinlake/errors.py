"""One error type for every refusal the library makes on purpose."""

from __future__ import annotations


class PinlakeError(Exception):
    """A refused or failed request.

    ``kind`` names the class of failure so callers can branch on it:
    ``disabled`` (writes are off), ``invalid`` (a bad argument or manifest),
    ``not_found`` (an unknown table, snapshot or run), ``conflict`` (the
    target already exists or its schema differs) and ``job_failed`` (Spark
    raised while running the work).
    """

    def __init__(self, kind: str, message: str):
        super().__init__(f"{kind}: {message}")
        self.kind = kind
        self.message = message
