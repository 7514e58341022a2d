"""Fault injection helpers that simulate a crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Raise ``Stopped`` on the method's ``call``-th invocation: before it runs, or after if ``afterwards`` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, method, inject_failure):
        yield
