"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_call(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a callable to run ``after`` times, then always raise :class:`InjectedFailure`."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_fail):
        yield
