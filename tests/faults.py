"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class Stopped(Exception):
    """Simulates the job's process being killed."""


@contextmanager
def stopping_before(
    target_class: type, method_name: str, when: Callable[..., bool]
) -> Iterator[None]:
    """Inject and expect `Stopped` before a method call whose positional args satisfy `when`."""
    original = getattr(target_class, method_name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(target_class, method_name, wrapper)
        yield
