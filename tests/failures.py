"""Fault injection for simulating a node failure at a chosen point in a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(
    owner: Any, function: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into ``function`` on ``owner`` and assert that the block raises it.

    The failure occurs just before invocation number ``call``, or just after it if ``after`` is set.
    """
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, function, inject_failure)
        yield
