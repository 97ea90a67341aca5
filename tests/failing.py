"""Fault injection helpers for simulating crashes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from tillstream.sources import files, swaps, tables


@contextmanager
def crash_at_move(number: int) -> Iterator[None]:
    """Raise OSError in place of the `move_path` call at zero-based index `number`, and assert that the block fails."""
    call_counter = count()

    def move_or_fail(*args) -> None:
        if next(call_counter) == number:
            raise OSError("crashed on purpose")
        files.move_path(*args)

    with mock.patch.object(swaps, "move_path", move_or_fail), mock.patch.object(
        tables, "move_path", move_or_fail
    ):
        with pytest.raises(OSError, match="on purpose"):
            yield
