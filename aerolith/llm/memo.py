"""A bounded memory of function results for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` is ``function(key)``, remembered.

    At most ``2 * size`` results are held. When the newer half is full, the
    older half is dropped; what is still in use moves up again.
    """

    def __init__(self, function: Callable, size: int):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
