"""Remembering results within a worker process, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import ClassVar

# Longer keys are seldom met again, and without a bound on them entries would have none on bytes.
LONGEST_KEY = 64


class Memory(dict):
    """Results by key, computed when missing. The half not asked for lately is forgotten when it is full.

    Spark keeps worker processes from one job to the next. So a process only
    remembers for one ``purpose`` at a time: the first result for another one
    empties the memories of the last.
    """

    held: ClassVar[list[Memory]] = []

    def __init__(self, compute: Callable, most: int, purpose: str):
        super().__init__()
        self.compute, self.most, self.purpose, self.older = compute, most, purpose, {}
        self.in_use = False

    @classmethod
    def forget(cls) -> None:
        """Empty all memories of this process."""
        for one in cls.held:
            one.clear()
            one.older, one.in_use = {}, False
        cls.held.clear()

    def _take_over(self) -> None:
        if Memory.held and Memory.held[0].purpose != self.purpose:
            Memory.forget()
        Memory.held.append(self)
        self.in_use = True

    def __missing__(self, key):
        if len(key) > LONGEST_KEY:
            return self.compute(key)
        if not self.in_use:
            self._take_over()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
