"""A bounded memory for results that are asked for again and again.

Text work in a task meets the same words all the time.  ``memory[key]`` works a
result out once and then finds it; what has not been asked for in a while is
forgotten, so a task's memory stays bounded however many words it meets.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

#: Most results in each of the two generations.
ENTRIES = 300_000
#: Longer texts are worked out anew each time.
LONGEST_KEY = 64


class Memory(dict):
    """key -> work(key).  A full generation turns old; what is used of it moves to the new one."""

    def __init__(self, work: Callable[[Hashable], object], entries: int = ENTRIES):
        super().__init__()
        self.work, self.entries, self.old = work, entries, {}

    def __missing__(self, key: Hashable) -> object:
        value = self.old[key] if key in self.old else self.work(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.entries:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value
