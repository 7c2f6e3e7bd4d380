"""What a Python worker has computed for the words it met lately."""

from __future__ import annotations

from collections.abc import Callable


class Recent[Word, Result]:
    """Results by word, computed once while the word is in use.

    Once more than ``least`` words were asked for, those that don't come up
    again among the next ``least`` are forgotten.
    """

    def __init__(self, compute: Callable[[list[Word]], list[Result]], least: int):
        self.compute, self.least = compute, least
        self.now: dict[Word, Result] = {}
        self.before: dict[Word, Result] = {}

    def __call__(self, words: list[Word]) -> list[Result]:
        """The results of different words, in their order."""
        now, before = self.now, self.before
        if before:
            now.update((x, before[x]) for x in words if x not in now and x in before)
        new = [x for x in words if x not in now]
        now.update(zip(new, self.compute(new), strict=True))
        found = [now[x] for x in words]
        if len(now) > self.least:
            self.now, self.before = {}, now
        return found
