"""A grouping genetic algorithm for bin packing: a solution is its set of bins, and whole bins are inherited."""

from __future__ import annotations

import random
from bisect import bisect_left, insort

Bins = list[list[int]]


class Packer:
    """Packs items of the given sizes into bins of ``capacity``; solutions are lists of lists of item numbers."""

    def __init__(self, sizes: list[int], capacity: int, seed: int = 0):
        self.sizes, self.capacity = sizes, capacity
        self.random = random.Random(seed)
        self.fewest = -(-sum(sizes) // capacity)

    def fill(self, items: list[int]) -> int:
        return sum(self.sizes[i] for i in items)

    def quality(self, bins: Bins) -> tuple[int, float]:
        """Smaller is better: the number of bins, then how evenly they are filled; unused space should be in one place."""
        return len(bins), -sum((self.fill(b) / self.capacity) ** 2 for b in bins)

    def best_fit(self, bins: Bins, items: list[int]) -> Bins:
        """Add ``items``, largest first, each where it leaves the least space."""
        k = len(bins) + len(items) + 1
        space = sorted((self.capacity - self.fill(b)) * k + n for n, b in enumerate(bins))
        for i in sorted(items, key=self.sizes.__getitem__, reverse=True):
            at = bisect_left(space, self.sizes[i] * k)
            if at < len(space):
                free, n = divmod(space.pop(at), k)
                bins[n].append(i)
            else:
                free, n = self.capacity, len(bins)
                bins.append([i])
            insort(space, (free - self.sizes[i]) * k + n)
        return bins

    def cross(self, one: Bins, other: Bins) -> Bins:
        """Put some of ``other``'s best-filled bins into ``one``; documents that lose their bin are best-fitted."""
        ranked = sorted(other, key=self.fill, reverse=True)
        good = ranked[:max(1, len(ranked) // 2)]
        taken = self.random.sample(good, max(1, len(good) // 2))
        inside = {i for b in taken for i in b}
        whole, loose = [list(b) for b in taken], []
        for b in one:
            if inside.isdisjoint(b):
                whole.append(list(b))
            else:
                loose += [i for i in b if i not in inside]
        return self.shaken(whole, loose)

    def shaken(self, bins: Bins, loose: list[int]) -> Bins:
        """Also dissolve the emptiest bin and a few others before fitting the loose documents."""
        if len(bins) > 4:
            bins.sort(key=self.fill)
            out = {0, *self.random.sample(range(1, len(bins)), min(len(bins) - 1, 3 + len(bins) // 50))}
            loose += [i for n in out for i in bins[n]]
            bins = [b for n, b in enumerate(bins) if n not in out]
        return self.best_fit(bins, loose)

    def evolve(self, elites: list[Bins], population: int, children: int) -> Bins:
        """The best solution after ``children`` crossings; stops early once no solution can have fewer bins."""
        everyone = list(range(len(self.sizes)))
        pool = sorted(elites or [self.best_fit([], everyone)], key=self.quality)[:population]
        if len(pool[0]) > self.fewest:
            while len(pool) < population:
                some = self.random.sample(pool[0], len(pool[0]) // 2)
                kept = {i for b in some for i in b}
                pool.append(self.best_fit([list(b) for b in some], [i for i in everyone if i not in kept]))
            pool.sort(key=self.quality)
            for _ in range(children):
                if len(pool[0]) <= self.fewest:
                    break
                one, other = self.random.sample(pool, 2) if len(pool) > 1 else pool * 2
                child = self.cross(one, other)
                if self.quality(child) < self.quality(pool[-1]):
                    insort(pool, child, key=self.quality)
                    pool.pop()
        return pool[0]
