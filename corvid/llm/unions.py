"""Union-find over the row numbers of one task."""

from __future__ import annotations

import numpy as np


class Unions:
    """Disjoint sets of 0..size-1; a set is named by its smallest member."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> bool:
        """Join the sets of ``x`` and ``y``; false if they were one already."""
        x, y = self.find(x), self.find(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True

    def links(self) -> np.ndarray:
        """(member, name of its set) for all members that aren't alone at the root."""
        roots = np.array([self.find(x) for x in range(len(self.parent))])
        members = np.flatnonzero(roots != np.arange(len(roots)))
        return np.stack([members, roots[members]], 1)


def linked_sets(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The same rows as ``Unions.links`` after joining all ``x[i]`` with ``y[i]``, for many pairs at once."""
    name = np.arange(size)
    while True:
        before = name.copy()
        np.minimum.at(name, x, name[y])
        np.minimum.at(name, y, name[x])
        name = name[name]
        if (name == before).all():
            members = np.flatnonzero(name != np.arange(size))
            return np.stack([members, name[members]], 1)
