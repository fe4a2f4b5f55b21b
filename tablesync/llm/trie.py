"""A trie over byte strings in two parallel arrays, walked from many positions at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """The child of ``node`` for byte ``c`` is ``base[node] + c`` if ``check`` there names ``node``.

    ``entry`` holds the number of the string that ends at a node, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    entry: np.ndarray

    def step(self, nodes: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Children of ``nodes`` for the ``following`` bytes, and whether they exist."""
        to = self.base[nodes] + following
        return to, self.check[to] == nodes


def build_trie(strings: dict[bytes, int]) -> Trie:
    """A trie of distinct non-empty strings with their numbers."""
    children: list[dict[int, int]] = [{}]
    number = [-1]
    for string, entry in strings.items():
        at = 0
        for byte in string:
            if byte not in children[at]:
                children[at][byte] = len(children)
                children.append({})
                number.append(-1)
            at = children[at][byte]
        number[at] = entry
    size = len(children) * 2 + 4096  # room for sparse nodes and for 256 steps past the last
    base, check, entry = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    place, spots, spot, count = {0: 0}, [0] * len(children), 1, 0
    # Nodes with many children are placed first, while there is room; a parent need not come before them.
    for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
        codes = sorted(children[node])
        if not codes:
            break
        if len(codes) != count:
            spot, count = 1, len(codes)  # smaller groups may fit into gaps that larger ones have left
        while any(used[spot + c] for c in codes):
            spot += 1
        for c in codes:
            used[spot + c] = 1
            place[children[node][c]] = spot + c
        spots[node] = spot
    for node, below in enumerate(children):
        entry[place[node]] = number[node]
        if below:
            base[place[node]] = spots[node]
            check[[place[x] for x in below.values()]] = place[node]
    last = max(i for i, u in enumerate(used) if u) + 257
    return Trie(base[:last], check[:last], entry[:last])
