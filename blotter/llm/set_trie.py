"""A prefix tree over ordered sets, searched for sets similar to a given one."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    """A stretch of elements that the sets ``low`` to ``high`` (in tree order) share."""

    elements: np.ndarray
    depth: int
    low: int
    high: int
    smallest: int
    largest: int
    children: list[Node] = field(default_factory=list)


class SetTrie:
    """Sets of numbers, each sorted from the most common element to the rarest.

    With that order similar sets share long paths, and what a probe has in common
    with a path is counted once for all sets below it.
    """

    def __init__(self, sets: list[np.ndarray]):
        values, places = np.unique(np.concatenate(sets), return_inverse=True)
        counts = np.bincount(places)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        ends = np.cumsum([len(s) for s in sets])
        ranked = [np.sort(x) for x in np.split(rank[places], ends[:-1])]
        self.order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
        self.sets = [ranked[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        # How common a set's elements are: those near the middle of a group come first.
        ordered = np.sort(counts)[::-1]
        self.centrality = np.array([ordered[s].mean() for s in self.sets])
        self.mask = np.zeros(len(values), bool)
        self.root = self._build()

    def _build(self) -> Node:
        shared = np.zeros(len(self.sets) + 1, np.int64)
        for i in range(1, len(self.sets)):
            a, b = self.sets[i - 1], self.sets[i]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            shared[i] = differ.argmax() if differ.any() else n

        def node(low: int, high: int, depth: int) -> Node:
            end = len(self.sets[low]) if low == high else int(shared[low + 1:high + 1].min())
            sizes = self.sizes[low:high + 1]
            return Node(self.sets[low][depth:end], end, low, high, int(sizes.min()), int(sizes.max()))

        root = Node(self.sets[0][:0], 0, 0, len(self.sets) - 1, int(self.sizes.min()), int(self.sizes.max()))
        cuts = np.flatnonzero(shared[1:len(self.sets)] == 0) + 1
        open_ = []
        for low, high in zip([0, *cuts.tolist()], [*(cuts - 1).tolist(), len(self.sets) - 1]):
            root.children.append(node(low, high, 0))
            open_.append(root.children[-1])
        while open_:
            top = open_.pop()
            if top.low == top.high:
                continue
            cuts = np.flatnonzero(shared[top.low + 1:top.high + 1] == top.depth) + top.low + 1
            for low, high in zip([top.low, *cuts.tolist()], [*(cuts - 1).tolist(), top.high]):
                top.children.append(node(low, high, top.depth))
                open_.append(top.children[-1])
        return root

    def similar(self, i: int, percent: int) -> list[int]:
        """Places of all sets whose Jaccard similarity with set ``i`` is at least ``percent`` / 100."""
        mine, size, found = self.mask, len(self.sets[i]), []
        mine[self.sets[i]] = True
        open_ = [(self.root, 0)]
        while open_:
            node, common = open_.pop()
            for child in node.children:
                # Sizes too far apart, or too little left of the longest set below, rule a branch out.
                if 100 * size < percent * child.smallest or 100 * child.largest < percent * size:
                    continue
                got = common + int(np.count_nonzero(mine[child.elements]))
                if (100 + percent) * (got + child.largest - child.depth) < percent * (size + child.largest):
                    continue
                if child.low < child.high:
                    open_.append((child, got))
                elif child.low != i:
                    found.append(child.low)
        mine[self.sets[i]] = False
        return found

    def _similarity(self, i: int, j: int) -> float:
        self.mask[self.sets[i]] = True
        common = int(np.count_nonzero(self.mask[self.sets[j]]))
        self.mask[self.sets[i]] = False
        return common / (len(self.sets[i]) + len(self.sets[j]) - common)

    def spanning_links(self, percent: int) -> list[tuple[int, int]]:
        """Links (places in the list of sets) that connect all sets which similar sets connect.

        The sets similar to a probed one need no search of their own unless
        another such ball is near: Jaccard distance is a metric, so members of
        balls whose centres are over three radii apart cannot be similar.
        """
        near = 1 - 3 * (1 - percent / 100) - 1e-9
        group = list(range(len(self.sets)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        links, settled, centres = [], np.zeros(len(self.sets), bool), []
        for i in np.argsort(-self.centrality, kind="stable").tolist():
            if settled[i]:
                continue
            settled[i] = True
            around = self.similar(i, percent)
            for j in around:
                a, b = find(i), find(j)
                if a != b:
                    group[a] = b
                    links.append((self.order[i], self.order[j]))
            rest = [j for j in around if not settled[j]]
            if rest and all(self._similarity(i, c) < near for c in centres):
                settled[rest] = True
                centres.append(i)
        return links
