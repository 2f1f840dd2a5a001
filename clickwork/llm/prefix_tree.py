"""A prefix tree of ordered sets that finds which sets are similar, up to connectedness."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np


class _Node:
    __slots__ = ("items", "seen", "children", "longest", "smallest", "group", "ends")

    def __init__(self, items: list[int], longest: int, smallest: int, group: int):
        self.items, self.seen = items, frozenset(items)
        self.children: dict[int, _Node] = {}
        self.longest = longest  # most items of a set below
        self.smallest = smallest  # size of the smallest set below, with items that no other set has
        self.group = group  # a member of the only group below, or -1 if there may be several
        self.ends: list[int] = []  # sets that end here


class PrefixTree:
    """Links sets whose ``100 * intersection >= percent * union``.

    Sets arrive one by one. Each walks the tree of the earlier ones: the
    overlap with a shared beginning is counted once for all sets below it, and
    a subtree is left as soon as the items that remain on either side can't
    reach the threshold. Subtrees that are wholly in the set's own group are
    skipped too, so a large family of alike sets costs little more than its size.
    """

    def __init__(self, percent: int, groups: list[int]):
        self.percent = percent
        self.root = _Node([], 0, 0, -1)
        self.links: list[tuple[int, int]] = []
        first: dict[int, int] = {}
        self.parent = [first.setdefault(g, i) for i, g in enumerate(groups)]
        self.sizes = [0] * len(groups)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, who: int, items: list[int], size: int) -> None:
        """``items``: ascending ranks, in the order that all sets share, of those of ``size`` items that others have."""
        self.sizes[who] = size
        self._probe(who, items)
        self._insert(who, items)

    def _probe(self, who: int, items: list[int]) -> None:
        size, own, mine = self.sizes[who], frozenset(items), self.find(who)
        stack = [(self.root, 0, 0)]
        while stack:
            node, overlap, depth = stack.pop()
            if node.group < 0 and node.children and not node.ends:
                below = {self.find(c.group) if c.group >= 0 else -1 for c in node.children.values()}
                if len(below) == 1:
                    node.group = below.pop()
            if node.group >= 0 and self.find(node.group) == mine:
                continue
            if node.items:
                overlap += len(own & node.seen)
                depth += len(node.items)
                rest = len(items) - bisect_right(items, node.items[-1])
                most = overlap + min(rest, node.longest - depth)
                if 100 * most < self.percent * (size + node.smallest - most):
                    continue
            for other in node.ends:
                if self.find(other) != mine and 100 * overlap >= self.percent * (size + self.sizes[other] - overlap):
                    self.links.append((who, other))
                    self.parent[self.find(other)] = mine
            likely = node.children.get(items[depth]) if depth < len(items) and overlap == depth else None
            stack.extend((c, overlap, depth) for c in node.children.values() if c is not likely)
            if likely:
                stack.append((likely, overlap, depth))

    def _insert(self, who: int, items: list[int]) -> None:
        node, at, mine, size = self.root, 0, self.find(who), self.sizes[who]
        while True:
            node.longest, node.smallest = max(node.longest, len(items)), min(node.smallest, size)
            if node.group >= 0 and self.find(node.group) != mine:
                node.group = -1
            if at == len(items):
                node.ends.append(who)
                return
            child = node.children.get(items[at])
            if child is None:
                leaf = _Node(items[at:], len(items), size, mine)
                leaf.ends.append(who)
                node.children[items[at]] = leaf
                return
            same = 0
            while same < len(child.items) and at + same < len(items) and child.items[same] == items[at + same]:
                same += 1
            if same < len(child.items):
                upper = _Node(child.items[:same], child.longest, child.smallest, child.group)
                child.items = child.items[same:]
                child.seen = frozenset(child.items)
                upper.children[child.items[0]] = child
                node.children[items[at]] = child = upper
            node, at = child, at + same


def link_sets(sets: list[np.ndarray], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all similar sets which ``groups`` doesn't connect yet.

    Sets too few of whose items occur in another set have no partner and are left out first, again and again,
    since that may leave others alone. Items are put into one order, most frequent first, so that alike sets
    share long beginnings.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    while True:
        counts = np.bincount(items, minlength=len(values))
        shared = counts[items] > 1
        common = np.bincount(owner[shared], minlength=len(sets))
        keep = shared & (100 * common >= percent * sizes)[owner]
        if keep.all():
            break
        items, owner = items[keep], owner[keep]
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranks = np.split(rank[items], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
    tree = PrefixTree(percent, groups)
    for i in sorted(range(len(sets)), key=lambda i: -sizes[i]):
        if len(ranks[i]):
            tree.add(i, np.sort(ranks[i]).tolist(), int(sizes[i]))
    return tree.links
