"""An adaptive radix tree over byte strings.

Inner nodes take one of three layouts, by how many children they have: a sorted
list, an index of 256 bytes into a short list, or a slot for every byte.  A run
of bytes without a branch is kept as one prefix (path compression), so a key
costs a node for each place where it parts from others, not one for each byte.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

MOST_SORTED, MOST_INDEXED = 16, 48


class Sorted:
    """Up to 16 children, in the order of their bytes."""

    def __init__(self):
        self.labels, self.nodes = bytearray(), []

    def get(self, label: int) -> Node | None:
        at = self.labels.find(label)
        return self.nodes[at] if at >= 0 else None

    def put(self, label: int, node: Node) -> Sorted | Indexed:
        if len(self.nodes) == MOST_SORTED:
            return Indexed(self).put(label, node)
        at = bisect_left(self.labels, label)
        self.labels.insert(at, label)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, found through a table of 256 positions."""

    def __init__(self, smaller: Sorted):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, label in enumerate(smaller.labels, 1):
            self.places[label] = place

    def get(self, label: int) -> Node | None:
        place = self.places[label]
        return self.nodes[place - 1] if place else None

    def put(self, label: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == MOST_INDEXED:
            return Direct(self).put(label, node)
        self.nodes.append(node)
        self.places[label] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Direct:
    """One slot for every byte."""

    def __init__(self, smaller: Indexed):
        self.slots = [smaller.get(label) for label in range(256)]

    def get(self, label: int) -> Node | None:
        return self.slots[label]

    def put(self, label: int, node: Node) -> Direct:
        self.slots[label] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.slots if node is not None)


class Node:
    """The bytes that lead on from its parent's branch, its children, and the
    value of the key that ends here, if one does."""

    __slots__ = ("prefix", "value", "children")

    def __init__(self, prefix: bytes, value: int | None = None):
        self.prefix, self.value, self.children = prefix, value, Sorted()


def agreement(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # a[:low] agrees, a[:high] doesn't
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, value: int) -> None:
    """Add ``key``; an equal key's value is replaced."""
    node, at = root, 0
    while True:
        prefix = node.prefix
        same = agreement(prefix, key[at:at + len(prefix)])
        if same < len(prefix):
            lower = Node(prefix[same + 1:], node.value)
            lower.children = node.children
            node.prefix, node.value, node.children = prefix[:same], None, Sorted()
            node.children = node.children.put(prefix[same], lower)
        at += same
        if at == len(key):
            node.value = value
            return
        below = node.children.get(key[at])
        if below is None:
            node.children = node.children.put(key[at], Node(key[at + 1:], value))
            return
        node, at = below, at + 1


def build(keys: list[bytes]) -> Node:
    """A tree whose values are the positions of ``keys``."""
    root = Node(keys[0], 0)
    for i, key in enumerate(keys):
        insert(root, key, i)
    return root
