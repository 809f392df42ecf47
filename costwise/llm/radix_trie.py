"""A compressed radix (Patricia) trie over byte strings whose ends hold an owner."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass
class Owner:
    """The id that owns a string, how many rows have it, and a number for the owner."""

    key: int
    best: int | None = None
    rows: int = 0

    def add(self, row_id: int | None, rows: int, largest: bool) -> None:
        """Count rows; the least (or largest) id owns them, and any id goes before none."""
        if row_id is not None and (self.best is None or (row_id > self.best if largest else row_id < self.best)):
            self.best = row_id
        self.rows += rows


@dataclass
class Node:
    """Everything below a compressed edge; ``owner`` is set where a string ends."""

    edge: bytes
    below: dict[int, "Node"] = field(default_factory=dict)
    owner: Owner | None = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTrie:
    """Strings share the nodes of their common beginnings; ``size`` is the bytes on all edges."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def end_of(self, text: bytes) -> Node:
        """The node where ``text`` ends, added if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(child.edge)
                return child
            common = len(child.edge) if text.startswith(child.edge, at) else _shared(child.edge, text[at:at + len(child.edge)])
            if common < len(child.edge):
                upper = Node(child.edge[:common], {child.edge[common]: child})
                child.edge = child.edge[common:]
                node.below[text[at]] = child = upper
            node, at = child, at + common
        return node

    def spill(self) -> Iterator[tuple[bytes, Owner]]:
        """Take out the largest subtree below the root; its strings and owners."""
        heaviest = max(self.root.below.values(), key=_weight, default=None)
        if heaviest is None:
            return iter(())
        del self.root.below[heaviest.edge[0]]
        self.size -= _weight(heaviest)
        return _strings(heaviest)

    def drain(self) -> Iterator[tuple[bytes, Owner]]:
        """All strings and owners; the trie is empty afterwards."""
        root, self.root, self.size = self.root, Node(b""), 0
        return _strings(root)


def _weight(node: Node) -> int:
    waiting, total = [node], 0
    while waiting:
        node = waiting.pop()
        total += len(node.edge)
        waiting += node.below.values()
    return total


def _strings(node: Node) -> Iterator[tuple[bytes, Owner]]:
    waiting = [(b"", node)]
    while waiting:
        before, node = waiting.pop()
        text = before + node.edge
        if node.owner:
            yield text, node.owner
        waiting += [(text, child) for child in node.below.values()]
