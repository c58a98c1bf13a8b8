"""A compressed radix trie of byte strings that spills subtrees when over its memory budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# (key, minimum id among its occurrences, occurrence count)
Entry = tuple[bytes, int | None, int]

# Approximate node memory overhead per key, excluding the key's own bytes.
ENTRY_BYTES = 512


class _Node:
    """A trie node. `weight` is the estimated memory usage of all keys in its subtree."""

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.weight = weight
        self.children: dict[int, _Node | None] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """Tracks each key's minimum id and occurrence count in roughly `budget_bytes` of memory.

    A spilled subtree is replaced with `None`, and later keys with its prefix are spilled too. A
    key's occurrences are therefore either all in the trie or all spilled. The last remaining key
    is never spilled, even if it exceeds the budget on its own.
    """

    def __init__(self, budget_bytes: int):
        self._budget = budget_bytes
        self._root = _Node(b"")

    def insert(self, key: bytes, min_id: int | None, count: int) -> list[Entry]:
        """Add `count` occurrences of `key` and return any entries spilled as a result."""
        path = self._path_to(key)
        if path is None:
            return [(key, min_id, count)]
        terminal = path[-1]
        if not terminal.copies:
            for node in path:
                node.weight += len(key) + ENTRY_BYTES
        terminal.owner = min(
            (i for i in (terminal.owner, min_id) if i is not None), default=None
        )
        terminal.copies += count
        spilled = []
        while self._root.weight > self._budget and (subtree_entries := self._spill()):
            spilled += subtree_entries
        return spilled

    def entries(self) -> Iterator[Entry]:
        """Iterate over the entries that have not been spilled."""
        return _iter_subtree_entries(self._root, b"")

    def _path_to(self, key: bytes) -> list[_Node] | None:
        """Return the path to `key`, creating nodes as needed; None if its subtree was spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            siblings = path[-1].children
            first_byte = key[depth]
            if first_byte not in siblings:
                siblings[first_byte] = _Node(key[depth:])
            child = siblings[first_byte]
            if child is None:
                return None
            if not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, memoryview(key)[depth:]
                )
                split_node = siblings[first_byte] = _Node(
                    child.label[:prefix_length], child.weight
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            path.append(child)
            depth += len(child.label)
        return path

    def _spill(self) -> list[Entry]:
        """Evict a subtree and return its entries, unless that would empty the trie.

        Follows the heaviest child until it reaches a leaf or at most half of the total weight.
        """
        path = [self._root]
        while 2 * path[-1].weight > self._root.weight:
            nonempty_children = [
                child for child in path[-1].children.values() if child and child.weight
            ]
            if not nonempty_children:
                break
            path.append(max(nonempty_children, key=lambda child: child.weight))
        subtree = path.pop()
        if subtree.weight == self._root.weight:
            return []
        path[-1].children[subtree.label[0]] = None
        for node in path:
            node.weight -= subtree.weight
        return list(
            _iter_subtree_entries(subtree, b"".join(node.label for node in path))
        )


def _common_prefix_length(label: bytes, key_suffix: memoryview) -> int:
    size = min(len(label), len(key_suffix))
    mismatches = np.frombuffer(label, np.uint8, size) != np.frombuffer(
        key_suffix, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size


def _iter_subtree_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack += [(child, key) for child in node.children.values() if child]
