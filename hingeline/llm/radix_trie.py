"""A Patricia trie of byte strings that can spill completed subtrees to limit memory use."""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python memory overhead of a node and its terminal, excluding the label.
NODE_BYTES = 512


@dataclass
class Terminal:
    """Per-key state: the minimum id, the occurrence count, and the entries awaiting both."""

    smallest: int | None = None
    count: int = 0
    waiting: list = field(default_factory=list)


@dataclass
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    terminal: Terminal | None = None


class RadixTrie:
    """A path-compressed trie that stores full keys, so only equal keys share a terminal."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.n_bytes = 0

    def insert(self, key: bytes, identifier: int | None, count: int = 1) -> Terminal:
        """Add ``count`` occurrences of ``key``. A None identifier does not affect the minimum."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self.n_bytes += NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                common_prefix = os.path.commonprefix([child.label, key[depth:]])
                child.label = child.label[len(common_prefix) :]
                child = _Node(common_prefix, {child.label[0]: child})
                self.n_bytes += NODE_BYTES
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        terminal = node.terminal = node.terminal or Terminal()
        terminal.count += count
        if identifier is not None and (
            terminal.smallest is None or identifier < terminal.smallest
        ):
            terminal.smallest = identifier
        return terminal

    def spill(self, active_prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
        """Evict subtrees no key starting with ``active_prefix`` can reach, yielding their entries."""
        node, path = self._root, b""
        while node and len(path) < len(active_prefix):
            remaining = active_prefix[len(path) :]
            for byte, child in list(node.children.items()):
                if not remaining.startswith(child.label[: len(remaining)]):
                    yield from self._release(path, node.children.pop(byte))
            if node := node.children.get(remaining[0]):
                path += node.label

    def drain(self) -> Iterator[tuple[bytes, Terminal]]:
        """Remove and yield all remaining entries."""
        root, self._root = self._root, _Node(b"")
        yield from self._release(b"", root)
        self.n_bytes = 0

    def _release(self, path: bytes, subtree: _Node) -> Iterator[tuple[bytes, Terminal]]:
        stack = [(path, subtree)]
        while stack:
            path, node = stack.pop()
            key = path + node.label
            self.n_bytes -= NODE_BYTES + len(node.label)
            if node.terminal:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())
