"""A compressed radix trie over byte strings."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Generic, TypeVar

Value = TypeVar("Value")


@dataclass(slots=True)
class _Node(Generic[Value]):
    """A trie node with its incoming edge label, a value if terminal, and children keyed by their label's first byte."""

    label: bytes
    value: Value | None = None
    children: dict[int, _Node[Value]] = field(default_factory=dict)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


class PatriciaTrie(Generic[Value]):
    """A map from byte strings to values that stores each shared prefix once and compares every byte of a key."""

    def __init__(self) -> None:
        self._root: _Node[Value] = _Node(b"")

    def setdefault(self, key: bytes, value: Value) -> Value:
        """Return the value stored for `key`, inserting `value` first if the key is absent."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = _Node(
                    child.label[:prefix_length],
                    children={child.label[prefix_length]: child},
                )
                child.label = child.label[prefix_length:]
                child = split_node
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
        return node.value
