"""Parse and apply the normalization rules in a SentencePiece model's precompiled character map.

The tokenizers library can also load this format, but it matches whole graphemes, so it drops a combining
mark that follows a character with a rule. SentencePiece applies the longest matching rule at each position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


class CharacterMap:
    """Applies the rules in ``charsmap`` from left to right. ``protected`` strings are added as identity rules."""

    def __init__(self, charsmap: bytes, protected: Iterable[str] = ()) -> None:
        self._rules = dict(_rules(charsmap)) | {text: text for text in protected}
        self._longest = max(map(len, self._rules), default=1)
        self._singles = {
            ord(source): target
            for source, target in self._rules.items()
            if len(source) == 1
        }
        # A match can only extend over continuation characters, so only these clusters need a longest-match search.
        continuation_chars = re.escape(
            "".join({char for source in self._rules for char in source[1:]})
        )
        self._clusters = (
            re.compile(f"(.[{continuation_chars}]+)", re.DOTALL)
            if continuation_chars
            else None
        )

    def apply(self, text: str) -> str:
        parts = self._clusters.split(text) if self._clusters else [text]
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = ["".join(self._by_longest_rules(part)) for part in parts[1::2]]
        return "".join(parts)

    def _by_longest_rules(self, cluster: str) -> Iterator[str]:
        pos = 0
        while pos < len(cluster):
            source = cluster[pos : pos + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            pos += len(source)


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the source and target of each rule.

    The layout is a 4-byte trie size, a double-array trie over the source bytes, and the null-terminated
    targets. A node's child for a byte is at index ``base ^ byte``. If the node has a target, the target's
    offset is stored at index ``base``.
    """
    trie_bytes = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, offset=4).tolist()
    targets = charsmap[4 + trie_bytes :]
    leaf_bit = 1 << 31
    has_leaf_bit = 1 << 8
    extension_bit = 1 << 9
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & leaf_bit and (byte := unit & 0xFF):
            children[index ^ byte].append(byte)

    stack = [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        base = index ^ (unit >> 10 << (8 if unit & extension_bit else 0))
        if unit & has_leaf_bit:
            start = units[base] ^ leaf_bit
            yield source.decode(), targets[start : targets.index(0, start)].decode()
        stack += [(base ^ byte, source + bytes([byte])) for byte in children[base]]
