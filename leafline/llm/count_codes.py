"""Binary codecs for the counts of hashed keys: an exact table and a log-frequency Bloom filter.

Both encode a count as a *code* that increases with the count and is 0 for unseen keys. Both split a
shard's keys into a size-limited *head*, which holds exactly the keys whose code is at least a *cutoff*, and a
*tail* with the rest. A cutoff of 1 means that there is no tail. The heads of all shards can be
concatenated and queried as a single array.
"""

from __future__ import annotations

import math

import numpy as np

from leafline.llm.batches import mix64

_WORD_BYTES = 8
# Each entry sets three pairs of bits in its word. Twelve hash bits select each pair.
_PAIRS, _PAIR_CHOICE = 3, 12
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
)
# Small enough that all the probe arrays for a batch fit in a core's CPU cache.
_PROBE_BATCH_SIZE = 1 << 15


class ExactCounts:
    """Stores full 64-bit keys in ascending order, each followed by its count. The code is the count itself."""

    key_type, code_type = np.uint64, np.int64
    bytes_per_key = 2 * _WORD_BYTES

    def split(
        self, keys: np.ndarray, counts: np.ndarray, head_bytes: int
    ) -> tuple[bytes, int, bytes]:
        """Return the head, cutoff and tail for a shard. ``keys`` must be sorted in ascending order."""
        capacity = head_bytes // self.bytes_per_key
        cutoff = int(np.sort(counts)[-capacity - 1]) + 1 if len(keys) > capacity else 1
        entries = np.stack([keys, counts.astype(np.uint64)], axis=1)
        return (
            entries[counts >= cutoff].tobytes(),
            cutoff,
            entries[counts < cutoff].tobytes(),
        )

    def in_tail(self, tail: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys, counts = tail.reshape(-1, 2).T
        if not len(stored_keys):
            return np.zeros(len(keys), self.code_type)
        indices = stored_keys.searchsorted(keys).clip(max=len(stored_keys) - 1)
        return np.where(stored_keys[indices] == keys, counts[indices], 0).astype(
            self.code_type
        )

    def in_heads(
        self,
        heads: np.ndarray,
        cutoffs: np.ndarray,
        shards: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        return self.in_tail(heads, keys)

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        return codes


class LogFrequencyFilter:
    """Stores quantized counts in a Bloom filter, without the keys (Talbot and Osborne, EMNLP 2007).

    A count's code is its level, ``1 + floor(log(count, base))``. A key is inserted once for each level up to
    its own, and a lookup probes successive levels until the first miss. Lookups can therefore overestimate a
    level but never underestimate it. At 16 bits per entry, the false positive rate is about 1 in 250 probes.
    All bits of an entry are in one 64-bit word, so each probe is a single memory read.
    """

    key_type, code_type = np.uint32, np.uint8

    def __init__(self, base: float = 2.0, bits_per_entry: int = 16) -> None:
        if base < 1.2 or bits_per_entry < 8:
            raise ValueError(
                "The base must be at least 1.2, and an entry needs at least 8 bits"
            )
        self.bytes_per_key = bits_per_entry / 8
        self._lowest = np.unique(
            np.ceil(base ** np.arange(math.ceil(math.log(2**63, base)) + 1.0))
        )
        self._middles = np.append(0, (self._lowest[:-1] + self._lowest[1:] - 1) / 2)

    def codes_of(self, counts: np.ndarray) -> np.ndarray:
        return self._lowest.searchsorted(counts, "right").astype(self.code_type)

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        """Decode each level to the midpoint of its count range."""
        return self._middles[codes]

    def split(
        self, keys: np.ndarray, counts: np.ndarray, head_bytes: int
    ) -> tuple[bytes, int, bytes]:
        """Return the head, cutoff and tail for a shard.

        The head starts one level below its cutoff, so it takes two false positives to report a rare key as frequent.
        """
        levels = self.codes_of(counts)
        head_words = max(head_bytes // _WORD_BYTES, 1)
        keys_per_level = np.bincount(levels)
        capacity = head_words * _WORD_BYTES / self.bytes_per_key
        cutoff = 1
        while (
            keys_per_level[cutoff:]
            @ (np.arange(cutoff, len(keys_per_level)) - _num_skipped_levels(cutoff))
            > capacity
        ):
            cutoff += 1
        is_rare = levels < cutoff
        head = _build_bloom_filter(
            keys[~is_rare],
            levels[~is_rare] - int(_num_skipped_levels(cutoff)),
            head_words,
        )
        tail_words = (
            math.ceil(levels[is_rare].sum() * self.bytes_per_key / _WORD_BYTES) + 1
        )
        return (
            head.tobytes(),
            cutoff,
            _build_bloom_filter(keys[is_rare], levels[is_rare], tail_words).tobytes(),
        )

    def in_tail(self, tail: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return self._probed(tail[None], np.broadcast_to(0, len(keys)), keys)

    def in_heads(
        self,
        heads: np.ndarray,
        cutoffs: np.ndarray,
        shards: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        levels = (
            self._probed(heads.reshape(len(cutoffs), -1), shards, keys)
            + _num_skipped_levels(cutoffs)[shards]
        )
        return np.where(
            levels >= cutoffs[shards], levels.clip(max=len(self._middles) - 1), 0
        ).astype(self.code_type)

    def _probed(
        self, filters: np.ndarray, filter_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Count the consecutive levels that each key matches in the filter selected by ``filter_ids``."""
        levels = np.zeros(len(keys), self.code_type)
        num_words = filters.shape[1]
        for start in range(0, len(keys), _PROBE_BATCH_SIZE):
            pending = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(keys)))
            level = 1
            while len(pending) and level < len(self._middles):
                words, masks = _entries(keys[pending], level, num_words)
                pending = pending.compress(
                    filters.take(filter_ids[pending] * num_words + words) & masks
                    == masks
                )
                levels[pending], level = level, level + 1
        return levels


CountCodec = ExactCounts | LogFrequencyFilter


def _num_skipped_levels(cutoff: np.ndarray | int) -> np.ndarray | int:
    """Return how many of the lowest levels are omitted from a head with this cutoff."""
    return np.maximum(cutoff - 2, 0)


def _build_bloom_filter(
    keys: np.ndarray, levels: np.ndarray, num_words: int
) -> np.ndarray:
    bits = np.zeros(num_words, np.uint64)
    for start in range(0, len(keys), _PROBE_BATCH_SIZE):
        batch_keys, batch_levels = (
            values[start : start + _PROBE_BATCH_SIZE] for values in (keys, levels)
        )
        for level in range(1, int(batch_levels.max()) + 1):
            _set_bits(bits, *_entries(batch_keys, level, num_words))
            remaining = (batch_levels > level).nonzero()[0]
            batch_keys = batch_keys[remaining]
            batch_levels = batch_levels[remaining]
    return bits


def _set_bits(bits: np.ndarray, words: np.ndarray, masks: np.ndarray) -> None:
    """OR the masks into ``bits``. NumPy keeps only the last write to a repeated index, so lost writes are retried."""
    while len(words):
        bits[words] = bits.take(words) | masks
        lost_writes = (bits.take(words) & masks != masks).nonzero()[0]
        words = words[lost_writes]
        masks = masks[lost_writes]


def _entries(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at ``level`` in a filter of ``num_words`` words."""
    hashes = mix64(keys.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_PAIRS):
        masks |= _TWO_BIT_MASKS.take(hashes.view(np.int64) & len(_TWO_BIT_MASKS) - 1)
        hashes >>= _PAIR_CHOICE
    hashes *= np.uint64(num_words)
    hashes >>= 64 - _PAIRS * _PAIR_CHOICE
    return hashes.view(np.int64), masks
