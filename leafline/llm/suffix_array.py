"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

Phase 1 sorts suffixes into groups that start with the same Lyndon word. It initially groups by first
byte and processes the groups in descending order. The current group is final: each member points to its
previous smaller suffix (its parent), whose Lyndon prefix is therefore extended by the member's, and which
is promoted to a new group of suffixes with that prefix. Phase 2 processes the groups in ascending order
and sorts each by the suffixes that follow the Lyndon word, whose ranks are already known.

Each suffix joins one group per child it gains, so there are fewer than two list entries per byte.
Many independent texts are sorted in lockstep: each step processes the next group of every text, which
keeps the NumPy operations vectorized over long arrays even though most groups are tiny.
"""

from __future__ import annotations

import numpy as np

from leafline.llm.batches import lengths_to_offsets, ranges, find_runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays, as positions in ``data``, of concatenated texts with the given lengths."""
    # A terminator smaller than any byte precedes the first text and follows every text.
    terminators = lengths_to_offsets(lengths + 1)
    is_byte = np.ones(terminators[-1] + 1, bool)
    is_byte[terminators] = False
    symbols = (np.arange(len(terminators)) * 257).repeat(np.append(1, lengths + 1))
    symbols[is_byte] += data.astype(np.int16) + 1
    groups = _SuffixGroups(symbols)
    del symbols

    steps = _process_groups_descending(
        groups, highest=terminators[1:], lowest=terminators[:-1] + 2
    )
    ranks = groups.of
    del groups
    for members, run_lengths, next_suffixes in reversed(steps):
        # More repetitions of a Lyndon word sort later, because the suffix after the repetitions is smaller.
        group_starts = ranks[members].astype(np.int64)
        indices = np.arange(len(members))
        remaining_repeats = run_lengths.cumsum().repeat(run_lengths) - indices
        order = (
            (group_starts + remaining_repeats) << 32
            | ranks[next_suffixes].repeat(run_lengths)
        ).argsort()
        starts, sizes = find_runs(group_starts)
        ranks[members[order]] = group_starts + indices - starts.repeat(sizes)

    positions = np.full(len(ranks), -1, np.int32)
    positions[ranks[is_byte]] = np.arange(len(data), dtype=np.int32)
    return positions[positions >= 0]


def _process_groups_descending(
    groups: _SuffixGroups, highest: np.ndarray, lowest: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Process each text's groups from its ``highest`` rank down to its ``lowest``.

    Returns one tuple per step: the members in text order, the lengths of their sibling runs, and the
    suffix following each run.
    """
    # Unprocessed suffixes form a doubly linked list, so the previous smaller suffix is a single lookup.
    prev_links = np.arange(-1, len(groups.of) - 1, dtype=np.int32)
    next_links = prev_links + 2
    steps = []
    while (is_active := highest >= lowest).any():
        group_starts = groups.ending_at[highest[is_active]]
        lowest = lowest[is_active]
        members = groups.members(group_starts)
        predecessors = prev_links[members]
        boundaries = np.ones(len(members) + 1, bool)
        boundaries[1:-1] = predecessors[1:] != members[:-1]
        boundaries = boundaries.nonzero()[0]
        parents = predecessors[boundaries[:-1]]
        next_suffixes = next_links[members[boundaries[1:] - 1]]
        next_links[parents], prev_links[next_suffixes] = next_suffixes, parents
        run_lengths = (boundaries[1:] - boundaries[:-1]).astype(np.int32)
        groups.promote(parents, run_lengths)
        steps.append((members, run_lengths, next_suffixes))
        highest = group_starts - 1
    return steps


class _SuffixGroups:
    """Groups of suffixes that occupy contiguous ranges of the suffix array. A group's id is its first rank."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        self.of, self.ending_at, self._stop, self._list_start, self._list_length = (
            np.empty(count, np.int32) for _ in range(5)
        )
        # Lazy deletion: a promoted suffix stays in its old group's list and is skipped on read.
        self._lists = np.empty(2 * count, np.int32)
        self._listed = 0
        symbols <<= 32
        symbols |= np.arange(count)
        symbols.sort()
        starts, sizes = find_runs(symbols >> 32)
        self._found(symbols.astype(np.int32), starts, sizes, starts)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        lengths = self._list_length[group_ids]
        candidates = self._lists[ranges(self._list_start[group_ids], lengths)]
        return candidates[self.of[candidates] == group_ids.repeat(lengths)]

    def promote(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move parents to the top of their groups, creating one new group per distinct child count."""
        keys = self.of[parents].astype(np.int64) << 32 | child_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = find_runs(keys)
        source_groups = keys[starts] >> 32
        source_starts, splits_per_source = find_runs(source_groups)
        source_groups = source_groups[source_starts]
        stops = self._stop[source_groups] - np.add.reduceat(sizes, source_starts)
        self._stop[source_groups] = stops
        is_nonempty = stops > source_groups
        self.ending_at[stops[is_nonempty] - 1] = source_groups[is_nonempty]
        self._found(
            parents[order],
            starts,
            sizes,
            starts + (stops - starts[source_starts]).repeat(splits_per_source),
        )

    def _found(
        self,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        group_ids: np.ndarray,
    ) -> None:
        self.of[suffixes] = group_ids.repeat(sizes)
        self._stop[group_ids] = stops = group_ids + sizes
        self.ending_at[stops - 1] = group_ids
        self._list_start[group_ids], self._list_length[group_ids] = (
            starts + self._listed,
            sizes,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)
