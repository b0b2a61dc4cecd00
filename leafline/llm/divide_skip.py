"""T-occurrence search over inverted lists (Li, Lu and Lu, ICDE 2008), and a Jaccard self-join built on it."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from leafline.llm.batches import find_runs

# Cost of a binary search probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to a sorted posting list of set ids. ``tokens`` holds the concatenated sets."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._offsets = offsets
        order = tokens.argsort(kind="stable")
        starts, lengths = find_runs(tokens[order])
        postings = np.arange(len(self.sizes)).repeat(self.sizes)[order]
        # Prefix each posting with its list's start offset, so one sorted array supports binary search in every list.
        self._keys = starts.repeat(lengths) << 32 | postings
        self._entries = memoryview(postings)
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self.shared = np.bincount(
            postings[(lengths > 1).repeat(lengths)], minlength=len(self.sizes)
        )

    def search(
        self, query: int, min_overlap: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """DivideSkip: yield ``(set_id, overlap)`` for candidates before ``query`` with at least ``min_overlap``.

        The longest posting lists are excluded from the merge. A match must still appear in enough of the
        short lists, so those are merged and only their matches are probed in the long lists. ``candidates``
        must be sorted in ascending order, and the caller may shrink it in place between results.
        """
        stops = self._places[self._offsets[query] : self._offsets[query + 1]]
        list_prefixes = self._keys[stops] - query
        starts = self._keys.searchsorted(list_prefixes + candidates[0])
        by_length = (starts - stops).argsort()[: np.count_nonzero(starts < stops)]
        if len(by_length) < min_overlap:
            return
        max_length = int(stops[by_length[0]] - starts[by_length[0]])
        num_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(max_length) + 1)),
            min_overlap - 1,
        )
        long_prefixes = np.sort(list_prefixes[by_length[:num_long]])
        short_lists = by_length[num_long:]
        matches = _merge_skip(
            self._entries,
            starts[short_lists].tolist(),
            stops[short_lists].tolist(),
            min_overlap - num_long,
            candidates,
        )
        for set_id, count in matches:
            probes = long_prefixes + set_id
            overlap = count + np.count_nonzero(
                self._keys[self._keys.searchsorted(probes)] == probes
            )
            if overlap >= min_overlap:
                yield set_id, overlap


def _merge_skip(
    postings: Sequence[int],
    starts: list[int],
    stops: list[int],
    min_count: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """MergeSkip: yield ``(set_id, count)`` for candidates that appear in at least ``min_count`` posting lists."""
    heap = sorted((postings[start], start, stop) for start, stop in zip(starts, stops))
    while len(heap) >= min_count and (
        candidate_idx := bisect_left(candidates, top := heap[0][0])
    ) < len(candidates):
        popped = []
        while heap and heap[0][0] <= max(top, candidates[candidate_idx] - 1):
            popped.append(heapq.heappop(heap))
        if top < candidates[candidate_idx]:
            target = candidates[candidate_idx]
        elif len(popped) >= min_count:
            yield top, len(popped)
            target = top + 1
        else:
            # No id below the min_count-th smallest list head can appear in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, stop in popped:
            if (pos := bisect_left(postings, target, pos, stop)) < stop:
                heapq.heappush(heap, (postings[pos], pos, stop))


def find_similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(earlier, later, overlap)`` for sets with different ``labels`` that meet the Jaccard ``threshold``.

    With ``spanning``, each match merges the two labels in place, so only the edges of a spanning forest are sought.
    """
    index = InvertedIndex(tokens, offsets)
    numerator, denominator = threshold.as_integer_ratio()
    for query in range(1, len(labels)):
        min_overlaps = -(
            -numerator
            * (index.sizes[:query] + index.sizes[query])
            // (numerator + denominator)
        )
        feasible_ids = (
            min_overlaps <= np.minimum(index.shared[:query], index.shared[query])
        ).nonzero()[0]
        if candidates := feasible_ids[labels[feasible_ids] != labels[query]].tolist():
            for candidate, overlap in index.search(
                query, int(min_overlaps[candidates].min()), candidates
            ):
                if overlap >= min_overlaps[candidate]:
                    yield candidate, query, overlap
                    if spanning:
                        labels[labels == labels[query]] = labels[candidate]
                        candidates[:] = feasible_ids[
                            labels[feasible_ids] != labels[query]
                        ].tolist()
