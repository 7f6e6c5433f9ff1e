"""Prefix tree over sorted, weighted sets for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

# Maximum number of entries in the element-by-probe matrix. Larger inputs are split into batches.
_PROBE_TABLE_ENTRIES = 1 << 22


@dataclass
class _Node:
    """A path-compressed node: a ``run`` of elements, plus pruning bounds for the sets in its subtree."""

    run: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int]
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """Index of sets, each given as element ids in ascending order. Sets with a common prefix share a path.

    Element ``e`` has weight ``weights[e]``. Elements unique to one set may be omitted, so a set's size can exceed the
    total weight of its listed elements.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, weights: np.ndarray
    ):
        self._sizes, self._weights = sizes, weights
        self._roots: list[_Node] = []
        paths = [elements.tolist() for elements in sets]
        set_weights = np.array([weights[elements].sum() for elements in sets])
        non_empty_ids = sorted(
            (index for index, path in enumerate(paths) if path), key=paths.__getitem__
        )
        stack = [(self._roots, non_empty_ids, 0, 0)]
        while stack:
            siblings, set_ids, depth, parent_weight = stack.pop()
            for _, group in groupby(set_ids, key=lambda index: paths[index][depth]):
                subtree = list(group)
                end = _common_prefix_length(sets[subtree[0]], sets[subtree[-1]])
                run = sets[subtree[0]][depth:end]
                prefix_weight = parent_weight + weights[run].sum()
                terminal = [index for index in subtree if len(paths[index]) == end]
                siblings.append(
                    node := _Node(
                        run,
                        sizes[subtree].min(),
                        set_weights[subtree].max() - prefix_weight,
                        terminal,
                    )
                )
                stack.append(
                    (node.children, subtree[len(terminal) :], end, prefix_weight)
                )

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for matches with Jaccard similarity of at least ``threshold``."""
        batch_size = max(1, _PROBE_TABLE_ENTRIES // max(len(self._weights), 1))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for index, matches, overlaps in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield index, matches + start, overlaps

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search depth-first with all probes at once, computing the overlap of each shared prefix only once.

        A probe is pruned from a subtree when the upper bound on its overlap cannot meet the threshold. The bound is
        the current overlap plus the smaller of the probe's and the subtree's remaining weights.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        probe_weights = np.zeros((len(self._weights), len(probes)), np.int32)
        for probe_idx, elements in enumerate(probes):
            probe_weights[elements, probe_idx] = self._weights[elements]
        remaining = probe_weights.sum(axis=0, dtype=np.int32) - probe_weights.cumsum(
            axis=0, dtype=np.int32
        )

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            overlap = overlap + probe_weights[np.ix_(node.run, candidates)].sum(axis=0)
            max_overlap = overlap + np.minimum(
                remaining[node.run[-1], candidates], node.most_remaining
            )
            can_match = meets_threshold(
                max_overlap, sizes[candidates] + node.least_size
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            for index in node.ending:
                is_match = meets_threshold(
                    overlap, sizes[candidates] + self._sizes[index]
                )
                if is_match.any():
                    yield index, candidates[is_match], overlap[is_match]
            stack.extend((child, candidates, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
