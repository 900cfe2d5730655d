"""An R-tree over count vectors, for the Jaccard self-join of the sets within one task.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). Tokens are hashed into buckets, and each set becomes a vector of bucket counts.
Within a bucket, two sets share at most the smaller of their counts, so the sum of element-wise
minima is an upper bound on their overlap. Using the upper corner of a node's bounding box gives a
bound for all sets under that node.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
)

FANOUT = 16

# Fewer tokens per bucket give a tighter overlap bound.
_TOKENS_PER_GROUP = 1
_MAX_GROUPS = 4096


class _Level(NamedTuple):
    """Upper bounding box corner and min/max set size for each node in one tree level."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree in which node i has up to ``FANOUT`` children, starting at ``i * FANOUT``."""

    def __init__(self, vectors: np.ndarray) -> None:
        sizes = vectors.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(vectors, sizes, np.arange(len(vectors)))
        self._levels = [
            _Level(vectors[self._order], sizes[self._order], sizes[self._order])
        ]
        while len((child_level := self._levels[-1]).corners) > FANOUT:
            starts = np.arange(0, len(child_level.corners), FANOUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), child_level)
            self._levels.append(
                _Level(
                    *(ufunc.reduceat(values, starts) for ufunc, values in reductions)
                )
            )

    def search(
        self, query: np.ndarray, threshold_pct: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return indices of eligible vectors whose Jaccard upper bound meets the threshold."""
        size = int(query.sum())

        def prune_nodes(level: _Level, nodes: np.ndarray) -> np.ndarray:
            minima_sums = np.minimum(level.corners[nodes], query).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(minima_sums, level.largest[nodes])
            return nodes[
                _meets_jaccard_threshold(
                    max_overlap, size + level.smallest[nodes], threshold_pct
                )
            ]

        nodes = np.arange(len(self._levels[-1].corners))
        for level, child_level in zip(self._levels[:0:-1], self._levels[-2::-1]):
            children = prune_nodes(level, nodes)[:, None] * FANOUT + np.arange(FANOUT)
            nodes = children[children < len(child_level.corners)]
        return self._order[
            prune_nodes(self._levels[0], nodes[eligible[self._order[nodes]]])
        ]


def build_count_vectors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a vector of token counts per hash bucket for each set."""
    num_sets = len(offsets) - 1
    num_buckets = int(
        np.clip(len(hashes) // (num_sets * _TOKENS_PER_GROUP), 1, _MAX_GROUPS)
    )
    flat_indices = offsets_to_row_ids(offsets) * num_buckets + (
        hashes % num_buckets
    ).astype(np.int64)
    vectors = np.bincount(flat_indices, minlength=num_sets * num_buckets).reshape(
        num_sets, num_buckets
    )
    return vectors.astype(np.min_scalar_type(vectors.max()))


def find_similar_sets(
    sets: list[np.ndarray],
    threshold_pct: int,
    component_labels: np.ndarray | None = None,
    marks: list[list] | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of sets that meet the Jaccard threshold. All sets must be non-empty.

    With ``component_labels``, only pairs that merge different connected components are yielded. A
    cluster of near-duplicates then costs one search and one check per set rather than per pair.
    With ``marks``, a list of exclusion keys per set, pairs that share a key are skipped.
    """
    for index, matches in _iter_forward_links(
        sets, threshold_pct, component_labels, marks or [[]] * len(sets)
    ):
        yield from ((index, match_index) for match_index in matches.tolist())


def sum_similar_weights(
    sets: list[np.ndarray], threshold_pct: int, weights: np.ndarray, marks: list[list]
) -> np.ndarray:
    """For each set, sum the weights of the similar sets that share none of its ``marks``."""
    totals = np.zeros(len(sets), np.int64)
    for index, matches in _iter_forward_links(sets, threshold_pct, None, marks):
        totals[index] += weights[matches].sum()
        totals[matches] += weights[index]
    return totals


def _iter_forward_links(
    sets: list[np.ndarray],
    threshold_pct: int,
    component_labels: np.ndarray | None,
    marks: list[list],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, matches)``, where ``matches`` holds the indices of later similar sets."""
    hashes = np.concatenate(sets)
    sizes = np.array([len(token_set) for token_set in sets])
    offsets = sizes_to_offsets(sizes)
    indices = np.arange(len(sets))
    vectors = build_count_vectors(hashes, offsets)
    tree = CountTree(vectors)
    labels = indices if component_labels is None else component_labels.copy()
    indices_by_mark = _build_inverted_index(marks)

    for index, tokens in enumerate(sets[:-1]):
        eligible = (indices > index) & (labels != labels[index])
        for mark in marks[index]:
            eligible[indices_by_mark[mark]] = False
        if not eligible.any() or not len(
            candidates := tree.search(vectors[index], threshold_pct, eligible)
        ):
            continue
        candidate_tokens = hashes[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            tokens.take(np.searchsorted(tokens, candidate_tokens), mode="clip")
            == candidate_tokens
        )
        overlap = row_sums(
            is_shared.astype(np.int64), sizes_to_offsets(sizes[candidates])
        )
        matches = candidates[
            _meets_jaccard_threshold(
                overlap, sizes[candidates] + sizes[index], threshold_pct
            )
        ]
        if component_labels is not None:
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            matches, labels[np.isin(labels, matched_labels)] = (
                matches[first_indices],
                labels[index],
            )
        yield index, matches


def _build_inverted_index(marks: list[list]) -> dict:
    """Map each mark to the indices of the sets that have it."""
    indices_by_mark = defaultdict(list)
    for index, set_marks in enumerate(marks):
        for mark in set_marks:
            indices_by_mark[mark].append(index)
    return {mark: np.array(indices) for mark, indices in indices_by_mark.items()}


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size_sums - overlap)


def _packing_order(
    vectors: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Recursively sort along the widest axis (including set size) and split into subtrees."""
    if len(indices) <= FANOUT:
        return indices
    coordinates = np.column_stack([sizes[indices], vectors[indices]])
    sorted_indices = indices[
        np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable")
    ]
    capacity = FANOUT
    while capacity * FANOUT < len(indices):
        capacity *= FANOUT
    subtrees = np.split(sorted_indices, range(capacity, len(indices), capacity))
    return np.concatenate(
        [_packing_order(vectors, sizes, subtree) for subtree in subtrees]
    )
