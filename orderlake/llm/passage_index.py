"""Approximate matching of passages, or long enough substrings of them, within an edit budget.

Based on Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All e-Matches over a
Given Length" (2006). An edit affects at most q of the m - q + 1 q-grams in m characters, so a match
with k edits shares at least m - q + 1 - k * q of them, all within k + 1 adjacent diagonals. A match
of twice the minimum length has a half that also matches, which bounds the m and k to consider.
Diagonals are partitioned into strips wider than k, and each pair of adjacent strips forms a band,
so one band contains all hits of such a match. In bands with enough hits, each run of hits is a seed
that is extended in both directions by banded alignment, with free ends in the text and in the
passage. The filter has no false negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_ids,
    find_run_offsets,
)
from orderlake.llm.words import to_code_points

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MOST_BUCKET_BITS = 22
_HITS_AT_ONCE = 1 << 20
_RUNS_AT_ONCE = 4096


class Matches(NamedTuple):
    """Parallel arrays of each match's passage ID, text span and edit count."""

    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class PassageIndex(NamedTuple):
    """Passages stored as a ragged array of code points, with a hash table of their q-grams.

    For each passage, a match covers at least ``shortest`` characters, shares at least ``needed``
    q-grams, and has at most ``budgets`` edits.
    """

    q: int
    error_rate: float
    codes: np.ndarray
    bounds: np.ndarray
    shortest: np.ndarray
    needed: np.ndarray
    budgets: np.ndarray
    occupied: np.ndarray
    buckets: np.ndarray
    gram_hashes: np.ndarray
    gram_passages: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        passages: list[str],
        q: int,
        error_rate: float,
        min_match_chars: int | None = None,
    ) -> "PassageIndex":
        """Build an index from passages of at least q characters.

        Any substring of at least ``min_match_chars`` can match. Shorter passages must match in
        full, as must all passages if no minimum is given.
        """
        sizes = np.array([len(passage) for passage in passages])
        codes = to_code_points("".join(passages))
        offsets = sizes_to_offsets(sizes)
        min_lengths = np.minimum(sizes, min_match_chars or sizes)
        max_lengths = np.minimum(sizes, 2 * min_lengths - 1)
        lengths = np.arange(max_lengths.max() + 1)
        shared_qgrams = (
            lengths - q + 1 - _compute_edit_budgets(lengths, q, error_rate) * q
        )
        min_hits = np.array(
            [
                shared_qgrams[low : high + 1].min()
                for low, high in zip(min_lengths, max_lengths)
            ]
        )
        limits = (
            min_lengths,
            min_hits,
            _compute_edit_budgets(max_lengths, q, error_rate),
        )
        passage_ids = offsets_to_row_ids(sizes_to_offsets(sizes - q + 1))
        code_positions = concat_ranges(offsets[:-1], sizes - q + 1)
        bits = min(len(code_positions).bit_length() + 4, _MOST_BUCKET_BITS)
        hashes = _hash_qgrams(codes, q)[code_positions]
        order = np.argsort(hashes)
        bucket_sizes = np.bincount(hashes >> 32 - bits, minlength=1 << bits)
        entries = (
            arr[order].astype(np.int32)
            for arr in (passage_ids, code_positions - offsets[passage_ids])
        )
        table = (
            bucket_sizes > 0,
            sizes_to_offsets(bucket_sizes).astype(np.int32),
            hashes[order],
        )
        return cls(q, error_rate, codes, offsets, *limits, *table, *entries)

    @property
    def strip(self) -> int:
        """The number of diagonals in a strip."""
        return int(self.budgets.max()) + 1

    def search(self, text: np.ndarray) -> Matches:
        """Return the best match, if any, around each seed. Matches may overlap."""
        matches = [np.empty((4, 0), np.int64)]
        for positions, entries in self.bands(text):
            seeds = self._runs(text, positions, entries)
            for start in range(0, seeds.shape[1], _RUNS_AT_ONCE):
                matches.append(
                    self._align(text, *seeds[:, start : start + _RUNS_AT_ONCE])
                )
        return Matches(*np.concatenate(matches, axis=1))

    def bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and index entries of hits in bands that satisfy the q-gram lemma."""
        strip_width = self.strip
        diagonal_offset = int(np.diff(self.bounds).max())
        for positions, entries in self._hits(
            text, 2 * int(self.shortest.max()) + strip_width
        ):
            strip_ids = (
                positions + diagonal_offset - self.gram_offsets[entries]
            ) // strip_width
            keys = self.gram_passages[entries].astype(np.int64) << 32 | strip_ids
            order = np.argsort(keys)
            offsets = find_run_offsets(keys[order])
            keys = keys[order[offsets[:-1]]]
            hit_counts = np.diff(offsets)
            is_adjacent = np.diff(keys) == 1
            is_candidate = (
                hit_counts + np.append(hit_counts[1:] * is_adjacent, 0)
                >= self.needed[keys >> 32]
            )
            is_candidate[1:] |= is_candidate[:-1] & is_adjacent
            candidate_hits = order[
                concat_ranges(offsets[:-1][is_candidate], hit_counts[is_candidate])
            ]
            yield positions[candidate_hits], entries[candidate_hits]

    def _hits(
        self, text: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and matching index entries in batches that overlap by ``reach``."""
        hashes = _hash_qgrams(text, self.q)
        bucket_ids = hashes >> 33 - len(self.occupied).bit_length()
        positions = np.flatnonzero(self.occupied.take(bucket_ids))
        bucket_starts = self.buckets.take(bucket_ids[positions])
        counts = self.buckets.take(bucket_ids[positions] + 1) - bucket_starts
        offsets, start = sizes_to_offsets(counts), 0
        while start < len(positions):
            stop = min(
                np.searchsorted(offsets, offsets[start] + _HITS_AT_ONCE), len(positions)
            )
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + reach)
            )
            probes = np.repeat(positions[batch], counts[batch])
            entries = concat_ranges(bucket_starts[batch], counts[batch])
            hash_matches = np.flatnonzero(
                hashes.take(probes) == self.gram_hashes.take(entries)
            )
            yield probes[hash_matches], entries[hash_matches]
            start = stop

    def _runs(
        self, text: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Merge hits into exact-match seeds: (passage ID, ``codes`` start, text start, length)."""
        passage_ids = self.gram_passages[entries]
        code_positions = self.bounds[passage_ids] + self.gram_offsets[entries]
        char_matches = [
            text[positions + i] == self.codes[code_positions + i] for i in range(self.q)
        ]
        order = np.lexsort((code_positions, positions - code_positions))
        hits = np.stack([passage_ids, code_positions, positions])[
            :, order[np.all(char_matches, axis=0)[order]]
        ]
        run_starts = np.flatnonzero((np.diff(hits[1:], prepend=-2) != 1).any(axis=0))
        return np.vstack(
            [
                hits[:, run_starts],
                np.diff(run_starts, append=hits.shape[1]) + self.q - 1,
            ]
        )

    def _align(
        self,
        text: np.ndarray,
        passage_ids: np.ndarray,
        places: np.ndarray,
        text_starts: np.ndarray,
        seed_lengths: np.ndarray,
    ) -> np.ndarray:
        """Extend each seed to the match with the fewest edits, preferring the longest on ties."""
        text_ends = text_starts + seed_lengths
        code_ends = places + seed_lengths
        min_lengths = self.shortest[passage_ids]
        available_chars = (
            places - self.bounds[passage_ids],
            self.bounds[passage_ids + 1] - code_ends,
        )
        max_left, max_right = np.minimum(available_chars, 2 * min_lengths)
        left, text_left = self._extend(text, text_starts - 1, places - 1, max_left, -1)
        right, text_right = self._extend(text, text_ends, code_ends, max_right, 1)

        matches = []
        unmatched = np.ones(len(passage_ids), bool)
        for edits in range(len(left)):
            extension_by_split = left[: edits + 1] + right[edits::-1]
            lengths = extension_by_split.max(axis=0) + seed_lengths
            is_valid = (lengths >= min_lengths) & (
                edits <= _compute_edit_budgets(lengths, self.q, self.error_rate)
            )
            seed_ids = np.flatnonzero(is_valid & unmatched)
            unmatched[seed_ids], left_edits = False, extension_by_split[
                :, seed_ids
            ].argmax(axis=0)
            match_starts = text_starts[seed_ids] - text_left[left_edits, seed_ids]
            match_ends = text_ends[seed_ids] + text_right[edits - left_edits, seed_ids]
            matches.append(
                np.stack(
                    [
                        passage_ids[seed_ids],
                        match_starts,
                        match_ends,
                        np.full_like(seed_ids, edits),
                    ]
                )
            )
        return np.concatenate(matches, axis=1)

    def _extend(
        self,
        text: np.ndarray,
        text_starts: np.ndarray,
        places: np.ndarray,
        max_chars: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Return how many passage and text characters can be aligned for each edit count.

        All alignments advance together from ``places`` in ``codes``, one passage character at a
        time, up to ``max_chars``. Each cell holds the minimum edit count on its diagonal.
        Alignments that exceed the maximum edit budget are pruned.
        """
        max_edits = self.strip - 1
        active = np.flatnonzero(max_chars)
        row = 0
        aligned_lengths = np.zeros((2, max_edits + 1, len(max_chars)), np.int64)
        cost_dtype = np.min_scalar_type(-8 * self.strip**2)
        band_offsets = np.arange(-max_edits, max_edits + 1, dtype=cost_dtype)[:, None]
        costs = np.repeat(
            np.where(band_offsets < 0, max_edits + 1, band_offsets), len(active), axis=1
        )
        while len(active):
            text_chars = text.take(
                text_starts[active] + (row + band_offsets) * step, mode="clip"
            )
            next_costs = costs + (text_chars != self.codes[places[active] + row * step])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in (1 << power for power in range(max_edits.bit_length())):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            row += 1
            best = (next_costs * len(band_offsets) + (band_offsets + max_edits)).min(
                axis=0
            )
            edits, diagonals = np.divmod(best, len(band_offsets))
            in_budget = edits <= max_edits
            aligned_lengths[0, edits[in_budget], active[in_budget]] = row
            aligned_lengths[1, edits[in_budget], active[in_budget]] = (
                row + diagonals[in_budget] - max_edits
            )
            can_extend = in_budget & (max_chars[active] > row)
            active = active[can_extend]
            costs = next_costs.compress(can_extend, axis=1)
        return aligned_lengths


def _compute_edit_budgets(lengths: np.ndarray, q: int, error_rate: float) -> np.ndarray:
    """Return the edits allowed per match length, capped so at least one q-gram stays intact."""
    return np.minimum((lengths * error_rate).astype(np.int64), lengths // q - 1)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram. Collisions only add candidate hits and never cause false negatives."""
    count = max(len(codes) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes
