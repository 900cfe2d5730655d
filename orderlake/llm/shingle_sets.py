"""Convert texts to shingle sets and compute signatures that route similar sets to the same task.

Each set's shingles are hash-partitioned into groups. If two sets differ in d shingles, at most d of
their groups differ. Under a common group ordering, they therefore share s + 1 of their first
d + s + 1 groups. A signature is the hash of such a group, and s is the number of spare signatures.
The largest groups come first because they are the least likely to match by chance.

The number of groups is 2 ** level, where the level depends on the set size. Each set also emits
signatures at the levels of all smaller sets that it could be similar to.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from orderlake.llm.arrays import (
    sizes_to_offsets,
    hash_pairs,
    concat_ranges,
    offsets_to_row_ids,
    find_run_offsets,
)
from orderlake.llm.words import Words, to_utf8_bytes

_LEVEL_BITS = 5
_GROUPS_PER_SPARE = 16
_GROUPS_PER_DIFFERENCE = 4 / 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have a Jaccard similarity >= ``percent``.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle. A null text or one
    without words has an empty set and matches nothing. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is 1 to 100 percent."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = (
            Words.of(to_utf8_bytes(texts)).lower_ascii().shingles(self.shingle_words)
        )
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        )
        return [row[find_run_offsets(row)[:-1]] for row in sorted_hashes]

    def signatures(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute the signatures of each set. The low bits of a signature encode its level."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        min_levels = self._level(-(-sizes * self.percent // 100))
        level_counts = np.where(sizes > 0, self._level(sizes) - min_levels + 1, 0)
        set_ids = offsets_to_row_ids(sizes_to_offsets(level_counts))
        levels = concat_ranges(min_levels, level_counts)

        group_offsets = sizes_to_offsets(2**levels)
        shingle_counts = sizes[set_ids]
        shingles = np.concatenate(shingle_sets)[
            concat_ranges(sizes_to_offsets(sizes)[set_ids], shingle_counts)
        ]
        top_bits = (shingles >> 32).astype(np.int64) >> np.repeat(
            32 - levels, shingle_counts
        )
        group_sizes = np.bincount(
            np.repeat(group_offsets[:-1], shingle_counts) + top_bits,
            minlength=group_offsets[-1],
        )
        # The shingles are sorted, so each group is contiguous.
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        set_level_ids = offsets_to_row_ids(group_offsets)
        group_ids = concat_ranges(np.zeros_like(levels), 2**levels)
        hashes = hash_pairs(
            np.diff(prefix_sums[sizes_to_offsets(group_sizes)]), group_ids
        ).view(np.int64)

        largest_first = np.argsort(
            set_level_ids << 32 | ~group_sizes & 0xFFFFFFFF, kind="stable"
        )
        signature_counts = (
            self._most_differences(shingle_counts) + 2**levels // _GROUPS_PER_SPARE + 1
        )
        selected_groups = largest_first[
            concat_ranges(group_offsets[:-1], signature_counts)
        ]
        signatures = hashes[selected_groups] << _LEVEL_BITS | np.repeat(
            levels, signature_counts
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(signature_counts)[sizes_to_offsets(level_counts)],
            signatures,
        )

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _level(self, sizes: np.ndarray) -> np.ndarray:
        min_groups = (self._most_differences(sizes) + 1) * _GROUPS_PER_DIFFERENCE
        return np.ceil(np.log2(min_groups)).astype(np.int64)


def get_signature_level(signature: Column) -> Column:
    """Extract the level from a signature's low bits."""
    return signature.bitwiseAND(2**_LEVEL_BITS - 1)


def count_spare_signatures(level: Column) -> Column:
    """Return how many shared signatures a set can drop at this level without missing a link."""
    return floor(F.pow(2, level) / _GROUPS_PER_SPARE)
