"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own random
probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
Only a few low bits of each bin are stored, and the estimate is corrected for the resulting random
collisions (Li and König, "b-Bit Minwise Hashing", 2010). No shuffle is required.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from orderlake.llm.arrays import hash_pairs, offsets_to_row_ids
from orderlake.llm.blocks import map_texts
from orderlake.llm.words import Words, to_utf8_bytes

EMPTY_BIN = np.iinfo(np.uint64).max

_PROBE_BATCH_SIZE = 1 << 14
_CHUNK_BITS = 32


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are comparable only if their configurations match.

    With the defaults, a fingerprint takes 128 bytes and has a standard error of about 0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError("A shingle needs a word, and a bin 1, 2, 4 or 8 bits.")
        if self.bins < 1 or self.bins * self.bits % _CHUNK_BITS:
            raise ValueError(
                f"The bins must add up to a multiple of {_CHUNK_BITS} bits."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed bins as a hex string, ignoring differences in spacing and ASCII case.

        A text shorter than a shingle is treated as a single shingle. All texts without words,
        including null, share one fingerprint that is dissimilar to all others.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            # Hash in the bin index so bins filled from the same source bin collide independently.
            values = hash_pairs(
                densify(self.minima(to_utf8_bytes(texts))), np.arange(self.bins)
            )
            low_bits = np.unpackbits(values.astype(np.uint8)[..., None], axis=2)[
                ..., -self.bits :
            ]
            rows = np.packbits(low_bits.reshape(len(texts), -1), axis=1)
            return pa.array([row.tobytes().hex() for row in rows])

        return map_texts(text, compute_fingerprints, "string")

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity in [0, 1]. Return null if either fingerprint is null."""
        digits = _CHUNK_BITS // 4
        low_bit_mask = (2**_CHUNK_BITS - 1) // (2**self.bits - 1)

        def xor_chunk(pos: Column) -> Column:
            left_chunk, right_chunk = (
                conv(substring(col, pos, digits), 16, 10) for col in (left, right)
            )
            return left_chunk.cast("long").bitwiseXOR(right_chunk.cast("long"))

        def count_mismatched_bins(diff_bits: Column) -> Column:
            shifted = [shiftright(diff_bits, shift) for shift in range(self.bits)]
            any_bit = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(any_bit.bitwiseAND(low_bit_mask))

        chunk_starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(digits))
        chunk_mismatches = transform(
            transform(chunk_starts, xor_chunk), count_mismatched_bins
        )
        mismatches = aggregate(chunk_mismatches, lit(0), operator.add)
        expected_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        both_non_null = left.isNotNull() & right.isNotNull()
        return when(
            both_non_null, greatest(1 - mismatches / expected_if_disjoint, lit(0.0))
        )

    def minima(self, texts: list[bytes]) -> np.ndarray:
        """Return the minimum shingle hash per text and bin, or ``EMPTY_BIN`` if there is none."""
        hashes, offsets = Words.of(texts).lower_ascii().shingles(self.shingle_words)
        bins = ((hashes >> 32) * self.bins >> 32).astype(np.int64)
        minima = np.full(len(texts) * self.bins, EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima, offsets_to_row_ids(offsets) * self.bins + bins, hashes >> 1
        )
        minima[np.flatnonzero(np.diff(offsets) == 0) * self.bins] = 0
        return minima.reshape(len(texts), self.bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence.

    Every row must have at least one non-empty bin. The probe sequence depends only on the bin
    index, so similar texts are filled similarly. Each iteration tries more probes per bin as fewer
    empty bins remain.
    """
    bin_count = minima.shape[1]
    filled = minima != EMPTY_BIN
    dense, n_probed = minima.copy(), 0
    rows, bins = np.nonzero(~filled)
    while len(rows):
        attempts = np.arange(
            n_probed, n_probed + np.clip(_PROBE_BATCH_SIZE // len(rows), 1, 64)
        )
        probes = (
            hash_pairs(np.arange(bin_count)[:, None], attempts) % bin_count
        ).astype(np.int64)
        hits = filled[rows[:, None], probes[bins]]
        has_hit = hits.any(axis=1)
        source_bins = probes[bins[has_hit], hits[has_hit].argmax(axis=1)]
        dense[rows[has_hit], bins[has_hit]] = minima[rows[has_hit], source_bins]
        rows = rows[~has_hit]
        bins = bins[~has_hit]
        n_probed = n_probed + len(attempts)
    return dense
