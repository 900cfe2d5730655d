"""Vectorized word splitting, shingling and case folding for blocks of texts, using flat arrays."""

import unicodedata
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import (
    sizes_to_offsets,
    hash_windows,
    hash_spans,
    concat_ranges,
    offsets_to_row_ids,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# Major Unicode categories: letters (L), combining marks (M) and numbers (N).
LETTERS = "LM"
LETTERS_AND_NUMBERS = "LMN"


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word i is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Split texts into words as defined by ``WORD_PATTERN``."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_space = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def lower_ascii(self) -> "Words":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return replace(self, data=self.data + is_upper * np.uint8(ord("a") - ord("A")))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle, and the offsets that group them by text.

        A text with fewer words forms a single shingle. A text with no words has none.
        """
        sizes = np.diff(self.bounds)
        padded = np.zeros(len(self.starts) + len(sizes) * width, np.uint64)
        padded[
            np.arange(len(self.starts)) + offsets_to_row_ids(self.bounds) * width
        ] = self.hashes()
        text_starts = self.bounds[:-1] + np.arange(len(sizes)) * width
        counts = np.maximum(sizes - width + 1, sizes > 0)
        return hash_windows(padded, width)[
            concat_ranges(text_starts, counts)
        ], sizes_to_offsets(counts)


@dataclass(frozen=True)
class Folded:
    """Case-folded texts as code points, with per-text offsets in ``bounds``.

    Each run of characters outside the allowed categories is collapsed to a single space, and each
    text is padded with one space at either end.
    """

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], categories: str) -> "Folded":
        """Case-fold texts, keeping only characters in the given major Unicode categories."""
        padded = [f" {text.casefold()} " for text in texts]
        offsets = sizes_to_offsets([len(text) for text in padded])
        codes, keep_indices = _mask_characters(
            "".join(padded), categories, offsets[:-1]
        )
        return cls(codes[keep_indices], np.searchsorted(keep_indices, offsets))

    def strings(self) -> list[str]:
        """Return each case-folded text without its padding."""
        joined = self.codes.tobytes().decode("utf-32-le")
        return [
            joined[start + 1 : end - 1] for start, end in pairwise(self.bounds.tolist())
        ]


def get_original_positions(text: str, categories: str) -> np.ndarray:
    """Map each character of the case-folded text to its original position in ``text``."""
    _, keep_indices = _mask_characters(f" {text.casefold()} ", categories, [0])
    unique_codes, inverse = np.unique(to_code_points(f" {text} "), return_inverse=True)
    widths = np.array([len(chr(code).casefold()) for code in unique_codes])
    return np.clip(
        offsets_to_row_ids(sizes_to_offsets(widths[inverse]))[keep_indices] - 1,
        0,
        len(text) - 1,
    )


def _mask_characters(
    text: str, categories: str, text_starts: np.ndarray | list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points with disallowed ones replaced by spaces, and the indices to keep."""
    codes = to_code_points(text).astype(np.intp)
    counts = np.bincount(codes)
    allowed = [
        code
        for code in np.flatnonzero(counts)
        if unicodedata.category(chr(code))[0] in categories
    ]
    lookup_table = np.full(len(counts), SPACE, "<u4")
    lookup_table[allowed] = allowed
    masked_codes = lookup_table[codes]
    keep_mask = masked_codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[text_starts] = True
    return masked_codes, np.flatnonzero(keep_mask)
