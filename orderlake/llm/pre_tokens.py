"""Compute per-text pre-token frequencies for a tokenizer from the ``tokenizers`` library.

Library calls are by far the most expensive step, so their input is minimized: distinct words
instead of texts, and word suffixes instead of whole words. The tokenizer is probed to determine
whether each optimization is safe.
"""

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.blocks import block_slices

# Placeholder for an added token, such as an end-of-text marker, which is never split.
ADDED = ""

# The Latin, Greek and Cyrillic letters, of which no two combine under Unicode normalization.
_LETTERS = [letter for letter in map(chr, range(0x0530)) if letter.isalpha()]


class PreTokenizer:
    """The normalization and pre-tokenization stages that run before vocabulary lookup."""

    def __init__(self, config: dict) -> None:
        added_tokens = config.get("added_tokens") or []
        flags = ["single_word", "lstrip", "rstrip"]
        flags += ["normalized"] if config.get("normalizer") else []
        if any(token[flag] for token in added_tokens for flag in flags):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported."
            )
        added_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._marks = re.compile("|".join(map(re.escape, added_strings)) or "(?!)")
        steps = {name: config.get(name) for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._steps = Tokenizer.from_str(json.dumps(steps | {"model": empty_model}))

        self._by_word = self._drops_white_space() and not re.search(
            r"\s", "".join(added_strings)
        )
        by_suffix = self._by_word and not any(
            token[0].isalpha() for token in added_strings
        )
        self._spelling = self._plain_letters() if by_suffix else {}
        letter_pattern = (
            f"[{''.join(map(chr, self._spelling))}]" if self._spelling else "(?!)"
        )
        self._stem = re.compile(f"(?:(?:{letter_pattern})+(?={letter_pattern}))?")

    def cut(self, text: str) -> list[str]:
        """Split a text into pre-tokens without the word or suffix optimizations."""
        normalizer = self._steps.normalizer
        splitter = self._steps.pre_tokenizer
        pre_tokens = []
        for segment in self._marks.split(text):
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            spans = (
                splitter.pre_tokenize_str(normalized)
                if splitter and normalized
                else [(normalized, None)]
            )
            pre_tokens += [ADDED, *(pre_token for pre_token, _ in spans if pre_token)]
        return pre_tokens[1:]

    def frequencies(self, texts: pa.Array) -> Iterator[tuple[slice, dict]]:
        """Yield each block's row slice with the distinct pre-tokens and their counts per text."""
        blocks = block_slices(texts)
        segments = [self._parts(texts[rows].fill_null("")) for rows in blocks]
        row_ids_by_block = [
            pc.list_parent_indices(chunk).cast(pa.int32()) for chunk in segments
        ]
        segments = pa.chunked_array(
            [chunk.flatten() for chunk in segments]
        ).dictionary_encode()
        tokens_by_segment, vocabulary = self._cut_distinct(segments.chunk(0).dictionary)

        for rows, row_ids, encoded in zip(
            blocks, row_ids_by_block, segments.chunks, strict=True
        ):
            tokens = tokens_by_segment.take(encoded.indices)
            token_row_ids = (
                row_ids.take(pc.list_parent_indices(tokens)).to_numpy().astype(np.int64)
            )
            pairs = token_row_ids << 32 | tokens.flatten().to_numpy()
            pairs, counts = np.unique(pairs, return_counts=True)
            offsets = sizes_to_offsets(
                np.bincount(pairs >> 32, minlength=rows.stop - rows.start)
            )
            pre_tokens = pa.ListArray.from_arrays(
                offsets, vocabulary.take(pairs & 0xFFFFFFFF)
            )
            frequencies = pa.ListArray.from_arrays(offsets, counts.astype(np.int32))
            yield rows, {"pre_token": pre_tokens, "frequency": frequencies}

    def _parts(self, texts: pa.Array) -> pa.Array:
        """Return independent segments: words if whitespace is dropped, otherwise whole texts."""
        if self._by_word:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def _cut_distinct(self, segments: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each segment's pre-token IDs and the dictionary that decodes them."""
        pre_tokenize_suffix = cache(self.cut)

        def pre_tokenize(segment: str) -> list[str]:
            prefix = self._stem.match(segment)[0]
            if not prefix:
                return self.cut(segment)
            first, *rest = pre_tokenize_suffix(segment[len(prefix) :])
            return [prefix.translate(self._spelling) + first, *rest]

        token_lists = pa.concat_arrays(
            pa.array(
                list(map(pre_tokenize, segments[rows].to_numpy(False))),
                pa.list_(pa.string()),
            )
            for rows in block_slices(segments)
        )
        tokens = token_lists.flatten().dictionary_encode()
        return (
            pa.ListArray.from_arrays(token_lists.offsets, tokens.indices),
            tokens.dictionary,
        )

    def _drops_white_space(self) -> bool:
        words = ["a", "B", "1", "2", ".", ".", "c"]
        expected = [pre_token for word in words for pre_token in self.cut(word)]
        return all(
            self.cut(sep.join(words)) == expected for sep in (*" \t\n\v\f\r", "  ")
        )

    def _plain_letters(self) -> dict[int, str]:
        """Build a normalization table for letters whose runs are not split or otherwise changed."""
        normalized = {letter: "".join(self.cut(letter)) for letter in _LETTERS}

        def is_preserved(run: str) -> bool:
            return self.cut(run) == ["".join(map(normalized.get, run))]

        safe_letters = "".join(
            ch for ch in _LETTERS if normalized[ch] and is_preserved(f"{ch}a{ch}{ch}")
        )
        return (
            {ord(ch): normalized[ch] for ch in safe_letters}
            if is_preserved(safe_letters + safe_letters[::-1])
            else {}
        )
