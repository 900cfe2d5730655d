"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1 values. A trigram vector binds its letter vectors by rotating each
according to its position and multiplying them element-wise. A text's profile bundles (sums) its
trigram vectors, and a language's prototype bundles the profiles of its texts. Each text is assigned
the language whose prototype has the highest cosine similarity to its profile.

Letter vectors are hashed from the code point, so any script works without shipping a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from orderlake.llm.arrays import hash_pairs, offsets_to_row_ids, find_run_offsets
from orderlake.llm.blocks import block_slices, map_blocks, map_texts
from orderlake.llm.words import LETTERS, Folded, to_strings
from orderlake.sources.tables import collect_bounded

UNDETERMINED = "und"

# Prototypes are summed as fixed-point integers in this unit, so task order cannot affect results.
_UNIT = 2.0**-12
_TRAINING_BLOCK_BYTES = 32 << 20
_VECTOR_ELEMENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Trigrams:
    """A sparse text-by-trigram matrix, sorted by trigram. ``letters`` holds trigram code points."""

    letters: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Trigrams":
        """Build one unit-length row per text. Square-root scaling downweights repeated words."""
        normalized = Folded.of(texts, LETTERS)
        seen = np.bincount(normalized.codes) > 0
        alphabet = np.flatnonzero(seen)
        ranks = (np.cumsum(seen) - 1)[normalized.codes]
        text_ids = offsets_to_row_ids(normalized.bounds)
        base = len(alphabet)
        keys = ((ranks[:-2] * base + ranks[1:-1]) * base + ranks[2:]) * len(
            texts
        ) + text_ids[2:]
        valid_keys = keys[text_ids[:-2] == text_ids[2:]].astype(
            np.min_scalar_type(-(base**3) * len(texts))
        )
        entries, counts = np.unique(valid_keys, return_counts=True)
        trigram_ids, rows = np.divmod(entries.astype(np.int64), len(texts))
        offsets = find_run_offsets(trigram_ids)
        letters = alphabet[
            np.stack(np.unravel_index(trigram_ids[offsets[:-1]], [base] * 3), axis=1)
        ]
        return cls(
            letters, offsets, rows, np.sqrt(counts / np.bincount(rows, counts)[rows])
        )


@dataclass(frozen=True)
class VectorSpace:
    """The random indexing space. Higher dimensions separate more languages and closer ones."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and at least 256."
            )

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return each code point's vector packed into 64-bit words, where a set bit means -1."""
        word_indices = np.arange(self.dimensions // 64) + self.seed * self.dimensions
        return hash_pairs(letters[:, None], word_indices)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's vector as bits. In this encoding, multiplication is XOR."""
        alphabet, letter_indices = np.unique(trigrams, return_inverse=True)
        letter_vectors = self.letter_bits(alphabet)
        trigram_vectors = np.zeros((len(trigrams), letter_vectors.shape[1]), np.uint64)
        for letters in letter_indices.reshape(trigrams.shape).T:
            trigram_vectors = (
                np.roll(trigram_vectors, 1, axis=1) ^ letter_vectors[letters]
            )
        return np.unpackbits(trigram_vectors.view(np.uint8), axis=1)

    def bundle(
        self, texts: list[str], groups: np.ndarray, group_count: int
    ) -> np.ndarray:
        """Sum the text profiles by group."""
        trigrams = Trigrams.of(texts)
        sums = np.zeros((group_count, self.dimensions), np.float32)
        batch_size = max(1, _VECTOR_ELEMENTS_PER_BATCH // self.dimensions)
        for start in range(0, len(trigrams.letters), batch_size):
            bits = self.bind(trigrams.letters[start : start + batch_size]).astype(
                np.float32
            )
            offsets = trigrams.bounds[start : start + batch_size + 1]
            entries = slice(offsets[0], offsets[-1])
            flat_indices = groups[trigrams.rows[entries]] * len(
                bits
            ) + offsets_to_row_ids(offsets)
            weights = np.bincount(
                flat_indices, trigrams.weights[entries], group_count * len(bits)
            )
            sums += weights.reshape(group_count, -1).astype(np.float32) @ bits
        return (
            np.bincount(groups[trigrams.rows], trigrams.weights, group_count)[:, None]
            - 2 * sums
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one unit-length prototype per language, in code point order."""

    space: VectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``.

        The score is the cosine similarity, clipped at 0. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages. Ties resolve to the first
        language.
        """
        space = self.space
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = SparkSession.active().sparkContext.broadcast(self.prototypes)

        def predict_batch(batch: pa.Array) -> pa.Array:
            texts = to_strings(batch)
            best = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            if len(labels) > 1:
                has_letters = np.array(
                    [any(map(str.isalpha, value)) for value in texts]
                )
                profiles = space.bundle(texts, np.arange(len(texts)), len(texts))
                cosines = _normalize_rows(profiles[has_letters]) @ prototypes.value.T
                best[has_letters], scores[has_letters] = cosines.argmax(
                    axis=1
                ), cosines.max(axis=1)
            columns = [labels.take(best), scores.clip(0, 1)]
            return pa.StructArray.from_arrays(columns, ["language", "score"])

        return map_texts(text, predict_batch, "language string, score double")


def train_language_model(
    examples: DataFrame, space: VectorSpace = VectorSpace(), max_languages: int = 2000
) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Rows without a language or without letters are ignored, and duplicate rows count each time. Only
    per-language partial sums are shuffled. Raises an error if there are more than ``max_languages``
    languages.
    """

    def sum_by_language(batch: pa.RecordBatch) -> dict:
        langs = batch["lang"].dictionary_encode()
        groups = langs.indices.to_numpy().astype(np.int64)
        group_count = len(langs.dictionary)
        sums = sum(
            space.bundle(to_strings(batch["text"][rows]), groups[rows], group_count)
            for rows in block_slices(batch["text"])
        )
        return {
            "lang": langs.dictionary,
            "sums": list(np.rint(sums / _UNIT).astype(np.int64)),
        }

    labelled = examples.select(col("lang").cast("string"), "text").dropna()
    partial_sums = map_blocks(
        labelled,
        sum_by_language,
        "lang string, sums array<long>",
        _TRAINING_BLOCK_BYTES,
    )
    prototypes = (
        partial_sums.select("lang", posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total"))).total.alias("vector"))
    )
    prototype_rows = sorted(collect_bounded(prototypes, max_languages, "languages"))
    nonzero_prototypes = {
        lang: vector for lang, vector in prototype_rows if any(vector)
    }
    vectors = np.array(list(nonzero_prototypes.values()), float).reshape(
        -1, space.dimensions
    )
    return LanguageModel(space, tuple(nonzero_prototypes), _normalize_rows(vectors))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
