"""Tests for MinHash fingerprints, checked against the exact Jaccard similarity of shingle sets."""

from itertools import count

import numpy as np
import pytest

from orderlake.llm.arrays import hash_pairs
from orderlake.llm.fingerprints import EMPTY_BIN, MinHash, densify
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    table,
    with_clashing_columns,
    words_of,
)


def jaccard(left: str, right: str) -> float:
    left_set, right_set = (
        set(zip(*(words_of(text)[n:] for n in range(5)))) for text in (left, right)
    )
    return len(left_set & right_set) / len(left_set | right_set)


def estimate_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> np.ndarray:
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = table(spark, "n long, one string, other string", indexed_pairs)
    fingerprints_df = pairs_df.withColumns(
        {name: minhash.fingerprint(name) for name in ("one", "other")}
    )
    similarity = minhash.likeness(fingerprints_df.one, fingerprints_df.other)
    return np.array(
        [row[1] for row in sorted(fingerprints_df.select("n", similarity).collect())]
    )


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("words", [16, 600])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, words):
    prefixes = [generate_text(n, words * (3 + n % 5) // 8) for n in range(200)]
    pairs = [
        (generate_text(n, words), f"{prefix} {generate_text(-n - 1, words // 8)}")
        for n, prefix in enumerate(prefixes)
    ]
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.07 if bits == 1 else 0.045)


def test_densify_fills_empty_bin_from_first_nonempty_bin_in_probe_sequence():
    rng = np.random.default_rng(0)
    minima = rng.integers(0, 2**62, (300, 64)).astype(np.uint64)
    minima[:, 1:][rng.random((300, 63)) < np.linspace(0, 1, 300)[:, None]] = EMPTY_BIN
    probes = hash_pairs(np.arange(64)[:, None], np.arange(2000)) % 64
    for row, dense in zip(minima, densify(minima)):
        for bin_index in range(64):
            probed_bins = (
                bin_index if step < 0 else probes[bin_index, step] for step in count(-1)
            )
            assert dense[bin_index] == next(
                row[i] for i in probed_bins if row[i] != EMPTY_BIN
            )


def test_similarity_of_equal_unrelated_and_blank_texts(spark):
    long_text = generate_text("long", 200_000)
    equal_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("Two\nWords", "two  words"),
        (long_text, long_text),
    ]
    assert set(estimate_similarities(spark, MinHash(), equal_pairs)) == {1.0}
    unrelated_pairs = [
        (None, "x"),
        *((generate_text(n, n), generate_text(-n - 99, n)) for n in range(1, 60)),
    ]
    assert all(
        0 <= score < 0.07
        for score in estimate_similarities(spark, MinHash(), unrelated_pairs)
    )
    [half_overlap] = estimate_similarities(
        spark, MinHash(), [(long_text, f"{long_text} {generate_text('more', 200_000)}")]
    )
    assert half_overlap == pytest.approx(0.5, abs=0.12)


def test_fingerprint_is_bit_packed_and_independent_of_other_rows(spark):
    def compute_fingerprints(rows):
        docs_df = with_clashing_columns(make_corpus(spark, rows)).coalesce(1)
        fingerprints_df = docs_df.select(MinHash(bins=128, bits=2).fingerprint("text"))
        return [fingerprint for (fingerprint,) in fingerprints_df.collect()]

    [baseline] = compute_fingerprints([(None, "two words")])
    assert len(bytes.fromhex(baseline)) == 32
    assert compute_fingerprints([(1, "two words"), (2, generate_text(1, 50))] * 2)[
        ::2
    ] == [baseline, baseline]
    assert compute_fingerprints([]) == []
