"""Tests for tokenization, batching, lookup joins and range partitioning, against plain Python."""

import bisect
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderlake.llm.blocks import BLOCK_BYTES, BLOCK_ROWS, block_slices
from orderlake.llm.tables import Ranges, select_within_budget, lookup_join, stage
from orderlake.llm.words import (
    LETTERS_AND_NUMBERS,
    Folded,
    Words,
    get_original_positions,
)
from tests.llm.corpora import to_sorted_tuples, table, words_of

TEXTS = st.lists(
    st.text("abAß é😀\t\n\x0b\x00\x1c.", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = Words.of([text.encode() for text in texts]).shingles(3)
    tokenized = [words_of(text) for text in texts]
    shingles = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in tokenized
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    all_shingles = sum(shingles, [])
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_word_hash_depends_on_every_byte_at_every_length():
    words = {
        b"a" * before + b"b" + b"a" * after
        for before in range(50)
        for after in range(50)
    }
    assert len(set(Words.of(list(words)).hashes())) == len(words)


@given(TEXTS)
def test_normalization_keeps_alphanumerics_and_tracks_original_positions(texts):
    normalized = Folded.of(texts, LETTERS_AND_NUMBERS).strings()
    for text, result in zip(texts, normalized, strict=True):
        alnum_text = "".join(
            char if char.isalnum() else " " for char in text.casefold()
        )
        assert result == " ".join(alnum_text.split())
        positions = get_original_positions(text, LETTERS_AND_NUMBERS)[1:]
        assert all(
            char in f" {text[pos].casefold()}" for char, pos in zip(result, positions)
        )


def test_blocks_cover_all_rows_within_size_limits():
    texts = pa.array([None] * 3000 + ["x" * 3 * BLOCK_BYTES] + ["y" * 10_000] * 200)
    blocks = block_slices(texts)
    assert [row for block in blocks for row in range(block.start, block.stop)] == list(
        range(len(texts))
    )
    for block in blocks:
        assert block.stop - block.start <= BLOCK_ROWS
        assert (
            sum(len(text or "") for text in texts[block].to_pylist()[:-1])
            <= BLOCK_BYTES
        )


def test_lookup_join_result_is_independent_of_broadcast_budget(spark):
    keys = [0] * 100 + [1] * 20 + list(range(2, 30))
    input_df = table(spark, "key long", [(key,) for key in [*keys, 99, None]])
    lookup_df = table(spark, "key long, uses long", Counter(keys).items())
    expected = to_sorted_tuples((key, keys.count(key)) for key in keys)
    for budget in (0, 100, 10_000):
        assert (
            to_sorted_tuples(lookup_join(input_df, lookup_df, "key", budget).collect())
            == expected
        )
    predicate, all_selected = select_within_budget(lookup_df, col("uses"), lit(1), 5)
    assert (
        {row.key for row in lookup_df.filter(predicate).collect()},
        all_selected,
    ) == ({0, 1}, False)


def test_range_partitions_are_ordered_and_balanced(spark):
    keys_df = spark.range(5000).select((col("id") * col("id")).alias("key"))
    ranges = Ranges.over(keys_df)
    [boundaries] = spark.range(1).select(ranges.fences).first()
    assignments = keys_df.select("key", ranges.index_of(col("key"))).collect()
    assert all(
        index == bisect.bisect_left(boundaries, key) for key, index in assignments
    )
    assert (
        max(Counter(index for _, index in assignments).values())
        < 2.5 * 5000 / ranges.count
    )


def test_stage_writes_to_checkpoint_dir_and_restores_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    staged_df = stage(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert spark.conf.get(config_key) == original_value
