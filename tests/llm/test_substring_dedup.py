"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.substring_dedup import remove_duplicate_substrings
from orderlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
    words_of,
)

LETTERS = st.text("abc", max_size=25)


def longest_suffix_in(text: str, passages: list[str]) -> int:
    return max(
        n for n in range(len(text) + 1) if text[len(text) - n :] in "|".join(passages)
    )


@given(st.lists(LETTERS, max_size=4), LETTERS)
def test_automaton_computes_matching_statistics(passages, query):
    automaton = SuffixAutomaton()
    for index, passage in enumerate(passages):
        assert automaton.add(passage) == [
            longest_suffix_in(passage[: pos + 1], [*passages[:index], passage[:pos]])
            for pos in range(len(passage))
        ]
    assert automaton.matching_statistics(query) == [
        longest_suffix_in(query[: pos + 1], passages) for pos in range(len(query))
    ]


def brute_force_dedup_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window, **options):
    rows = list(enumerate(texts, start=-5))
    docs = with_clashing_columns(make_corpus(spark, reversed(rows)))
    result = sorted(remove_duplicate_substrings(docs, window, **options).collect())
    assert_clashing_columns_preserved(result)
    for row, text, expected in zip(
        result, texts, brute_force_dedup_words(texts, window), strict=True
    ):
        assert words_of(row.text) == expected
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            row.n_words - len(expected),
        )
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == text


@pytest.mark.parametrize("automata_bytes", [0, 100_000, 1 << 30])
def test_random_texts_match_brute_force_at_any_broadcast_limit(spark, automata_bytes):
    rng = random.Random(automata_bytes)
    texts = [" ".join(rng.choices("abcdé", k=rng.randint(0, 80))) for _ in range(150)]
    assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS, 6, automata_bytes=automata_bytes
    )


def test_handles_window_boundaries_self_repeats_skew_and_long_text(spark):
    below_window = generate_text("a", 19)
    full_window = generate_text("b", 20)
    hot_passage = generate_text("hot", 300)
    texts = [
        f"one {below_window} two {full_window}",
        f"three {below_window} four {full_window.replace(' ', chr(10))} five",
        full_window.upper(),
        "ha " * 20,
        "ho " * 21,
        "tick tock " * 500,
        *(
            f"{generate_text(n, 3)} {hot_passage} {generate_text(-n, 3)}"
            for n in range(400)
        ),
        f"{generate_text('long', 150_000)} {full_window} {generate_text('long', 50)}",
    ]
    assert_matches_brute_force(spark, texts, 20, automata_bytes=0)


def test_preserves_whitespace_and_orders_null_and_duplicate_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "p q r s"), (2, "p q r t")]
    rows += [(None, "x\ta b c\n\ny  z\n")]
    result = remove_duplicate_substrings(make_corpus(spark, rows), window=3).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_removed) for row in result
    ) == to_sorted_tuples([(1, 0), (1, 0), (None, 3), (2, 0), (2, 3)])
    assert [row.text for row in result if row.doc_id is None] == ["x\ty  z\n"]


def test_handles_empty_table(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []
