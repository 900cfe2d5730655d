"""Tests for benchmark decontamination, checked against brute-force passage alignment.

The benchmark items and the typos in their copies are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from orderlake.llm import passage_index
from orderlake.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from orderlake.llm.passage_index import PassageIndex
from orderlake.llm.words import to_code_points
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    to_sorted_tuples,
    generate_text,
    table,
    with_clashing_columns,
)

QUESTION = "Wie viele Äpfel liegen auf der Straße, wenn 3 von 12 Kisten umfallen"
ESSAY = generate_text("essay", 300)


def min_edit_distance(passage: str, text: str) -> int:
    code_points = to_code_points(text)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, start=1):
        next_costs = np.append(
            row, np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    edit_ops = rng.choice([[(0, "#")], [(1, "")], [(0, "#"), (1, ""), (1, "#")]])
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def benchmark(spark, rows):
    return with_clashing_columns(table(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("hits_at_once", [20, 1 << 20])
@pytest.mark.parametrize(
    ("letters", "q", "rate"), [("ab", 4, 0.2), ("abcdefgh", 8, 0.1)]
)
def test_search_finds_all_matches_with_exact_edit_distances(
    monkeypatch, letters, q, rate, hits_at_once
):
    monkeypatch.setattr(passage_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [generate_text(n, 40, letters)[: rng.randint(30, 120)] for n in range(6)]
    index = PassageIndex.of(passages, q, rate)
    for seed in range(100, 180):
        leaked_id = rng.randrange(len(passages))
        edited = add_typos(
            passages[leaked_id], index.budgets[leaked_id] + rng.randint(-2, 2), rng
        )
        text = f"|{generate_text(seed, seed % 7, letters)}{edited}{generate_text(-seed, seed % 3, letters)}|"
        matches = index.search(to_code_points(text))
        for passage_id, passage in enumerate(passages):
            distance = min_edit_distance(passage, text)
            actual = min(matches.edits[matches.passages == passage_id], default=None)
            assert actual == (
                distance if distance <= index.budgets[passage_id] else None
            )


def min_partial_edit_distance(
    item: str, text: str, min_length: int, max_edit_rate: float
) -> int | None:
    code_points = to_code_points(text)
    offsets = np.arange(len(text) + 1)
    distances = []
    costs = np.zeros((len(item), len(text) + 1), int)
    for length in range(1, len(item) + 1):
        end_chars = to_code_points(item)[length - 1 :, None]
        costs = costs[: len(end_chars)]
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (code_points != end_chars)
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
        if length >= min_length and costs.min() <= length * max_edit_rate:
            distances.append(costs.min())
    return min(distances, default=None)


@pytest.mark.parametrize("hits_at_once", [20, 1 << 20])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_fuzzy_substring_search_matches_brute_force(monkeypatch, letters, hits_at_once):
    monkeypatch.setattr(passage_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    item = generate_text("item", 60, letters)[:220]
    index, outcomes = LeakRule().index([item]), set()
    for seed in range(40):
        start = rng.randrange(120)
        size = rng.randint(70, 200)
        excerpt = item[start : start + size]
        edited = add_typos(excerpt, len(excerpt) // 10 + rng.randint(-3, 6), rng)
        text = f"|{generate_text(seed, seed % 4, letters)}{edited}{generate_text(seed + 50, seed % 3, letters)}|"
        actual = min(index.search(to_code_points(text)).edits, default=None)
        assert actual == min_partial_edit_distance(item, text, 80, 0.1)
        outcomes.add(actual is None)
    assert outcomes == {False, True}


@pytest.mark.parametrize("size", [156, 500])
def test_finds_min_length_excerpt_at_every_offset(spark, size):
    item = ESSAY[:size]
    excerpts = [item[offset : offset + 80].strip() for offset in range(size - 79)]
    docs_df = make_corpus(
        spark, enumerate(f"0123456789 {excerpt} 9876543210" for excerpt in excerpts)
    )
    items_df = benchmark(spark, [(1, item)])
    for excerpt, row in zip(
        excerpts, sorted(find_leaks(docs_df, items_df).collect()), strict=True
    ):
        [leak] = row.leaks
        assert (
            leak.edits == 0
            and leak.start in (10, 11)
            and leak.end - len(excerpt) in (11, 12)
        )
    assert drop_contaminated(docs_df, items_df).isEmpty()


def test_long_excerpt_matches_with_all_edits_in_the_middle():
    index = LeakRule().index([ESSAY])
    for num_edits, expected in [(12, {12}), (13, set())]:
        text = f"|{ESSAY[300:354]}{'#' * num_edits}{ESSAY[354 + num_edits : 420]}|"
        assert set(index.search(to_code_points(text)).edits) == expected


def test_unrelated_text_has_no_alignment_candidates():
    index = LeakRule().index([ESSAY])
    assert (
        sum(
            len(passages)
            for passages, _ in index.bands(to_code_points(generate_text(1, 50_000)))
        )
        == 0
    )


@pytest.mark.parametrize("index_passages", [20, 20_000])
def test_locates_exact_fuzzy_and_partial_matches(spark, index_passages):
    long_text = generate_text("long", 200_000)
    texts = [
        f"😀ß... {QUESTION}? Yes.",
        " | ".join(QUESTION.upper().split()),
        QUESTION.replace("viele", "vile").replace("Kisten", "Kasten"),
        f"{long_text} {QUESTION}",
        f"{generate_text(1, 30)} {ESSAY[500:700]} {generate_text(2, 30)}",
        QUESTION[:35],
        QUESTION[35:],
        f"yes {ESSAY[500:550]}",
        *EDGE_CASE_TEXTS,
    ]
    items_df = benchmark(
        spark, [(1, QUESTION), (1, QUESTION), (None, ESSAY), (3, "yes"), (4, None)]
    )
    docs_df = with_clashing_columns(make_corpus(spark, enumerate(texts))).coalesce(1)
    result_df = find_leaks(docs_df, items_df, LeakRule(index_passages=index_passages))
    exact, uppercase, edited, trailing, partial, *clean = (
        row.leaks for row in sorted(result_df.collect())
    )

    assert list(map(tuple, exact)) == [(1, 6, 6 + len(QUESTION), 0)]
    assert list(map(tuple, uppercase)) == [(1, 0, len(texts[1]), 0)]
    assert list(map(tuple, edited)) == [(1, 0, len(texts[2]), 2)]
    assert list(map(tuple, trailing)) == [(1, len(long_text) + 1, len(texts[3]), 0)]
    assert [(leak.item_id, leak.edits) for leak in partial] == [(None, 0)]
    assert clean == [[]] * (3 + len(EDGE_CASE_TEXTS))


def test_indexes_are_built_on_executors_and_broadcast_one_at_a_time(spark, monkeypatch):
    calls = []

    def spy_on(cls: type, name: str) -> None:
        original = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or original(*args)
        )

    spy_on(PassageIndex, "of")
    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    rows = [(n, generate_text(n, 30)) for n in range(12)]
    result_df = find_leaks(
        make_corpus(spark, rows), benchmark(spark, rows), LeakRule(index_passages=20)
    )
    leaked_ids = [
        [leak.item_id for leak in row.leaks] for row in sorted(result_df.collect())
    ]
    assert leaked_ids == [[n] for n in range(12)]
    assert calls == ["broadcast", "destroy"] * 2


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (2, None)]
    rows = [*clean_rows, (1, QUESTION), (None, QUESTION), (None, QUESTION)]
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    result = drop_contaminated(docs_df, benchmark(spark, [(1, QUESTION)])).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(clean_rows)
    assert_clashing_columns_preserved(result)


def test_empty_tables(spark):
    assert (
        find_leaks(make_corpus(spark, []), benchmark(spark, [(1, QUESTION)])).collect()
        == []
    )
    assert (
        find_leaks(make_corpus(spark, [(1, QUESTION)]), benchmark(spark, []))
        .first()
        .leaks
        == []
    )
