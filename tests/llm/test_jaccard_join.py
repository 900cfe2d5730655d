"""Tests for the Jaccard similarity join, checked against brute-force comparison of shingle sets."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import jaccard_join
from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.count_tree import CountTree, build_count_vectors, find_similar_sets
from orderlake.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from orderlake.llm.shingle_sets import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
    words_of,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)
    }


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def generate_near_duplicates(
    seed: int, num_clusters: int, num_variants: int
) -> list[str]:
    """Generate text clusters by editing earlier members, so many pairs lie near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(num_clusters):
        members = [
            generate_text(cluster_id, rng.choice([6, 12, 25, 55, 110, 220])).split()
        ]
        for _ in range(num_variants):
            words = list(rng.choice(members))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng.random(), rng.randint(0, 3)
            ).split()
            members.append(words or ["x"])
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [20, 50, 80, 90, 100])
def test_signatures_and_count_tree_have_no_false_negatives(percent):
    texts = generate_near_duplicates(percent, 12, 30)
    similarity = SimilarityConfig(3, percent)
    sets = similarity.sets(pa.array(texts))
    expected_pairs = brute_force_similar_pairs(texts, similarity)
    assert set(find_similar_sets(sets, percent)) == expected_pairs

    spanning_edges = list(find_similar_sets(sets, percent, np.arange(len(sets))))
    components = reference_connected_components(len(texts), expected_pairs)
    assert reference_connected_components(len(texts), spanning_edges) == components
    assert len(spanning_edges) == len(texts) - len(set(components))

    signatures = list(map(set, similarity.signatures(sets).to_pylist()))
    for left, right in expected_pairs:
        levels = [signature % 32 for signature in signatures[left] & signatures[right]]
        assert any(levels.count(level) > 2**level // 16 for level in set(levels))


def test_count_tree_prunes_unrelated_sets_of_equal_size():
    sets = SimilarityConfig().sets(
        pa.array([generate_text(n, 100) for n in range(600)])
    )
    vectors = build_count_vectors(
        np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])
    )
    assert CountTree(vectors).search(vectors[7], 80, np.ones(600, bool)).tolist() == [7]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilarityConfig(3, 90), 1), (SimilarityConfig(5, 80), 1 << 16)],
)
def test_connected_components_match_brute_force(spark, similarity, block_shingles):
    base = generate_text("exact", 11)
    long_text = generate_text("long", 100_000)
    edge_cases = [
        base,
        f"{base} ten",
        f"x y {base}",
        "TWO words",
        "É",
        "é",
        long_text,
        f"{long_text} end",
    ]
    texts = [
        *generate_near_duplicates(1, 5, 70),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edge_cases,
    ]
    docs_df = with_clashing_columns(make_corpus(spark, enumerate(texts)))
    result = sorted(find_similar_groups(docs_df, similarity, block_shingles).collect())
    sizes = [len(shingles(text, similarity.shingle_words)) for text in texts]
    components = reference_connected_components(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    assert list(map(tuple, result)) == list(zip(range(len(texts)), sizes, components))


def test_similar_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(2, 4, 40)
    similarity = SimilarityConfig(3, 80)
    pairs_df, members_df = find_similar_pairs(
        make_corpus(spark, enumerate(texts)), similarity, block_shingles=1
    )
    doc_to_set = dict(members_df.collect())
    actual = [frozenset(pair) for pair in pairs_df.collect()]
    expected = {
        frozenset(map(doc_to_set.get, pair))
        for pair in brute_force_similar_pairs(texts, similarity)
    }
    assert len(actual) == len(set(actual))
    assert set(actual) == {pair for pair in expected if len(pair) == 2}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base = generate_text(1, 200)
    duplicated = generate_text(2, 50)
    unique = generate_text(3, 50)
    near_duplicates = [(100 + n, f"{base} tail{n}") for n in range(600)]
    expected = [
        (5, base),
        (6, duplicated),
        (6, unique),
        (None, generate_text(4, 9)),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    docs_df = with_clashing_columns(
        make_corpus(spark, [(None, base), *near_duplicates, (6, duplicated), *expected])
    )
    result = drop_near_duplicates(docs_df, block_shingles=20_000).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(expected)
    assert_clashing_columns_preserved(result)


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = generate_text(1, 96)
    original_links = jaccard_join._Join._links
    input_counts = []

    def links_spy(join, assigned_df, spanning):
        input_counts.append(assigned_df.count())
        return original_links(join, assigned_df, spanning)

    monkeypatch.setattr(jaccard_join._Join, "_links", links_spy)
    variants = [f"{base} {generate_text(n, 9)}" for n in range(2, 1_500)]
    groups_df = find_similar_groups(
        make_corpus(spark, enumerate([*variants, base])), SimilarityConfig(3, 90), 1
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    all_pairs_rows_per_cell = len(variants) ** 2 / 8
    assert len(input_counts) == 2 and sum(input_counts) < all_pairs_rows_per_cell / 2


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "texts",
    [[*generate_near_duplicates(3, 4, 12), *EDGE_CASE_TEXTS] * 2, []],
    ids=["copies", "empty"],
)
def test_link_counts_match_brute_force(spark, texts):
    doc_ids = [i % 50 or None for i in range(len(texts))]
    counts = Counter(
        chain.from_iterable(brute_force_similar_pairs(texts, SimilarityConfig()))
    )
    result = count_links(
        with_clashing_columns(make_corpus(spark, zip(doc_ids, texts)))
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, counts[i]) for i, doc_id in enumerate(doc_ids)
    )


@pytest.fixture
def task_rows(spark, monkeypatch):
    """Record the input and output row counts of each ``mapInArrow`` call."""
    dataframe_cls, counts = type(spark.range(0)), []
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(input_df, func, schema):
        output_df = map_in_arrow(input_df, func, schema)
        counts.append((input_df.count(), output_df.count()))
        return output_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return counts


def test_count_links_does_not_materialize_pairs(spark, task_rows):
    variants = [f"{generate_text(1, 100)} {generate_text(n, 5)}" for n in range(2, 602)]
    result = count_links(
        make_corpus(spark, enumerate(variants)), SimilarityConfig(3, 90)
    ).collect()
    assert [row.n_links for row in result] == [len(variants) - 1] * len(variants)
    assert max(output_count for _, output_count in task_rows) < 10 * len(variants)


def test_count_links_avoids_all_pairs_comparison_for_near_identical_texts(
    spark, task_rows
):
    variants = [f"{generate_text(1, 100)} tail{n}" for n in range(600)]
    result = count_links(
        make_corpus(spark, enumerate(variants)), SimilarityConfig(3, 90), 1
    ).collect()
    assert [row.n_links for row in result] == [len(variants) - 1] * len(variants)
    assert max(chain.from_iterable(task_rows)) < 10 * len(variants)


@pytest.mark.parametrize(("percent", "block_shingles"), [(90, 1), (75, 1), (90, 5_000)])
def test_links_are_counted_once_across_cells_and_tiles(spark, percent, block_shingles):
    base = generate_text("base", 80)
    similarity = SimilarityConfig(3, percent)
    variants = [
        *generate_near_duplicates(4, 4, 60),
        *(f"{base} {generate_text(n, n % 12)}" for n in range(120)),
    ]
    texts = [*variants, *variants[::3], *variants[::7], *EDGE_CASE_TEXTS]
    counts = Counter(chain.from_iterable(brute_force_similar_pairs(texts, similarity)))
    result = count_links(
        make_corpus(spark, enumerate(texts)), similarity, block_shingles
    ).collect()
    assert sorted(map(tuple, result)) == [(i, counts[i]) for i in range(len(texts))]
