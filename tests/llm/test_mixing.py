"""Tests for source mixing, checked against target sizes computed by hand and in plain Python."""

import math
import random
from collections import Counter

import pytest

from orderlake.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    with_clashing_columns,
    words_of,
)


def reference_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {source: weights[source] for source in weights.keys() - capped}


def test_excess_from_capped_source_is_redistributed(spark):
    rows = [
        (1, "w " * 10, None, "B"),
        (2, "w " * 100, None, "a"),
        (3, "w " * 130, None, None),
    ]
    plan = sorted(plan_mix(make_corpus(spark, rows)).collect())
    assert [(row.source_size, row.target) for row in plan] == [
        (10, 30),
        (100, 140),
        (130, 70),
    ]
    assert plan[0].copies == 3


def test_plan_matches_reference_for_many_sources_with_skew(spark):
    rng = random.Random(0)
    names = [None, "", "é", "😀", "\uffff", *(f"s{n}" for n in range(300))]
    sources = [*names, *rng.choices(names[:40], k=1500), *["hot"] * 3000]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 100_000,
        *("w " * rng.randint(0, 60) for _ in sources),
    ]
    rows = [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    plan = sorted(plan_mix(with_clashing_columns(make_corpus(spark, rows))).collect())

    assert [row.size for row in plan] == [len(words_of(row[1])) for row in rows]
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        variance[row.source] += row.size**2 / 4
    targets = reference_target_sizes(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.source_size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 4 * variance[source] ** 0.5
        for source in sizes
    )


def test_mix_matches_plan_regardless_of_row_order_and_varies_with_seed(spark):
    rows = [(n, "w w", None, "abc"[n % 3]) for n in range(900)] + [
        (None, "w", None, "a")
    ] * 2
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    config = MixConfig({"a": 3, "b": 1, "absent": 9})
    planned_copies = Counter()
    for row in plan_mix(make_corpus(spark, rows[::-1]), config).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_clashing_columns_preserved(mixed_rows := mixed_df.collect())
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"a": 680, "b": 225}, abs=30
    )
    reseeded_rows = mix_sources(docs_df, MixConfig(config.weights, seed=1)).collect()
    assert Counter(row.doc_id for row in reseeded_rows) != planned_copies


def test_empty_tables_and_corpora_without_words(spark):
    assert mix_sources(make_corpus(spark, [])).collect() == []
    [row] = plan_mix(make_corpus(spark, [(None, None)])).collect()
    assert (row.size, row.source_size, row.target, row.copies) == (0, 0, 0, 0)


def test_mix_config_rejects_invalid_arguments():
    for kwargs in ({"weights": ()}, {"weights": {"a": -1}}, {"share": -1}):
        with pytest.raises(ValueError):
            MixConfig(**kwargs)
