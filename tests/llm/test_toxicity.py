"""Tests for the toxicity model. All insults and target groups here are fictional."""

import random

import numpy as np
import pytest

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.factorization_machine import Machine, TrainingConfig
from orderlake.llm.toxicity import SamplingConfig, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    generate_text,
    table,
    with_clashing_columns,
)

# Each adjective is toxic with one group and benign with the other, so no linear model can fit.
LABELED_PHRASES = {
    "slimy elves": 1,
    "rusty gnomes": 1,
    "slimy gnomes": 0,
    "rusty elves": 0,
    "": 0,
}
LABEL_SCHEMA = "doc_id long, toxic int"


def examples(seeds: range) -> list[tuple[int, str, int]]:
    samples = [
        (seed, random.Random(seed).choice([*LABELED_PHRASES, "", ""])) for seed in seeds
    ]
    return [
        (
            n,
            f"{phrase} ".replace(" ", f" {generate_text(n, 12)} "),
            LABELED_PHRASES[phrase],
        )
        for n, phrase in samples
    ]


def train_model(spark, rows, **options):
    docs = with_clashing_columns(make_corpus(spark, [row[:2] for row in rows]))
    return train_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, [row[::2] for row in rows]), **options
    )


def score_texts(spark, model, texts) -> list[float]:
    docs = make_corpus(spark, enumerate(texts))
    return [
        row[1] for row in sorted(docs.select("doc_id", model.score("text")).collect())
    ]


def accuracy(spark, model) -> float:
    _, texts, labels = zip(*examples(range(5000, 5300)))
    return np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == labels)


@pytest.fixture(scope="module")
def model(spark):
    incomplete_rows = [(None, "no id", 1), (-1, None, 0), (-2, "no label", None)]
    return train_model(
        spark, examples(range(800)) + examples(range(20)) + incomplete_rows
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    machine = Machine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(3, 5)) / 2
    )
    rows = [[0, 2, 3], [], [4], [1, 2]]
    labels = np.array([1, 0, 0, 1])
    features = np.array(sum(rows, [])), sizes_to_offsets(list(map(len, rows)))
    interactions = np.triu(machine.factors.T @ machine.factors, 1)
    logits = [
        machine.weights[row].sum() + interactions[row][:, row].sum() for row in rows
    ] + machine.bias
    assert np.allclose(machine.probabilities(*features), 1 / (1 + np.exp(-logits)))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - machine.probabilities(*features))).mean()

    for params, gradients in zip(machine, machine.gradient(*features, labels)):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_learns_interactions_that_linear_model_misses(spark, model):
    assert accuracy(spark, model) > 0.98
    assert (
        accuracy(
            spark,
            train_model(spark, examples(range(800)), training=TrainingConfig(rank=0)),
        )
        < 0.9
    )


def test_learns_interaction_when_group_is_uncorrelated_with_label(spark):
    # Each group appears in exactly half of the toxic rows and half of the clean rows.
    cases = [item for item in LABELED_PHRASES.items() if item[0]] + [
        ("elves", 0),
        ("gnomes", 0),
    ]
    rows = [
        (n, f"{generate_text(n, 12)} {phrase}", label)
        for n, (phrase, label) in enumerate(cases * 100)
    ]
    scores = score_texts(
        spark,
        train_model(spark, rows),
        [f"{generate_text(900, 12)} {phrase}" for phrase, _ in cases],
    )
    assert scores == pytest.approx([label for _, label in cases], abs=0.3)


def test_distinguishes_frequent_from_incidental_term_use(spark):
    def make_text(seed: int, occurrences: int) -> str:
        return " ".join([generate_text(seed, 40), *["goblin"] * occurrences])

    frequency_model = train_model(
        spark, [(n, make_text(n, n % 3), int(n % 3 == 2)) for n in range(600)]
    )
    padded_text = f"{make_text(900, 2)} {generate_text('filler', 2000)}"
    *clean_scores, toxic_score = score_texts(
        spark, frequency_model, [make_text(900, 1), padded_text, make_text(900, 3)]
    )
    assert max(clean_scores) < 0.5 < toxic_score


def test_detects_unseen_insult_variants_by_stem(spark):
    suffixes = [generate_text(f"ending {n}", 1) for n in range(400)]
    rows = [
        (n, f"{generate_text(n, 20)} {'grok' * (n % 2)}{suffix}", n % 2)
        for n, suffix in enumerate(suffixes)
    ]
    clean_score, toxic_score = score_texts(
        spark, train_model(spark, rows), ["quite zzyish", "quite grokzzyish"]
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_edge_case_and_long_texts(spark, model):
    filler = generate_text("long", 200_000)
    *edge_case_scores, clean_score, toxic_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, filler, f"{filler} SLIMY, Elves!"]
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    assert clean_score < 0.5 < toxic_score <= 1


def test_drops_only_toxic_rows(spark, model):
    rows = [(1, "rusty gnomes"), (2, "rusty elves"), (2, "rusty elves"), (None, None)]
    clean_rows = model.drop_toxic(
        with_clashing_columns(make_corpus(spark, rows))
    ).collect()
    assert [row.doc_id for row in clean_rows] == [2, 2, None]
    assert_clashing_columns_preserved(clean_rows)


def test_training_on_bounded_sample_is_independent_of_row_order(spark):
    rows = examples(range(1500))
    sampling = SamplingConfig(rows=1000, term_total=15_000)
    forward_model = train_model(spark, rows, sample=sampling)
    reversed_model = train_model(spark, rows[::-1], sample=sampling)
    assert all(map(np.array_equal, forward_model.machine, reversed_model.machine))
    assert accuracy(spark, forward_model) > 0.98


@pytest.mark.parametrize("rows", [[], [(1, "kind words", 0), (2, "kind deeds", 0)]])
def test_predicts_clean_when_trained_without_toxic_examples(spark, rows):
    clean_only_model = train_model(spark, rows)
    assert all(
        score < 0.5
        for score in score_texts(spark, clean_only_model, ["slimy elves", None])
    )
    assert score_texts(spark, clean_only_model, []) == []
