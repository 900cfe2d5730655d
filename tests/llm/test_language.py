"""Tests for language identification, using synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from orderlake.llm.language import VectorSpace, train_language_model
from tests.llm.corpora import make_corpus, with_clashing_columns

# The first two differ only in letter order, so only the positional rotation distinguishes them.
SYLLABLES = {
    "forward": ["abc", "def", "ghi", "ad"],
    "backward": ["cba", "fed", "ihg", "da"],
    "greek": ["κα", "λο", "μη", "σος"],
    "han": ["漢", "字", "語", "𠀀"],
}


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    invalid_rows = [
        (None, None, "forward"),
        (1, "unlabelled words", None),
        (2, "123", "numbers"),
    ]
    return train_language_model(
        with_clashing_columns(make_corpus(spark, rows + rows[:3] + invalid_rows))
    )


def identify(spark, model, texts):
    docs_df = make_corpus(spark, enumerate(texts))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.identify("text")).collect())
    ]


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = VectorSpace(dimensions=256)
    text = " abab ab é "

    def encode(letter: str) -> np.ndarray:
        return 1 - 2.0 * np.unpackbits(
            space.letter_bits(np.array([ord(letter)])).view(np.uint8)
        )

    counts = Counter(zip(text, text[1:], text[2:]))
    expected = sum(
        np.roll(encode(a), 128)
        * np.roll(encode(b), 64)
        * encode(c)
        * (n / counts.total()) ** 0.5
        for (a, b, c), n in counts.items()
    )
    profiles = space.bundle(["other", "Abab, AB: É!"], np.arange(2), 2)
    assert np.allclose(profiles[1], expected, atol=1e-5)


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    predictions = identify(
        spark,
        model,
        [generate_language_text(lang, 100 + n, 4) for n, lang in enumerate(expected)],
    )
    assert [prediction.language for prediction in predictions] == expected
    assert all(0.2 < prediction.score <= 1 for prediction in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        generate_language_text("greek", 1, 5_000)
        + " "
        + generate_language_text("forward", 2, 200_000)
    )
    assert identify(spark, model, [text])[0].language == "forward"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify(
        spark, model, [None, "", " \n", "12 + 3", "😀", "\u0301", "ж"]
    )
    assert [tuple(prediction) for prediction in predictions[:-1]] == [("und", 0.0)] * 6
    assert predictions[-1].language in SYLLABLES and 0 <= predictions[-1].score < 0.2


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_corpus(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert identify(spark, tied_model, ["same words"])[0].language == "a"


def test_empty_tables(spark, model):
    assert identify(spark, model, []) == []
    assert tuple(
        identify(spark, train_language_model(make_corpus(spark, [])), ["words"])[0]
    ) == ("und", 0.0)
