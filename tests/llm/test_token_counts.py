"""Tests for token counts against full-text encoding by the tokenizers library."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm.pre_tokens import PreTokenizer
from orderlake.llm.token_counts import count_tokens, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"it's I'LL 'd don 't 12345 ... Σ İ ß".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |>".split(),
    *[
        "e\u0301",
        "\u0301",
        "😀",
        "漢字",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u200b",
    ],
    *[" ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c"],
]


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("word_bpe_49k.json", 1 << 30),
        ("word_bpe_49k.json", 1000),
        ("byte_bpe_50k.json", 0),
    ],
)
def test_counts_match_tokenizers_library(spark, name, broadcast_bytes):
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        (generate_text(1, 1000) + "\n") * 120,
        "ab" * 5_000,
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (3, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    counts_df = count_tokens(docs, get_tokenizer_path(name), broadcast_bytes)

    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "pattern", [None, r"\p{Lu}?\p{Ll}+|\S", r"\p{L}{1,6}|\S", r"\S+| "]
)
def test_fast_paths_produce_identical_pre_tokens(pattern):
    definition = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    if pattern:
        definition["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": pattern}
    pre_tokenizer = PreTokenizer(definition)
    rng = random.Random(1)
    fragments = [*FRAGMENTS * 10, *"aEstÉ'" * 100, *map(chr, range(0x600))]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    actual = [
        dict(zip(pre_tokens, counts))
        for _, columns in pre_tokenizer.frequencies(pa.array(texts))
        for pre_tokens, counts in zip(
            *(column.to_pylist() for column in columns.values())
        )
    ]
    assert actual == [Counter(pre_tokenizer.cut(text)) for text in texts]


def test_handles_empty_table(spark):
    assert (
        count_tokens(
            make_corpus(spark, []), get_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )
