"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderlake.llm.secret_scan import (
    CHARACTER_CLASSES,
    KINDS,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.rows import physical_plan

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token PassWord api_key APIKEY ſecret toKen AKIA AKIAQ7 abc abcdef 0f9e8d7c6b5a".split(),
    *["QW3RT5YU7IO9PA1S", "=", "=", ":", " ", '"', "'", "\n", "😀", "é", "\ufeff", "."],
]
RANDOM_KEY = "q7Zp2Lx9Vt4Rb8Nc1Kd6Wf3Hs5Jm0Gy"


def by_patterns(text: str | None) -> list[tuple]:
    text = text or ""
    matches_by_kind = [
        [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted(
        (m.start(), rank, m.end())
        for rank, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(KINDS[rank], start, end) for start, rank, end in spans]


def scan(spark, texts, **options) -> list[list[tuple]]:
    result = scan_secrets(
        with_clashing_columns(make_corpus(spark, enumerate(texts))), **options
    )
    return [list(map(tuple, row.secrets)) for row in sorted(result.collect())]


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(count)]


def test_pattern_spans_match_python_regex(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdef",
        "😀 token = '" + "a1" * 12,
        *generate_fuzz_texts(400),
    ]
    findings = [
        [span for span in spans if span[0] != "entropy"] for spans in scan(spark, texts)
    ]
    assert findings == list(map(by_patterns, texts))
    assert {kind for spans in findings for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_scans_and_redacts_long_text_with_many_secrets(spark):
    text = "".join(f"é{generate_text(n, 15)} passwd={n:07d} " for n in range(10_000))
    assert scan(spark, [text]) == [by_patterns(text)]
    [row] = redact_secrets(make_corpus(spark, [(1, text)]), "#").collect()
    assert row.text == re.sub(r"passwd=\d+", "#", text)


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 66)], k=rng.randint(width, 90)
            )
        )
        for _ in range(40)
    ]
    docs = make_corpus(spark, enumerate(texts))
    entropy_df = docs.select("text", peak_entropy(col("text"), characters))
    for text, peak in entropy_df.collect():
        window_counts = (
            Counter(text[i : i + width]) for i in range(len(text) - width + 1)
        )
        entropies = (
            -sum(n / width * math.log2(n / width) for n in counts.values())
            for counts in window_counts
        )
        assert peak == pytest.approx(max(entropies), abs=1e-9)


def test_detects_random_keys_by_entropy(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=40))
        for char_class in CHARACTER_CLASSES
        for _ in range(50)
    ]
    findings = scan(spark, [f"é {key} and on" for key in keys])
    assert sum(("entropy", 2, 42) in spans for spans in findings) >= len(keys) - 3
    assert scan(spark, ["z" * 500 + RANDOM_KEY]) == [[("entropy", 0, 531)]]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    benign_texts = [
        "AbstractQuickBrownFoxJumpsOverLazyDogFactory",
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        f"sha256-{RANDOM_KEY}",
        "https://site.org/2026/why-quick-brown-foxes-jump-over-15-lazy-dogs",
        "31415926535897932384626",
        generate_text(1, 2000),
    ]
    assert scan(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(scan(spark, [benign_texts[0], benign_texts[2]], allow_list=()))
    allow_all_findings = scan(spark, [f"token: {RANDOM_KEY}"], allow_list=["."])
    assert allow_all_findings == [[("assign", 0, 38)]]


@pytest.mark.parametrize(("size", "share"), [(24, 0.94), (32, 0.98), (40, 0.99)])
def test_detects_lowercase_alphanumeric_keys(spark, size, share):
    # The keys are synthetic test data.
    rng = random.Random(size)
    alphabet = string.ascii_lowercase + string.digits
    findings = scan(spark, ["".join(rng.choices(alphabet, k=size)) for _ in range(500)])
    assert sum(("entropy", 0, size) in spans for spans in findings) >= share * len(
        findings
    )


def test_detects_key_adjacent_to_allow_listed_segment(spark):
    # The key, UUID and paths are synthetic test data.
    uuid = "3F2504E0-4F89-41D3-9A0C-0305E82C3301"
    allowed_segments = [
        uuid,
        "example",
        "my_Placeholder",
        "12345678",
        f"sha1-{RANDOM_KEY[:27]}",
    ]
    texts = [f"é {segment}/{RANDOM_KEY} ok" for segment in allowed_segments] + [
        f"{RANDOM_KEY}_{uuid}"
    ]
    redacted = sorted(
        redact_secrets(make_corpus(spark, enumerate(texts)), "#").collect()
    )
    assert [row.text for row in redacted] == [
        f"é {segment}# ok" for segment in allowed_segments
    ] + [f"#{uuid}"]
    assert scan(spark, [f"{RANDOM_KEY}EXAMPLE", f"Files/{uuid}/example"]) == [[], []]


def test_redaction_removes_exactly_the_detected_spans(spark):
    texts = [*EDGE_CASE_TEXTS, f"a {RANDOM_KEY}\ufeff😀", *generate_fuzz_texts(100)]
    docs = with_clashing_columns(make_corpus(spark, enumerate(texts)))
    redacted = sorted(redact_secrets(docs, "█").collect())
    assert_clashing_columns_preserved(redacted)
    for text, spans, row in zip(texts, scan(spark, texts), redacted, strict=True):
        secret_offsets = {i for _, start, end in spans for i in range(start, end)}
        expected = text and "".join(
            char for i, char in enumerate(text) if i not in secret_offsets
        )
        assert (row.text and row.text.replace("█", "")) == expected
        assert ("█" in (row.text or "")) == bool(spans)


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    result = scan_secrets(make_corpus(spark, [(None, "token=abcdef")] * 2))
    assert [(row.doc_id, len(row.secrets)) for row in result.collect()] == [
        (None, 1)
    ] * 2
    assert scan(spark, []) == redact_secrets(make_corpus(spark, [])).collect() == []


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    for result in (scan_secrets(docs), redact_secrets(docs)):
        assert not re.search("Python|Arrow|Exchange", physical_plan(result))
