"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from orderlake.sources.tables import create_inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two  words",
    "12 + 34 = 46",
    "no\u00a0break\u2003space\x1cstays\x85inside",
    "İstanbul Straße ΟΔΥΣΣΕΥΣ 😀 e\u0301 漢字 \ufeff\x00",
]

# Column names that the operators use internally, which input columns could collide with.
CLASHING_NAMES = """
    anchor cell copies count depth digest document draw first found key label leaks node order owner
    range rate row score secrets size source_key spans start terms text_hash toxic uses weight
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int | str, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    return create_inline_table(spark, [dict(zip(names, row)) for row in rows], schema)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text) tuples, optionally followed by lang and source."""
    docs_df = table(spark, "doc_id long, text string, lang string, source string", rows)
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
