"""Per-document token counts, computed without materializing token ids.

A tokenizer first splits a text into pre-tokens, then splits each one into subwords independently.
Subwords can therefore be counted once per distinct pre-token in the corpus, joined to per-document
pre-token frequencies, and summed. Frequent pre-tokens use a broadcast join.

Both splitting steps are delegated to the ``tokenizers`` library, so the counts match it exactly.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from orderlake.llm.blocks import iter_blocks
from orderlake.llm.pre_tokens import ADDED, PreTokenizer
from orderlake.llm.tables import BROADCAST_BYTES, lookup_join, stage

# Each distinct word is pre-tokenized only once per block of this size.
_BLOCK_BYTES = 24 << 20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row. Null text counts as empty.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. No
    special tokens, padding or truncation are applied. A special token that appears in the text
    counts as one token.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = PreTokenizer(config)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        json.dumps({"model": config["model"]})
    )

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            for rows, columns in pre_tokenizer.frequencies(block["text"]):
                sizes = (
                    pc.binary_length(block["text"][rows]).fill_null(0).cast(pa.int64())
                )
                yield pa.record_batch(
                    {"doc_id": block["doc_id"][rows], "n_bytes": sizes} | columns
                )

    counts_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        count_pre_tokens,
        "doc_id long, n_bytes long, pre_token array<string>, frequency array<int>",
    )
    counts_df = stage(
        counts_df.withColumn("row", monotonically_increasing_id()), "pre-tokens"
    )

    grouped = counts_df.select(explode("pre_token").alias("pre_token")).groupBy(
        "pre_token"
    )
    vocabulary = grouped.agg(F.count("*").alias("uses")).withColumn(
        "pieces", _count_subwords(model_bc)
    )
    exploded_df = counts_df.select("row", inline(arrays_zip("pre_token", "frequency")))
    totals_df = (
        lookup_join(
            exploded_df, stage(vocabulary, "vocabulary"), "pre_token", broadcast_bytes
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("n_tokens"))
    )
    return counts_df.join(totals_df, "row", "left").select(
        "doc_id", "n_bytes", coalesce("n_tokens", lit(0)).alias("n_tokens")
    )


def _count_subwords(model_bc: Broadcast) -> Column:
    """Count the subwords that the tokenizer model produces for the ``pre_token`` column."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = Tokenizer.from_str(model_bc.value).model.tokenize
        for batch in batches:
            pre_tokens = batch.to_numpy(zero_copy_only=False)
            yield pa.array(
                [1 if token == ADDED else len(tokenize(token)) for token in pre_tokens],
                pa.int64(),
            )

    return arrow_udf(count, "long")("pre_token")
