"""Detect and drop documents that contain benchmark text, including edited or partial copies.

Matching ignores case, punctuation and whitespace. A document leaks a benchmark item if it contains
any passage of that item within the allowed edit distance, regardless of where the passage starts
and ends in the item. The search is implemented in ``passage_index``.

Tasks normalize the benchmark, index it in bounded-size blocks and write the indexes to the shared
directory. Indexes are broadcast one at a time, with one corpus scan each, so document text is never
shuffled. Null or empty text never matches.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.llm.blocks import map_blocks
from orderlake.llm.passage_index import PassageIndex
from orderlake.llm.tables import (
    DOCUMENT_KEY,
    drop_documents,
    document_key_columns,
    stage,
)
from orderlake.llm.words import (
    LETTERS_AND_NUMBERS,
    Folded,
    to_strings,
    get_original_positions,
)
from orderlake.sources.tables import create_inline_table

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, end long, edits long"
)
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for benchmark leak detection.

    A passage is at least ``passage_chars`` consecutive characters of an item (about 13 words by
    default), and a match may differ in up to a fraction ``error_rate`` of them. A shorter item is
    treated as a single passage. Null items and items under ``shortest_item`` characters are
    ignored because they are not evidence of contamination. Each index holds roughly the text of
    ``index_passages`` minimum-length passages and takes about 45 MB by default.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    shortest_item: int = 30
    index_passages: int = 20_000

    def __post_init__(self) -> None:
        if not 1 <= self.q <= min(self.passage_chars, self.shortest_item):
            raise ValueError("A q-gram must fit into every passage.")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("The q-gram lemma needs an error rate below 1 / q.")

    def index(self, items: list[str]) -> PassageIndex:
        """Build an index covering every passage of the given normalized items."""
        return PassageIndex.of(items, self.q, self.error_rate, self.passage_chars)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks`` array, which is empty for a clean document.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Rows with the same id, including
    null, form one item. Each leak is (item_id, start, end, edits): the code point range from the
    first to the last matched passage (end exclusive) and the edit distance of the best match.
    """
    by_item = _find_leak_rows(docs, benchmark, rule).groupBy(*DOCUMENT_KEY, "item_id")
    merged = by_item.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    leaks = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    doc_leaks = stage(merged.groupBy(DOCUMENT_KEY).agg(leaks.alias("leaks")), "leaks")
    doc_keys = docs.select(*document_key_columns(docs))
    join_condition = [
        doc_keys[name].eqNullSafe(doc_leaks[name]) for name in DOCUMENT_KEY
    ]
    return doc_keys.join(doc_leaks, join_condition, "left").select(
        doc_keys["doc_id"], coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks."""
    return drop_documents(docs, _find_leak_rows(docs, benchmark, rule))


def _find_leak_rows(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    texts = docs.select(*document_key_columns(docs), "text")
    indexes = _build_indexes(benchmark, rule)
    blocks = [block for (block,) in indexes.select("block").collect()]
    leak_dfs = [
        _search_block(texts, indexes.filter(col("block") == block)) for block in blocks
    ]
    return reduce(
        DataFrame.union,
        leak_dfs,
        create_inline_table(docs.sparkSession, [], _LEAKS_SCHEMA),
    )


def _build_indexes(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Stage one row per ``block`` of items, with the item ids and index pickled in ``packed``."""

    def normalize_items(items: pa.RecordBatch) -> dict:
        normalized = Folded.of(to_strings(items["text"]), LETTERS_AND_NUMBERS)
        return {"item_id": items["item_id"], "text": normalized.strings()}

    def build_serialized_index(items: pa.Table) -> pa.Table:
        index = rule.index(items["text"].to_pylist())
        serialized = pickle.dumps((items["item_id"].to_pylist(), *index))
        return pa.table({"block": items["block"][:1], "packed": [serialized]})

    items = benchmark.select(col("item_id").cast("long"), "text")
    normalized = map_blocks(items, normalize_items, "item_id long, text string")
    eligible = stage(
        normalized.filter(length("text") >= rule.shortest_item).distinct(), "items"
    )
    [total_chars] = eligible.agg(F.sum(length("text"))).first()
    n_blocks = (total_chars or 0) // (rule.index_passages * rule.passage_chars) + 1
    bucketed = eligible.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    indexes = bucketed.groupBy("block").applyInArrow(
        build_serialized_index, "block long, packed binary"
    )
    return stage(indexes, "indexes", rows_per_file=1)


def _search_block(texts: DataFrame, index_df: DataFrame) -> DataFrame:
    """Stage the leaks for one index block, releasing its broadcast before the next is created."""
    [row] = index_df.select("packed").collect()
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        pickle.loads(row.packed)
    )

    def search_batch(batch: pa.RecordBatch) -> dict:
        item_ids, *index_fields = broadcast_index.value
        leaks = list(
            _iter_leaks(
                to_strings(batch["text"]), PassageIndex(*index_fields), item_ids
            )
        )
        rows, *columns = zip(*leaks) if leaks else [()] * 5
        key_columns = {
            name: batch[name].take(np.array(rows, int)) for name in DOCUMENT_KEY
        }
        return key_columns | dict(zip(["item_id", "start", "end", "edits"], columns))

    try:
        return stage(
            map_blocks(texts, search_batch, _LEAKS_SCHEMA, _BLOCK_BYTES), "block-leaks"
        )
    finally:
        broadcast_index.destroy()


def _iter_leaks(
    texts: list[str], index: PassageIndex, item_ids: list
) -> Iterator[tuple]:
    """Yield (row, item id, start, end, edits) for each leak.

    Texts are concatenated for a single search, with enough padding that no match spans two texts.
    """
    normalized = Folded.of(texts, LETTERS_AND_NUMBERS)
    padding = np.zeros(2 * index.strip, np.uint32)
    segments = [
        x
        for text in np.split(normalized.codes, normalized.bounds[:-1])
        for x in (text, padding)
    ]
    text_offsets = normalized.bounds[:-1] + np.arange(1, len(texts) + 1) * len(padding)
    matches = index.search(np.concatenate(segments))
    rows = (
        np.searchsorted(
            text_offsets, (matches.starts + matches.ends) // 2, side="right"
        )
        - 1
    )

    for row in np.unique(rows).tolist():
        passages, starts, ends, edits = (field[rows == row] for field in matches)
        original_positions = get_original_positions(texts[row], LETTERS_AND_NUMBERS)
        starts = original_positions.take(starts - text_offsets[row], mode="clip")
        ends = original_positions.take(ends - 1 - text_offsets[row], mode="clip") + 1
        matches_by_item = {}
        for i, passage in enumerate(passages):
            matches_by_item.setdefault(item_ids[passage], []).append(i)
        for item_id, indices in matches_by_item.items():
            yield row, item_id, starts[indices].min(), ends[indices].max(), edits[
                indices
            ].min()
