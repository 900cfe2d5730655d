"""Exact substring deduplication using suffix automata built from reference shards.

A window is a fixed-length sequence of words. It is a duplicate if the same words start earlier,
either in a document with a smaller id or in the same document. Text is matched against the
automaton of earlier text, and wherever the matching statistic reaches the window length, the
maximal span is removed.

Matching all text against all shards would be quadratic, so text is only routed to candidate shards:

1. A window's anchor (minimizer) is its n-gram with the smallest hash; equal windows have equal
   anchors. An anchor's owner is the earliest document that contains it.
2. The segments in which a document owns repeated anchors form its reference shard. Other segments
   with those anchors are queries, and are matched against that shard's automaton.
3. The most heavily queried automata are broadcast, up to a size budget, so their queries need no
   shuffle. Queries for the remaining shards are shuffled to tasks that build those automata.
4. Windows that share only an anchor with the owner may still duplicate each other. They are
   processed in another pass with the whole window as the anchor.

Hashes are only used for routing. The automata compare the actual words, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    lpad,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from orderlake.llm.arrays import hash_windows, concat_ranges, find_run_offsets
from orderlake.llm.blocks import iter_blocks, map_blocks, map_texts
from orderlake.llm.suffix_automaton import SuffixAutomaton
from orderlake.llm.tables import (
    select_within_budget,
    document_key_columns,
    lookup_join,
    stage,
)
from orderlake.llm.words import Words, to_utf8_bytes
from orderlake.operators.joins import broadcast_if_small

WINDOW_WORDS = 20
AUTOMATA_BYTES = 48 << 20

_ANCHOR_FRACTION = 0.4
_AUTOMATON_BYTES_PER_WORD = 500
_STREAMED_BYTES_PER_TASK = 1 << 18
_STREAMED_PER_REFERENCE_BYTE = 16

_PASSAGE_KEY = ["document", "start"]
_VERDICTS_SCHEMA = "document binary, start long, end long, text binary"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


class _Segment(NamedTuple):
    """Consecutive windows of a document whose anchors have the same owner."""

    owner: bytes
    salt: int
    document: bytes
    start: int
    text: bytes


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, automata_bytes: int = AUTOMATA_BYTES
) -> DataFrame:
    """Remove duplicate windows, along with their trailing whitespace, from ``text``.

    Adds or replaces ``n_words`` (counted before removal), ``n_removed``, and ``removed``: the
    maximal spans as (start, end) word offsets, end exclusive. Duplicates are detected on the
    original input. A null text stays null and has no words. Null ids sort last, and texts sharing
    an id are ordered by hash. Rows with the same id and text count as one document, so they all
    get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    document_key, passages = _documents_to_passages(docs)
    spans = _find_duplicate_spans(passages, window, automata_bytes)
    result = map_texts(
        docs["text"], _remove_spans, _DEDUP_RESULT_SCHEMA, spans["spans"]
    )
    joined = docs.join(spans, document_key == spans["document"], "left")
    output_columns = {
        name: result[name] for name in ("text", "n_words", "n_removed", "removed")
    }
    return joined.withColumns(output_columns).drop(spans["document"], spans["spans"])


def _documents_to_passages(docs: DataFrame) -> tuple[Column, DataFrame]:
    """Return a binary document key that sorts earliest first, and one passage per document.

    The key is shuffled with every anchor, so it only includes the text hash if ids are not unique.
    """
    doc_id, text_hash = document_key_columns(docs)
    unsigned_id = coalesce(doc_id, lit(2**63 - 1)).bitwiseXOR(-(2**63))
    ids_unique = docs.groupBy(unsigned_id).count().filter("count > 1").isEmpty()
    key_parts = [unsigned_id] if ids_unique else [unsigned_id, text_hash]
    key = unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))
    passages = docs.select(key, lit(0).cast("long"), docs["text"].cast("binary"))
    passages = passages.toDF(*_PASSAGE_KEY, "text")
    return key, (
        passages
        if ids_unique
        else stage(passages.dropDuplicates(_PASSAGE_KEY), "documents")
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, automata_bytes: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of each ``document`` with duplicates."""
    all_duplicates = None
    anchor_words = max(1, round(window * _ANCHOR_FRACTION))
    while all_duplicates is None or not passages.isEmpty():
        segments = _build_segments(
            passages, _build_routes(passages, window, anchor_words), window
        )
        verdicts = stage(_match_segments(segments, window, automata_bytes), "verdicts")
        duplicates = verdicts.filter(col("text").isNull())
        all_duplicates = (
            duplicates if all_duplicates is None else all_duplicates.union(duplicates)
        )
        passages = verdicts.filter(col("text").isNotNull()).drop("end")
        anchor_words = window
    spans = sort_array(collect_list(struct("start", "end")))
    return stage(
        all_duplicates.groupBy("document").agg(spans.alias("spans")), "repeats"
    )


def _build_routes(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each passage's runs of windows with a repeated anchor, and that anchor's owner."""

    def compute_anchors(block: pa.RecordBatch) -> dict:
        anchors = _select_anchors(
            Words.of(to_utf8_bytes(block["text"])), window, anchor_words
        )
        return {name: block[name] for name in _PASSAGE_KEY} | anchors

    schema = "document binary, start long, anchor array<long>, first array<int>, count array<int>"
    runs = stage(map_blocks(passages, compute_anchors, schema), "anchors").select(
        *_PASSAGE_KEY, inline(arrays_zip("anchor", "first", "count"))
    )
    owners = runs.groupBy("anchor").agg(
        F.min("document").alias("owner"), F.count("*").alias("uses")
    )
    candidates = lookup_join(
        runs, stage(owners.filter(col("uses") > 1), "owners"), "anchor"
    )
    routes = sort_array(collect_list(struct("first", "count", "owner")))
    return stage(candidates.groupBy(_PASSAGE_KEY).agg(routes.alias("routes")), "routes")


def _select_anchors(
    words: Words, window: int, anchor_words: int
) -> dict[str, pa.Array]:
    """Return each text's runs of consecutive windows that share an anchor position."""
    hashes = hash_windows(words.hashes(), anchor_words)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_words + 1
    while step := min(n_covered, n_candidates - n_covered):
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step

    windows = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    anchor_positions = minimizers[windows].astype(np.uint32)
    run_offsets = find_run_offsets(anchor_positions)
    run_starts = windows[run_offsets[:-1]]
    offsets = np.searchsorted(run_starts, words.bounds)
    columns = {
        "anchor": hashes[anchor_positions[run_offsets[:-1]]].view(np.int64),
        "first": (run_starts - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        "count": np.diff(run_offsets).astype(np.int32),
    }
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _build_segments(passages: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract the text of each route, merging adjacent routes with the same owner."""

    def extract_segments(block: pa.RecordBatch) -> dict:
        words = Words.of(to_utf8_bytes(block["text"]))
        rows = pc.list_parent_indices(block["routes"]).to_numpy()
        first, count, owner = (
            arr.to_numpy(False) for arr in block["routes"].flatten().flatten()
        )
        mergeable = (
            (np.diff(rows) == 0)
            & (np.diff(first) == count[:-1])
            & (owner[1:] == owner[:-1])
        )
        is_first = np.append(True, ~mergeable)
        is_last = np.append(~mergeable, True)
        rows = rows[is_first]
        start = first[is_first]
        end = (first + count)[is_last] + window - 1
        word_offsets = words.bounds[rows]
        byte_ranges = zip(
            words.starts[word_offsets + start], words.ends[word_offsets + end - 1]
        )
        return {
            "owner": owner[is_first],
            "document": block["document"].take(rows),
            "start": block["start"].to_numpy()[rows] + start,
            "words": end - start,
            "text": [words.data[left:right].tobytes() for left, right in byte_ranges],
        }

    routed = passages.join(routes, _PASSAGE_KEY)
    schema = "owner binary, document binary, start long, words long, text binary"
    return stage(map_blocks(routed, extract_segments, schema), "stretches")


def _match_segments(segments: DataFrame, window: int, automata_bytes: int) -> DataFrame:
    """Match all segments, returning duplicate spans with null text and unresolved ones with text."""
    in_shard = col("document") == col("owner")
    size = octet_length("text")
    memory = size + col("words") * _AUTOMATON_BYTES_PER_WORD
    shards = segments.groupBy("owner").agg(
        F.sum(when(in_shard, size)).alias("size"),
        F.sum(when(in_shard, memory)).alias("memory"),
        F.sum(when(~in_shard, size)).alias("streamed"),
    )
    shards = stage(shards.filter(col("streamed") > 0), "shards")
    priority = col("streamed") / col("memory")
    is_broadcast, _ = select_within_budget(
        shards, priority, col("memory"), automata_bytes
    )
    broadcast_owners = broadcast(shards.filter(is_broadcast).select("owner"))

    references = segments.filter(in_shard)
    queries = segments.filter(~in_shard)
    broadcast_verdicts = _match_with_broadcast(
        references.join(broadcast_owners, "owner"),
        queries.join(broadcast_owners, "owner"),
        window,
    )
    remaining = references.unionByName(
        queries.join(broadcast_owners, "owner", "left_anti")
    )
    return broadcast_verdicts.union(
        _match_with_shuffle(remaining, shards.filter(~is_broadcast), window)
    )


def _match_with_broadcast(
    references: DataFrame, queries: DataFrame, window: int
) -> DataFrame:
    """Match queries against broadcast automata. The caller must check the shards' total size."""
    automata = {}
    for owner, text in references.select("owner", "text").collect():
        automata.setdefault(bytes(owner), SuffixAutomaton()).add(bytes(text).split())
    sc = references.sparkSession.sparkContext
    automata_bc = sc.broadcast(
        {owner: vars(automaton) for owner, automaton in automata.items()}
    )

    def match_partition(segments: Iterator[_Segment]) -> Iterator[tuple]:
        for segment in segments:
            yield from _match_segment(
                segment, SuffixAutomaton(**automata_bc.value[segment.owner]), window
            )

    unsalted = queries.withColumn("salt", lit(0)).select(*_Segment._fields)
    return unsalted.mapInArrow(
        lambda batches: _verdicts_to_batches(
            match_partition(_batches_to_segments(batches))
        ),
        _VERDICTS_SCHEMA,
    )


def _match_with_shuffle(
    segments: DataFrame, shards: DataFrame, window: int
) -> DataFrame:
    """Co-partition shards with their queries and match them, salting hot shards across tasks."""
    bytes_per_replica = col("size") * _STREAMED_PER_REFERENCE_BYTE
    n_tasks = ceil(
        col("streamed") / greatest(bytes_per_replica, lit(_STREAMED_BYTES_PER_TASK))
    )
    hot_shards = shards.select("owner", n_tasks.alias("salts")).filter("salts > 1")
    n_salts = coalesce("salts", lit(1))
    all_salts = sequence(lit(0), n_salts - 1)
    query_salt = pmod(xxhash64(*_PASSAGE_KEY), n_salts)
    salts = when(col("document") == col("owner"), all_salts).otherwise(
        array(query_salt)
    )

    def match_partition(sorted_segments: Iterator[_Segment]) -> Iterator[tuple]:
        for (owner, salt), group in groupby(
            sorted_segments, attrgetter("owner", "salt")
        ):
            automaton = SuffixAutomaton()
            for segment in group:
                verdicts = _match_segment(segment, automaton, window)
                yield from verdicts if salt == 0 or segment.document != owner else ()

    return (
        segments.join(broadcast_if_small(hot_shards), "owner", "left")
        .withColumn("salt", explode(salts))
        .select(*_Segment._fields)
        .repartition("owner", "salt")
        .sortWithinPartitions("owner", "salt", *_PASSAGE_KEY)
        .mapInArrow(
            lambda batches: _verdicts_to_batches(
                match_partition(_batches_to_segments(batches))
            ),
            _VERDICTS_SCHEMA,
        )
    )


def _match_segment(
    segment: _Segment, automaton: SuffixAutomaton, window: int
) -> list[tuple]:
    """Match a query segment against the automaton, or add a reference segment to it.

    The owner is the earliest document with the anchor, so its windows are resolved immediately.
    """
    words = segment.text.split()
    in_shard = segment.document == segment.owner
    lengths = automaton.add(words) if in_shard else automaton.matching_statistics(words)
    verdicts, start = [], 0
    for is_duplicate, run in groupby(
        length >= window for length in lengths[window - 1 :]
    ):
        next_start = start + len(list(run))
        end = next_start + window - 1
        if is_duplicate or not in_shard:
            text = None if is_duplicate else b" ".join(words[start:end])
            verdicts.append(
                (segment.document, segment.start + start, segment.start + end, text)
            )
        start = next_start
    return verdicts


def _batches_to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
    for block in iter_blocks(batches):
        yield from map(_Segment, *(column.to_pylist() for column in block.columns))


def _verdicts_to_batches(verdicts: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    types = {
        "document": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "text": pa.binary(),
    }
    for rows in batched(verdicts, 2048):
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(types))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    encoded_texts = to_utf8_bytes(texts)
    words = Words.of(encoded_texts)
    results = []
    offset = 0
    for row, (text, row_spans) in enumerate(zip(encoded_texts, spans.to_pylist())):
        starts = np.append(
            words.starts[slice(*words.bounds[row : row + 2])] - offset, len(text)
        )
        removed = _merge_spans(row_spans or [])
        boundaries = [
            0,
            *(starts[span[key]] for span in removed for key in ("start", "end")),
            None,
        ]
        deduplicated = b"".join(
            text[left:right] for left, right in batched(boundaries, 2)
        )
        results.append(
            {
                "text": (
                    deduplicated.decode(errors="replace")
                    if texts[row].is_valid
                    else None
                ),
                "n_words": len(starts) - 1,
                "n_removed": sum(span["end"] - span["start"] for span in removed),
                "removed": removed,
            }
        )
        offset += len(text) + 1
    count_fields = dict.fromkeys(["n_words", "n_removed"], pa.int64())
    spans_type = pa.list_(pa.struct(dict.fromkeys(["start", "end"], pa.int64())))
    return pa.array(
        results, pa.struct({"text": pa.string(), **count_fields, "removed": spans_type})
    )


def _merge_spans(sorted_spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged
