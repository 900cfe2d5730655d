"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over all documents would not fit in a task or prune enough, so each cell has its own:

1. Documents with identical shingle sets are deduplicated into one node and add no further cost.
2. Similar sets are guaranteed to share a signature (``shingle_sets``), which puts them in the same
   cell. A cell too large for one task is split into tiles (``cells``).
3. Each task indexes a tile's count vectors, prunes pairs by their overlap bounds and verifies the
   remaining candidates (``count_tree``).

A link is a pair that meets the similarity threshold. Connected components need only a spanning set
of links, so all pairs in a large near-duplicate cluster are materialized only when listing links.
To count links, each task aggregates the ones it verifies. Sets that are very close to the same
pivot are guaranteed to be linked and are never compared with each other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from orderlake.llm import cells
from orderlake.llm.blocks import iter_blocks, map_blocks
from orderlake.llm.cells import BLOCK_SHINGLES
from orderlake.llm.count_tree import find_similar_sets, sum_similar_weights
from orderlake.llm.shingle_sets import SimilarityConfig
from orderlake.llm.tables import (
    DOCUMENT_KEY,
    drop_documents,
    document_key_columns,
    lookup_join,
    document_join_condition,
    stage,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import broadcast_if_small


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. Rows are distinguished by text, not by id.
    """
    grouped = _Join.prepare(docs, similarity, block_shingles).groups()
    return grouped.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def find_groups_with_link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Compute the ``find_similar_groups`` columns and ``n_links`` (``count_links``) in one join."""
    join = _Join.prepare(docs, similarity, block_shingles)
    grouped = join.groups()
    with_counts = lookup_join(grouped, join.link_counts(), "digest").drop("uses")
    empty_docs = grouped.filter("n_shingles = 0").withColumn("n_links", lit(0))
    component_id = col("first.doc_id").alias("component_id")
    return with_counts.unionByName(empty_docs).select(
        "doc_id", "n_shingles", component_id, "n_links"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-set mapping.

    The pairs have columns ``one`` and ``other``, and their number can grow quadratically. The
    mapping has ``doc_id`` and ``set_id`` for each row with words. Set ids are only meaningful
    within this result.
    """
    join = _Join.prepare(docs, similarity, block_shingles)
    members = lookup_join(
        join.rows, join.nodes.select("digest", "uses", "node"), "digest"
    )
    return join.pairs(), members.select("doc_id", col("node").alias("set_id"))


def count_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Counts are exact, but links are never materialized as rows. Exact duplicates and very close
    sets are counted without pairwise comparison; other near duplicates are compared pairwise. Rows
    without words have no links.
    """
    join = _Join.prepare(docs, similarity, block_shingles)
    link_counts = lookup_join(join.rows, join.link_counts(), "digest").select(
        "doc_id", "n_links"
    )
    return link_counts.union(
        join.rows.filter("n_shingles = 0").select("doc_id", lit(0))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Ties are broken by the smaller text hash, then arbitrarily among rows with the same id and
    text. Rows without words never match, so they are all kept.
    """
    grouped = (
        _Join.prepare(docs, similarity, block_shingles)
        .groups()
        .filter("n_shingles > 0")
    )
    key_counts = grouped.groupBy(
        *DOCUMENT_KEY, (_rank() == col("first")).alias("stays")
    ).count()
    duplicate_keys = stage(key_counts.filter("NOT stays OR count > 1"), "duplicates")
    unique_docs = drop_documents(docs, duplicate_keys)
    keys_to_dedupe = duplicate_keys.filter("stays")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    duplicates = docs.join(
        keys_to_dedupe, document_join_condition(docs, keys_to_dedupe), "left_semi"
    )
    deduped = duplicates.select(
        struct("*").alias("row"), *document_key_columns(duplicates)
    ).dropDuplicates(DOCUMENT_KEY)
    return unique_docs.union(deduped.select("row.*"))


@dataclass(frozen=True)
class _Join:
    """Staged intermediate tables for one similarity join.

    ``rows`` holds each document's shingle set ``digest``, ``nodes`` has one row per distinct set,
    ``members`` has one row per node and cell, and ``texts`` holds the text of every node assigned
    to a cell.
    """

    similarity: SimilarityConfig
    rows: DataFrame
    nodes: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def prepare(
        cls, docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
    ) -> "_Join":
        rows = _build_sketches(docs, similarity)
        nodes = rows.filter("n_shingles > 0").groupBy("digest")
        nodes = nodes.agg(
            F.min("row").alias("node"),
            count("*").alias("uses"),
            F.min(_rank()).alias("first"),
        )
        nodes = stage(nodes, "sets")
        duplicate_sets = nodes.filter("uses > 1").select("digest", "uses", "node")
        duplicate_rows = stage(
            lookup_join(rows, duplicate_sets, "digest")
            .filter("row <> node")
            .select("row"),
            "copies",
        )
        deduped = rows.join(broadcast_if_small(duplicate_rows), "row", "left_anti")
        members = cells.build_cells(
            deduped.withColumnRenamed("row", "node"), block_shingles
        )

        candidates = rows.join(members, rows["row"] == members["node"], "left_semi")
        candidates = broadcast_if_small(
            stage(candidates.select("row", *DOCUMENT_KEY), "candidates")
        )
        texts = docs.join(candidates, document_join_condition(docs, candidates)).select(
            candidates["row"], docs["text"]
        )
        return cls(
            similarity, rows, nodes, members, stage(texts.toDF("node", "text"), "texts")
        )

    def pairs(self) -> DataFrame:
        """Return all links between nodes."""
        members = cells.mark_all_loose(self.members.withColumn("label", col("node")))
        return self._links(
            cells.assign_block_pair_tiles(members), spanning=False
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each set's ``digest`` and ``uses``, and ``n_links`` for any row with that set."""
        node_weights = self.nodes.select("node", col("uses").alias("weight"))
        labelled = _relabel(
            node_weights.withColumn("label", col("node")), self._cliques()
        )
        cliques = labelled.groupBy("label").agg(
            F.sum("weight").alias("inside"), count("*").alias("uses")
        )
        multi_node_cliques = stage(cliques.filter("uses > 1"), "clique-sizes")
        intra_clique = lookup_join(labelled, multi_node_cliques, "label").select(
            "node", "inside"
        )
        cross_clique = self._partners(
            stage(self.members.join(labelled, "node"), "weighed-members")
        )
        n_links = coalesce("inside", "uses") - 1 + coalesce("outside", lit(0))
        by_set = self.nodes.join(intra_clique, "node", "left").join(
            cross_clique, "node", "left"
        )
        return stage(
            by_set.select("digest", "uses", n_links.alias("n_links")), "link-counts"
        )

    def groups(self) -> DataFrame:
        """Return ``rows`` with ``first``, the smallest document sort key in each component."""
        initial_labels = self.nodes.withColumn("label", col("node"))
        labelled = stage(reduce(_relabel, self._merges(), initial_labels), "labels")
        components = labelled.groupBy("label").agg(
            F.min("first").alias("lead"), count("*").alias("uses")
        )
        multi_node = stage(components.filter("uses > 1"), "components")
        representatives = lookup_join(
            labelled.select("digest", "label"), multi_node, "label"
        ).select("digest", "lead")
        first = coalesce("lead", "first").alias("first")
        by_set = self.nodes.join(representatives, "digest", "left").select(
            "digest", "uses", first
        )
        by_set = stage(by_set, "firsts")
        rows = self.rows.select(*DOCUMENT_KEY, "n_shingles", "digest")
        empty_docs = rows.filter("n_shingles = 0").withColumn("first", _rank())
        return lookup_join(rows, by_set, "digest").drop("uses").unionByName(empty_docs)

    def _merges(self) -> list[DataFrame]:
        """Return (node, component) mappings that, applied in order, give each node its component.

        The first pass resolves small cells and connects the dominant component of each large cell.
        If that component is small, as when near duplicates resemble only their original, the next
        pass compares the other members against it. Only members that are still unconnected are
        then compared against the whole cell.
        """
        members = self.members.withColumn("label", col("node"))
        merges = []

        def merge_components(tile_members: DataFrame) -> None:
            merges.append(
                stage(
                    connected_components(self._links(tile_members, spanning=True)),
                    "merges",
                )
            )

        def get_unconnected_cells() -> DataFrame:
            labelled = reduce(_relabel, merges, members.filter("blocks > 1"))
            return cells.filter_unconnected_cells(stage(labelled, "large-cells"))

        merge_components(cells.assign_random_tiles(members))
        remaining = get_unconnected_cells()
        if not (fragmented := cells.filter_fragmented_cells(remaining)).isEmpty():
            merge_components(
                cells.assign_block_pair_tiles(fragmented, among_loose=False)
            )
            remaining = get_unconnected_cells()
        if not remaining.isEmpty():
            merge_components(cells.assign_block_pair_tiles(remaining))
        return merges

    def _cliques(self) -> DataFrame:
        """Return a (node, component) mapping in which every component is a clique.

        Jaccard distance satisfies the triangle inequality, so two sets are linked if both are
        within half the maximum link distance of a pivot set. The pivot's id is the component id.
        """
        percent = (100 + self.similarity.percent + 1) // 2

        def match_pivot(sets: list, nodes: list) -> Iterator[tuple[int, int]]:
            pivot = nodes[0]
            for _, neighbor in find_similar_sets(
                sets, percent, marks=[[node == pivot] for node in nodes]
            ):
                yield nodes[neighbor], pivot

        tile_members = cells.assign_pivot_tiles(self.members.filter("blocks > 1"))
        return stage(
            self._map_tiles(tile_members, ["node"], match_pivot, ["node", "component"]),
            "cliques",
        )

    def _partners(self, members: DataFrame) -> DataFrame:
        """Return ``outside`` for each ``node``: the total weight of linked nodes with other labels.

        A pair of nodes may appear in many tiles. To avoid double counting, it is counted only in
        the first cell they share and, if both are in the same block, only in that block's home tile.
        """
        percent = self.similarity.percent

        def sum_neighbor_weights(
            sets: list, nodes: list, weights: list, *metadata: list
        ) -> Iterator[tuple]:
            exclusion_keys = [
                [*earlier_cells, ("label", label)]
                + ([] if is_home_tile else [("block", block_id)])
                for label, earlier_cells, block_id, is_home_tile in zip(*metadata)
            ]
            totals = sum_similar_weights(
                sets, percent, np.array(weights), exclusion_keys
            )
            return (
                (node, total) for node, total in zip(nodes, totals.tolist()) if total
            )

        tile_members = cells.assign_block_pair_tiles(
            cells.add_earlier_cells(cells.filter_unconnected_cells(members))
        )
        input_cols = ["node", "weight", "label", "earlier", "own", "home"]
        counts = self._map_tiles(
            tile_members, input_cols, sum_neighbor_weights, ["node", "weight"]
        )
        return stage(
            counts.groupBy("node").agg(F.sum("weight").alias("outside")), "partners"
        )

    def _links(self, tile_members: DataFrame, spanning: bool) -> DataFrame:
        """Find the links between labels in each tile, or only a spanning subset if ``spanning``."""
        percent = self.similarity.percent

        def find_links(sets: list, labels: list) -> Iterator[tuple[int, int]]:
            for left, right in find_similar_sets(
                sets, percent, np.array(labels) if spanning else None
            ):
                yield labels[left], labels[right]

        return stage(
            self._map_tiles(tile_members, ["label"], find_links, ["one", "other"]),
            "links",
        )

    def _map_tiles(
        self,
        tile_members: DataFrame,
        input_cols: list[str],
        func: Callable,
        output_cols: list[str],
    ) -> DataFrame:
        """Apply ``func`` to each tile, producing rows with the integer columns ``output_cols``.

        ``func`` receives a tile's shingle sets and ``input_cols``, sorted by the first input column.
        """
        similarity = self.similarity
        columns = ["cell", "tile", *input_cols]

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block in iter_blocks(batches):
                keys = (block[name].to_pylist() for name in columns)
                yield from zip(*keys, similarity.sets(block["text"]))

        def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, tile in groupby(iter_members(batches), itemgetter(0, 1)):
                _, _, *values, sets = map(list, zip(*tile))
                yield from func(sets, *values)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for output_rows in batched(iter_output_rows(batches), 1 << 14):
                yield pa.record_batch(list(np.array(output_rows).T), names=output_cols)

        tiles = (
            tile_members.join(self.texts.dropDuplicates(["node"]), "node")
            .select(*columns, "text")
            .repartition("cell", "tile")
            .sortWithinPartitions("cell", "tile", input_cols[0])
        )
        return tiles.mapInArrow(
            process_partition, ", ".join(f"{name} long" for name in output_cols)
        )


def _rank() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text hash."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = similarity.sets(batch["text"])
        return {name: batch[name] for name in DOCUMENT_KEY} | {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signatures": similarity.signatures(sets),
        }

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, signatures array<long>"
    sketches = map_blocks(
        docs.select(*document_key_columns(docs), "text"), sketch_batch, schema
    )
    return stage(sketches.withColumn("row", monotonically_increasing_id()), "sketches")


def _relabel(labelled: DataFrame, components: DataFrame) -> DataFrame:
    updates = broadcast_if_small(
        components.filter("node <> component").toDF("label", "component")
    )
    joined = labelled.join(updates, "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
