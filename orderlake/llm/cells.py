"""Partition the candidate comparisons of a set similarity join across tasks.

A *node* is a distinct set, and a *cell* is a group of candidate nodes. Every similar pair shares
a cell. A *tile* is the group of nodes that one task compares at once. A small cell is a single
tile, while a larger cell is split into *blocks* of bounded size that are combined into tiles. A
node's ``label`` identifies its current connected component. The ``crowd`` column describes a
cell's largest component, and ``loose`` flags the members outside it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from orderlake.functions.draws import random_int
from orderlake.llm.shingle_sets import get_signature_level, count_spare_signatures
from orderlake.llm.tables import select_within_budget, lookup_join, stage
from orderlake.operators.joins import MAX_BROADCAST_ROWS

BLOCK_SHINGLES = 1 << 16

_MIN_BLOCK_SIZE = 8
_PARTS_PER_BLOCK = 6
_ROW_OVERHEAD_SHINGLES = 128
_SAMPLE_ONE_IN = 64

# A cell's largest component is small if the rest fills more than this many times as many blocks.
_SMALL_COMPONENT_THRESHOLD = 8


def build_cells(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return each ``node`` of each multi-node ``cell``, with the cell's ``size`` and ``blocks``.

    Each node drops as many of its most frequent signatures as it has spares, which removes those
    caused by boilerplate. For each remaining signature, it joins the cell of a low-ID node with
    that signature. Near-duplicates thus share only a few cells, however many signatures match.
    """
    level = get_signature_level(col("signature"))
    frequency_window = Window.partitionBy("node", level).orderBy(
        desc("uses"), "signature"
    )
    shared = _find_shared_signatures(nodes).repartition("node")
    ranked = shared.withColumn("place", row_number().over(frequency_window))
    pruned = ranked.filter(col("place") > count_spare_signatures(level)).select(
        "cell", "node", "n_shingles"
    )
    members = stage(pruned.distinct(), "members")

    blocks_by_size = ceil(
        F.sum(col("n_shingles") + _ROW_OVERHEAD_SHINGLES) / block_shingles
    )
    num_blocks = least(blocks_by_size, ceil(count("*") / _MIN_BLOCK_SIZE))
    cells = members.groupBy("cell").agg(
        count("*").alias("uses"), num_blocks.alias("blocks")
    )
    candidates = lookup_join(members, stage(cells.filter("uses > 1"), "cells"), "cell")
    return candidates.select("cell", "node", "blocks", col("uses").alias("size"))


def _find_shared_signatures(nodes: DataFrame) -> DataFrame:
    """Return each node's shared signatures with their ``cell`` and frequency (``uses``).

    Both values only need to be consistent across nodes with the same signature, so for frequent
    signatures they are taken from a sample and broadcast. All other signatures are shuffled once
    and counted, and none of them is frequent enough to cause significant skew.
    """

    def explode_signatures(df: DataFrame) -> DataFrame:
        return df.select("node", "n_shingles", explode("signatures").alias("signature"))

    sample = nodes.filter(random_int(_SAMPLE_ONE_IN, 0, "sample", "node") == 0)
    estimated_count = (count("*") * _SAMPLE_ONE_IN).alias("uses")
    sample_stats = (
        explode_signatures(sample)
        .groupBy("signature")
        .agg(F.min("node").alias("cell"), estimated_count)
    )
    sample_stats = stage(
        sample_stats.filter(col("uses") > 2 * _SAMPLE_ONE_IN), "signatures"
    )
    within_budget, _ = select_within_budget(
        sample_stats, col("uses"), lit(1), MAX_BROADCAST_ROWS
    )
    frequent = broadcast(sample_stats.filter(within_budget))

    signature_window = Window.partitionBy("signature")
    exact_stats = {
        "cell": F.min("node").over(signature_window),
        "uses": count("*").over(signature_window),
    }
    rare = (
        explode_signatures(nodes)
        .join(frequent, "signature", "left_anti")
        .withColumns(exact_stats)
    )
    return rare.filter("uses > 1").unionByName(
        explode_signatures(nodes).join(frequent, "signature")
    )


def assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each member one ``tile`` in a single-block cell, or two random tiles otherwise.

    The tiles overlap, so they connect a large cluster of mutually similar sets at linear cost.
    """
    num_parts = least(
        col("blocks") * _PARTS_PER_BLOCK, ceil(col("size") / _MIN_BLOCK_SIZE)
    )
    random_tiles = array(
        *(
            random_int(num_parts, seed, "part", "node") + seed * num_parts
            for seed in (0, 1)
        )
    )
    tiles = when(col("blocks") > 1, random_tiles).otherwise(lit([0]))
    return members.withColumn("tile", explode(tiles))


def assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to one ``tile`` with its pivot, the lowest-ID node of its largest cell.

    A pivot therefore has the lowest ID in each of its tiles. These tiles form a new ``cell``
    identified by the pivot's ID.
    """
    pivots = members.groupBy("cell").agg(
        F.min("node").alias("pivot"), count("*").alias("uses")
    )
    candidates = lookup_join(members, stage(pivots, "pivots"), "cell")
    selected_pivots = candidates.groupBy("node").agg(
        F.max(struct("size", "pivot", "blocks")).alias("of")
    )
    tile = random_int(col("of.blocks"), 0, "block", "node").alias("tile")
    assignments = selected_pivots.select(col("of.pivot").alias("cell"), tile, "node")
    return assignments.withColumn("node", explode(array("node", "cell"))).distinct()


def filter_unconnected_cells(members: DataFrame) -> DataFrame:
    """Keep cells with multiple components, flagging members outside the largest as ``loose``."""
    component_sizes = members.groupBy("cell", "label").count()
    cells = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "label")).alias("crowd"), F.sum("count").alias("uses")
    )
    largest_fraction = col("crowd.count") / col("uses")
    return lookup_join(
        members, stage(cells.filter(largest_fraction < 1), "crowds"), "cell"
    ).withColumns(
        {
            "loose": col("label") != col("crowd.label"),
            "loose_blocks": ceil(col("blocks") * (1 - largest_fraction)),
            "crowd_blocks": ceil(col("blocks") * largest_fraction),
        }
    )


def filter_fragmented_cells(members: DataFrame) -> DataFrame:
    """Restrict ``filter_unconnected_cells`` output to cells whose largest component is small."""
    return members.filter(
        col("loose_blocks") > col("crowd_blocks") * _SMALL_COMPONENT_THRESHOLD
    )


def mark_all_loose(members: DataFrame) -> DataFrame:
    """Flag every member as ``loose``, with block count columns as in ``filter_unconnected_cells``."""
    return members.withColumns(
        {"loose": lit(True), "loose_blocks": col("blocks"), "crowd_blocks": lit(0)}
    )


def add_earlier_cells(members: DataFrame) -> DataFrame:
    """Add an ``earlier`` column listing the node's cells with a lower ID than the current cell."""
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return members.withColumn("earlier", collect_list("cell").over(preceding_window))


def assign_block_pair_tiles(members: DataFrame, among_loose: bool = True) -> DataFrame:
    """Replicate members into one ``tile`` per pair of blocks to compare.

    Each block of ``loose`` members is paired with every block of the largest component. With
    ``among_loose``, it is also paired with the other loose blocks, and exactly one of its tiles is
    flagged as its ``home``. The ``own`` column holds each member's block.
    """
    is_loose = col("loose")
    loose_blocks = col("loose_blocks")
    total_blocks = loose_blocks + col("crowd_blocks")
    own_block = when(is_loose, random_int(loose_blocks, 0, "block", "node")).otherwise(
        random_int(col("crowd_blocks"), 0, "block", "node") + loose_blocks
    )
    start_block = when(is_loose & (not among_loose), loose_blocks).otherwise(0)
    other_blocks = sequence(
        start_block, when(is_loose, total_blocks).otherwise(loose_blocks) - 1
    )
    paired = members.withColumn("own", own_block).withColumn(
        "other", explode(other_blocks)
    )
    tile = least("own", "other") * total_blocks + greatest("own", "other")
    # Any tile containing a block covers its internal pairs, so only a sole block needs a self-pair.
    is_required = (col("own") != col("other")) | (total_blocks == 1)
    is_home = col("other") == (col("own") + 1) % total_blocks
    return paired.filter(is_required).withColumns({"tile": tile, "home": is_home})
