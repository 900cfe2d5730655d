"""Tests for the properties that keep jobs fast on large and skewed data."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from orderlake.operators import components
from orderlake.operators.components import connected_components
from orderlake.operators.joins import find_hot_keys, salted_join
from orderlake.operators.numbering import number_rows
from orderlake.operators.resubmissions import (
    find_matching_pairs,
    find_resubmission_groups,
    to_order_spans,
)
from orderlake.sources.tables import load_table, create_inline_table
from orderlake.sources.writing import append_partitioned, session_settings
from tests.rows import (
    count_row_occurrences,
    data_files,
    make_event,
    physical_plan,
    values,
)

# Lower Spark's size thresholds so that a small table is processed like a large one.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 90,000 rows, a third of which share one ``key``."""
    with session_settings(spark, TINY_CLUSTER_CONF):
        key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
        yield spark.range(0, 90_000, 1, 12).withColumn("key", key)


@pytest.fixture(scope="module")
def partitioned_tables(spark, faulty_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    curated_df = load_table(spark, faulty_tables, "curated_orders")
    append_partitioned(curated_df, str(data_dir / "curated_orders.parquet"))
    # Deliberately corrupt file: any report that does not prune to its own day partition fails on it.
    (
        data_dir / "curated_orders.parquet/year=2026/month=8/day=30/torn.parquet"
    ).write_text("torn")
    return str(data_dir)


def test_hot_key_is_split_when_joining_rows_to_their_aggregate(lopsided):
    joined_df = salted_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    total_df = joined_df.agg(F.sum("count"), F.max("id"))
    assert total_df.collect()[0][0] == 30_000**2 + 60_000
    assert "skew=true" in physical_plan(total_df)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salting_distributes_hot_key_without_adaptive_execution(spark, lopsided, how):
    counts_df = lopsided.groupBy("key").count().filter("key % 2 != 0")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            lopsided, counts_df, ["key"], how, hot=find_hot_keys(lopsided, ["key"])
        )
        assert count_row_occurrences(joined_df) == count_row_occurrences(
            lopsided.join(counts_df, "key", how), *joined_df.columns
        )
        assert (
            max(count_row_occurrences(joined_df.select(spark_partition_id())).values())
            < 12_000
        )


def test_partitioned_write_splits_only_skewed_partition_across_tasks(
    lopsided, tmp_path
):
    df = lopsided.withColumn(
        "day", when(col("key") < 0, 0).otherwise(1 + col("id") % 200)
    )
    append_partitioned(df, str(tmp_path), ["day"])
    assert len(data_files(f"{tmp_path}/day=0")) > 3
    assert len(data_files(str(tmp_path))) < 300


def test_row_numbering_distributes_identical_rows_across_tasks(lopsided):
    numbered = number_rows(lopsided.select("key"), seed=1)
    assert len(count_row_occurrences(numbered.rows, "seq")) == 90_000
    assert count_row_occurrences(numbered.rows, "seq") == count_row_occurrences(
        numbered.numbers
    )
    assert (
        max(
            count_row_occurrences(
                numbered.rows.filter("key < 0").select(spark_partition_id())
            ).values()
        )
        < 20_000
    )
    assert "Sort" not in physical_plan(numbered.rows) and not numbered.rows.inputFiles()


def test_pair_matching_distributes_hot_basket_across_tasks(spark, lopsided):
    literal_cols = {name: lit(value) for name, value in make_event("").items()}
    same_basket_df = spark.range(400).withColumns(
        literal_cols | {"order_id": col("id").cast("string")}
    )
    spans_df = to_order_spans(same_basket_df)
    pairs_per_task = count_row_occurrences(
        find_matching_pairs(spans_df, spans_df).select(spark_partition_id())
    )
    assert (
        pairs_per_task.total() == 400 * 399
        and max(pairs_per_task.values()) < pairs_per_task.total() / 4
    )


def test_resubmission_grouping_avoids_pairwise_join_for_hot_basket(spark):
    literal_cols = {name: lit(value) for name, value in make_event("").items()}
    order_id_col = format_string("order-%06d", "id")
    same_basket_df = spark.range(200_000).withColumns(
        literal_cols | {"order_id": order_id_col}
    )
    groups_df = (
        find_resubmission_groups(same_basket_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert values(groups_df, *groups_df.columns) == [("order-000000", 200_000, 200_000)]


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while any(labels.get(src) != labels.get(dst) for src, dst in edges):
        for src, dst in edges:
            if src != dst:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted(labels.items())


def make_edges_df(spark, edges):
    return create_inline_table(
        spark, ({"a": src, "b": dst} for src, dst in edges), "a int, b int"
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_reference_implementation(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [
        (999, 999)
    ]
    components_df = connected_components(make_edges_df(spark, edges))
    assert values(components_df, "node", "component") == reference_connected_components(
        edges
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    nodes = random.Random(1).sample(range(2_000), 2_000)
    materialize_calls = []
    original_materialize = components.materialize

    def materialize_spy(df, label):
        materialize_calls.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    components_df = connected_components(make_edges_df(spark, zip(nodes, nodes[1:])))
    assert count_row_occurrences(components_df, "component") == {(0,): 2_000}
    assert len(materialize_calls) <= 12
