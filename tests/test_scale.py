"""Tests for the optimisations that keep jobs fast and balanced on large, skewed exports."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickworth.operators import skew
from clickworth.operators.graph import connected_components
from clickworth.operators.ranking import (
    with_global_row_number,
    with_exclusive_prefix_sum,
)
from clickworth.presets import COBALT_WREN
from clickworth.queries import stages
from clickworth.queries.catalog import QUERIES
from clickworth.sources.scratch import materialize
from tests.comparing import (
    assert_tables_equal,
    run_reference_sql,
    executed_plan,
    to_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share one key."""
    return spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")


def test_salted_group_totals_match_window_aggregation(skewed):
    salted_df = skew.with_group_totals(
        skewed, ["key"], ["id"], F.sum("id").alias("all")
    )
    assert_tables_equal(
        salted_df,
        skewed.select(
            "key", "id", F.sum("id").over(Window.partitionBy("key")).alias("all")
        ),
    )


def test_salting_distributes_hot_key_across_partitions(skewed):
    salted_df = skew.with_group_totals(
        skewed, ["key"], ["id"], F.sum("id").alias("all")
    )
    partition_sizes = [
        size
        for _, size in salted_df.groupBy(F.spark_partition_id())
        .agg(F.count("all"))
        .collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 8


def test_aqe_splits_partitions_still_skewed_after_salting(spark, configure):
    size_options = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "300",
            **{f"spark.sql.adaptive.{option}": "8k" for option in size_options},
        }
    )
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "IF(id % 50 = 0, id, -1) AS key"
    )
    salted_df = skew.with_group_totals(df, ["key"], ["id"], F.sum("id").alias("all"))
    assert "skew=true" in executed_plan(
        salted_df.agg(F.sum(F.col("id") / (F.col("all") + 1)))
    )


def test_only_large_groups_are_replicated_across_salts(skewed):
    replicated_df = skew.explode_salts(skewed.groupBy("key").agg(skew.salt_mask("id")))
    assert replicated_df.count() == 10_000 + skew.NUM_SALTS


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, monkeypatch):
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS double")
    broadcast_join_df = skew.join_lookup(skewed, lookup_df, ["key"], ["id"])
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    shuffle_join_df = skew.join_lookup(skewed, lookup_df, ["key"], ["id"])
    assert "Broadcast" in executed_plan(broadcast_join_df)
    assert "Broadcast" not in executed_plan(shuffle_join_df)
    assert_tables_equal(broadcast_join_df, shuffle_join_df)


def test_row_numbers_and_prefix_sums_avoid_single_partition(spark):
    df = spark.range(5000).selectExpr("id", "id * 7919 % 5000 AS score")
    ranked_df = with_global_row_number(df, [F.desc("score")])
    assert ranked_df.filter("position != 5000 - score").isEmpty()
    assert "SinglePartition" not in executed_plan(ranked_df)
    prefix_sum_df = with_exclusive_prefix_sum(
        df, [F.asc("score")], F.col("score"), "before"
    )
    assert prefix_sum_df.filter("before != score * (score - 1) / 2").isEmpty()


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    node_ids = [f"n{number}" for number in random.Random(1).sample(range(10**6), 6000)]
    chain = node_ids[:3000]
    star = node_ids[3000:5000]
    pairs = node_ids[5000:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edge_table = pa.table(list(zip(*edges)), names=["node", "neighbour"])
    components_df = (
        connected_components(spark.createDataFrame(edge_table))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_allocation_scans_each_export_once_with_pushdown_and_column_pruning(
    spark, small_exports
):
    plan = executed_plan(stages.query_page_rollup(spark, small_exports))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    (search_scan,), (events_scan,) = (
        [scan for scan in scans if name in scan]
        for name in ("search_export", "analytics_export")
    )
    assert (
        "GreaterThanOrEqual(data_date,2024-01-02)" in search_scan
        and "GreaterThan(clicks,0)" in search_scan
    )
    assert "impressions" not in search_scan and "country" not in search_scan
    assert "In(event_date, [20240102," in events_scan
    assert not re.search("geo|operating_system|transaction_id|load_date", events_scan)
    assert not re.search(
        "Python|Cartesian|NestedLoop|Window|SinglePartition|lambda", plan
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir", "") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "name",
    [
        "keyword_attribution",
        "keyword_revenue",
        "revenue_per_click",
        "url_mismatches",
        "period_over_period",
    ],
)
def test_results_match_reference_with_many_partitions(spark, exports, name):
    assert_tables_equal(
        QUERIES[name](spark, exports, COBALT_WREN), run_reference_sql(name, exports)
    )
